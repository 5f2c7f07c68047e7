"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes before it writes, so a job that fails midway loses data, and
a job can't read the table it is replacing. Instead, every write goes to a new folder, and a small
JSON manifest lists the folders that make up the table:

    <table>/load-3f9c.../month=2019-01-01/part-....parquet
    <table>/_versions/00000007.json

Readers see the previous version until the new manifest appears. Nothing is ever deleted. Tables
support one writer at a time: a commit is rejected if another was made while it was being prepared.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from tripmill.functions.times import TimeWindow, truncate_to_date, truncate_to_month
from tripmill.operators.sizing import even_writer
from tripmill.session import run_concurrently
from tripmill.sources import files

# A partition's start date, or None for the null partition and for unpartitioned tables.
Partition = date | None
# Job metadata committed atomically with a change, such as the last applied batch ID.
TableMetadata = Mapping[str, Any]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. The rejected operation can be retried."""


@dataclass(frozen=True)
class Partitioning:
    """Daily or monthly partitioning on a date or timestamp column."""

    grain: Literal["day", "month"]
    column: str

    def __post_init__(self) -> None:
        if self.grain not in ("day", "month"):
            raise ValueError(
                f"partitions are by 'day' or 'month', not by {self.grain!r}"
            )

    def of_rows(self) -> Column:
        return (
            truncate_to_date(self.column)
            if self.grain == "day"
            else truncate_to_month(self.column)
        )

    def of_day(self, day: date) -> date:
        return day if self.grain == "day" else day.replace(day=1)

    def span(self, day: date) -> TimeWindow:
        """Return the time window covered by the partition containing `day`."""
        return (
            TimeWindow.of_days(day, day)
            if self.grain == "day"
            else TimeWindow.of_month(day)
        )


def partition_of(folder: str) -> Partition:
    """Parse the partition value from a folder path such as `load-3f9c/month=2019-01-01`."""
    value = posixpath.basename(folder).partition("=")[2]
    return None if value in ("", NULL_PARTITION) else date.fromisoformat(value)


def get_source_files(df: DataFrame) -> frozenset[str]:
    """Return the distinct source files of a DataFrame produced by `Table.with_file`."""
    return frozenset(
        name for (name,) in df.select("_file").dropna().distinct().collect()
    )


@dataclass(frozen=True)
class Contents:
    """A set of table folders and the schema used to read them. Combine with `+` and `-`.

    `retired` lists files in those folders that were rewritten elsewhere and are skipped on read.
    `based_on` is the table version that the leftmost operand was read from, if any.
    """

    schema: StructType = field(default_factory=StructType)
    folders: frozenset[str] = frozenset()
    based_on: int | None = None
    retired: frozenset[str] = frozenset()

    @classmethod
    def from_json(
        cls, manifest: Mapping[str, Any], version: int | None = None
    ) -> "Contents":
        schema = StructType.fromJson(manifest["schema"])
        retired = manifest.get("retired", ())
        return cls(schema, frozenset(manifest["folders"]), version, frozenset(retired))

    def to_json(self) -> dict[str, Any]:
        listing = {"folders": sorted(self.folders), "retired": sorted(self.retired)}
        return {"schema": self.schema.jsonValue(), **listing}

    @property
    def partitions(self) -> set[Partition]:
        return {partition_of(folder) for folder in self.folders}

    def only(self, partitions: Collection[Partition]) -> "Contents":
        matching_folders = (
            folder for folder in self.folders if partition_of(folder) in partitions
        )
        return self.narrowed(frozenset(matching_folders))

    def narrowed(self, folders: frozenset[str]) -> "Contents":
        retired = (file for file in self.retired if posixpath.dirname(file) in folders)
        return replace(self, folders=folders, retired=frozenset(retired))

    def __bool__(self) -> bool:
        return bool(self.folders)

    def __sub__(self, other: "Contents") -> "Contents":
        return self.narrowed(self.folders - other.folders)

    def __add__(self, other: "Contents") -> "Contents":
        """Union the folders and merge the schemas by column name. Missing columns read as null."""
        columns = {column.name.lower(): column for column in self.schema}
        for column in other.schema:
            existing = columns.setdefault(column.name.lower(), column)
            if existing.dataType.simpleString() != column.dataType.simpleString():
                raise TypeError(
                    f"{column.simpleString()} can't join {existing.simpleString()}"
                )
        schema = StructType(list(columns.values()))
        folders = self.folders | other.folders
        retired = self.retired | other.retired
        return replace(self, schema=schema, folders=folders, retired=retired)


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table, optionally partitioned by time and sorted within each file.

    A `clustered` table is range-partitioned into files on the partitioning column, so rows with
    nearby timestamps span few files. The column should not be heavily skewed toward one value.
    """

    spark: SparkSession
    path: str
    partitioning: Partitioning | None = None
    sort_by: Sequence[str] = ()
    clustered: bool = False

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table doesn't exist."""
        manifests = files.glob(self.spark, f"{self.path}/_versions/[0-9]*.json")
        return (
            int(posixpath.basename(manifests[-1]).removesuffix(".json"))
            if manifests
            else 0
        )

    def exists(self) -> bool:
        return self.version() > 0

    def notes(self) -> TableMetadata:
        return self._record(self.version())["notes"]

    def contents(self, version: int | None = None) -> Contents:
        """Return a snapshot of the table at `version`, defaulting to the latest."""
        version = self.version() if version is None else version
        return Contents.from_json(self._record(version), version)

    def overlapping(self, window: TimeWindow) -> Contents:
        """Return the current contents, pruned to partitions that overlap the time window."""
        snapshot = self.contents()
        if not self.partitioning:
            return snapshot
        first = self.partitioning.of_day(window.first_day)
        last = window.last_day
        return snapshot.only(
            {day for day in snapshot.partitions if day and first <= day <= last}
        )

    def holding(
        self, contents: Contents, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> frozenset[str]:
        """Return the files in `contents` with at least one row selected by `filter_fn`."""
        return (
            get_source_files(filter_fn(self.with_file(self.read(contents))))
            if contents
            else frozenset()
        )

    def without(self, contents: Contents, replaced_files: frozenset[str]) -> Contents:
        """Return `contents` with the given files retired, dropping folders left with no active files."""
        affected_folders = frozenset(map(posixpath.dirname, replaced_files))
        retired = contents.retired | replaced_files
        empty_folders = affected_folders - set(
            map(posixpath.dirname, self._files_in(affected_folders) - retired)
        )
        return replace(contents, retired=retired).narrowed(
            contents.folders - empty_folders
        )

    def lost(self) -> Contents:
        """Return the folders listed in the manifest that no longer have any data files."""
        snapshot = self.contents()
        existing_folders = map(posixpath.dirname, self._files_in(snapshot.folders))
        return snapshot.narrowed(snapshot.folders - set(existing_folders))

    def smaller_than(self, contents: Contents, threshold_bytes: int) -> Contents:
        """Return the folders in `contents` that are smaller than `threshold_bytes`."""
        sizes = run_concurrently(
            self.spark, partial(files.size, self.spark), self.locations(contents)
        )
        small_folders = (
            folder
            for folder, size in zip(sorted(contents.folders), sizes)
            if size < threshold_bytes
        )
        return contents.narrowed(frozenset(small_folders))

    def locations(self, contents: Contents) -> list[str]:
        """Return the full paths of the folders in `contents`."""
        return [f"{self.path}/{folder}" for folder in sorted(contents.folders)]

    def read(self, contents: Contents | None = None) -> DataFrame:
        """Read the whole table or the given contents. Later commits don't affect the result."""
        contents = self.contents() if contents is None else contents
        if not contents.schema:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        if not contents:
            return self.spark.createDataFrame([], contents.schema).filter(lit(False))
        partial_folders = frozenset(map(posixpath.dirname, contents.retired))
        relative_paths = (
            contents.folders - partial_folders
            | self._files_in(partial_folders) - contents.retired
        )
        return self.read_files(relative_paths, contents.schema)

    def read_files(
        self, relative_paths: Collection[str], schema: StructType
    ) -> DataFrame:
        """Read the given files or folders, relative to the table root."""
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{p}" for p in sorted(relative_paths))
        )

    def with_file(self, df: DataFrame) -> DataFrame:
        """Add each row's relative file path as `_file`. `df` must be read directly from the table."""
        relative_path = substring_index(
            "_metadata.file_path", "/", -3 if self.partitioning else -2
        )
        return df.withColumn("_file", relative_path)

    def read_window(self, window: TimeWindow) -> DataFrame:
        """Read rows whose partitioning column falls in the window, pruning other partitions."""
        return self.read(self.overlapping(window)).filter(
            window.holds(self.partitioning.column)
        )

    def write(self, df: DataFrame, rebalance: bool = True) -> Contents:
        """Write a DataFrame to new folders, which readers don't see until they are committed.

        Rebalancing writes a small partition as one file and splits a large one across many tasks.
        Disable it when the DataFrame's partitioning already matches the desired file layout.
        """
        load_folder = f"load-{uuid.uuid4().hex}"
        path = f"{self.path}/{load_folder}"
        schema = df.schema.toNullable()
        if not self.partitioning:
            sorted_df = df.sortWithinPartitions(*self.sort_by) if self.sort_by else df
            even_writer(sorted_df).parquet(path)
            return Contents(schema, frozenset([load_folder]))
        grain = self.partitioning.grain
        df = df.withColumn(grain, self.partitioning.of_rows())
        if rebalance and self.clustered:
            df = df.repartitionByRange(self.partitioning.column)
        elif rebalance:
            df = df.hint("rebalance", grain)
        sorted_df = df.sortWithinPartitions(grain, *self.sort_by)
        writer = (
            even_writer(sorted_df) if rebalance or self.clustered else sorted_df.write
        )
        writer.partitionBy(grain).parquet(path)
        partition_paths = files.glob(self.spark, f"{path}/{grain}=*")
        return Contents(
            schema,
            frozenset(
                f"{load_folder}/{posixpath.basename(p)}" for p in partition_paths
            ),
        )

    def publish(
        self, contents: Contents, metadata: TableMetadata | None = None
    ) -> None:
        """Atomically commit `contents` as the next version and update the table metadata."""
        grain = self.partitioning and self.partitioning.grain
        if grain and not all(f"/{grain}=" in folder for folder in contents.folders):
            raise ValueError(
                f"{self.path} isn't partitioned by {grain}; rebuild it in full"
            )
        version = self.version()
        if contents.based_on not in (None, version):
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {contents.based_on}"
            )
        manifest = contents.to_json() | {
            "notes": {**self._record(version)["notes"], **(metadata or {})}
        }
        files.write_new_text(
            self.spark, self._record_path(version + 1), json.dumps(manifest)
        )

    def replace(
        self,
        df: DataFrame,
        metadata: TableMetadata | None = None,
        rebalance: bool = True,
    ) -> None:
        self.publish(self.write(df, rebalance), metadata)

    def append(self, df: DataFrame, metadata: TableMetadata | None = None) -> None:
        self.publish(self.contents() + self.write(df), metadata)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        metadata: TableMetadata | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`. Those that receive no rows end up empty."""
        snapshot = self.contents()
        self.publish(snapshot - snapshot.only(partitions) + self.write(df), metadata)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from earlier versions and aborted runs, for manual cleanup."""
        referenced = self.contents().folders
        unreferenced = []
        for load_folder in map(
            posixpath.basename, files.glob(self.spark, f"{self.path}/load-*")
        ):
            partition_paths = files.glob(self.spark, f"{self.path}/{load_folder}/*=*")
            folders = [
                f"{load_folder}/{posixpath.basename(p)}" for p in partition_paths
            ] or [load_folder]
            unreferenced += [
                f"{self.path}/{folder}"
                for folder in folders
                if folder not in referenced
            ]
        return unreferenced

    def unused_files(self) -> list[str]:
        """List retired files in folders that are still referenced, for manual cleanup."""
        return [f"{self.path}/{file}" for file in sorted(self.contents().retired)]

    def _files_in(self, folders: Collection[str]) -> frozenset[str]:
        def list_data_files(folder: str) -> list[str]:
            paths = files.glob(self.spark, f"{self.path}/{folder}/part-*")
            return [f"{folder}/{posixpath.basename(file)}" for file in paths]

        return frozenset(file for folder in folders for file in list_data_files(folder))

    def _record_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:08d}.json"

    def _record(self, version: int) -> dict[str, Any]:
        if not version:
            return Contents().to_json() | {"notes": {}}
        return json.loads(files.read_text(self.spark, self._record_path(version)))


class TableSet:
    """Related tables, such as a parent and its children, that are replaced in one atomic commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = Table(spark, path)

    def names(self) -> list[str]:
        return sorted(self._store.notes().get("tables", {}))

    def read(self, name: str) -> DataFrame:
        return self._store.read(Contents.from_json(self._store.notes()["tables"][name]))

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically replace all tables from the previous load with `tables`."""
        new_contents = run_concurrently(
            self._store.spark, self._store.write, tables.values()
        )
        manifests = {
            name: contents.to_json() for name, contents in zip(tables, new_contents)
        }
        self._store.publish(Contents(), {"tables": manifests})
