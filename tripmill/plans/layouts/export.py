"""Export monthly files as standalone Parquet tables at `<root>/rides/<table name>`.

Each table is written to a staging directory, verified against its source, and only then renamed
into place. The previous version is moved to `<root>/_replaced`, where it is hidden from table
readers and can be cleaned up by its owner.
"""

import uuid
from collections.abc import Mapping
from datetime import date
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, split_part, url_decode
from pyspark.sql.types import StructType

from tripmill.functions.keys import fingerprint
from tripmill.functions.money import CENTS_TYPE, sum_cents
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.sizing import even_writer
from tripmill.session import run_concurrently
from tripmill.sources import files
from tripmill.sources.catalog import register_external
from tripmill.sources.datasets import create_literal_df, strip_time_prefix
from tripmill.sources.schemas import trip_table

_LANDING_SCHEMA = (
    "fetch_id bigint, taxi_type string, source_month date, action string, file_rows bigint, "
    f"table_rows bigint, table_amount {CENTS_TYPE}"
)


class ExportMismatchError(RuntimeError):
    """Raised when an exported table is missing or its rows don't match the source."""


def export_folder(root: str) -> str:
    return f"{root.rstrip('/')}/rides"


def table_name(taxi_type: str, month: date) -> str:
    return f"{trip_table(quote(taxi_type, safe=''))}_{month:%Y_%m}"


def export_months(trips: DataFrame, taxi_type: str, root: str) -> DataFrame:
    """Export a service's trips as one table per month under `root`, which can be any file system URI.

    Tables that already match their month's source rows are skipped; the rest are overwritten.
    Returns each table's name, row count and pickup time range.
    """
    spark = trips.sparkSession
    folder = export_folder(root)
    expected = _compute_fingerprints(trips, col("source_month").cast("string"))
    names = {
        month: table_name(taxi_type, date.fromisoformat(month)) for month in expected
    }
    paths = [f"{folder}/{name}" for name in names.values()]
    files.make_folder(spark, folder)
    existing = _stored_fingerprints(
        spark, [p for p in paths if files.exists(spark, p)], trips.schema
    )
    if pending := {
        month: digest
        for month, digest in expected.items()
        if existing.get(names[month]) != digest
    }:
        pending_df = trips.filter(
            col("source_month").isin([*map(date.fromisoformat, pending)])
        )
        staging_dirs = _write_verified_staging_dirs(
            pending_df.withColumn("draft", col("source_month")), pending, root
        )
        run_concurrently(
            spark,
            lambda month: _publish_staging_dir(
                spark, staging_dirs[month], root, names[month]
            ),
            pending,
        )
    return _compute_export_stats(spark.read.schema(trips.schema).parquet(*paths))


def land_fetches(
    extracts: DataFrame, fetches: DataFrame, root: str, external: str
) -> DataFrame:
    """Load fetched files into one external table, oldest first, overwriting previous versions.

    Fetches are joined to `extracts` on `taxi_type` and `extracted_at`. A fetch with no matching rows
    truncates its file. Returns the external table's statistics immediately after each load.
    """
    spark = extracts.sparkSession
    folder = export_folder(root)
    fetch_keys = fetches.selectExpr(
        "taxi_type", "extracted_at", "string(fetch_id) AS draft"
    )
    fetched_df = extracts.join(
        broadcast_if_small(fetch_keys), fetch_keys.columns[:2]
    ).select(*extracts.columns, "draft")
    expected = dict(fetched_df.groupBy("draft").agg(fingerprint(extracts)).collect())
    staging_dirs = _write_verified_staging_dirs(fetched_df, expected, root)
    files.make_folder(spark, folder)
    register_external(
        spark, external, folder, extracts.schema, recursiveFileLookup="true"
    )

    load_results = []
    sorted_fetches = fetches.orderBy("extracted_at", "fetch_id")
    for fetch in sorted_fetches.select(
        "fetch_id", "taxi_type", "source_month"
    ).collect():
        name = table_name(fetch.taxi_type, fetch.source_month)
        staging_dir = staging_dirs.get(str(fetch.fetch_id)) or _write_empty_staging_dir(
            extracts, root
        )
        action = (
            "replaced"
            if _publish_staging_dir(spark, staging_dir, root, name)
            else "new"
        )
        spark.catalog.refreshTable(external)
        file_row_count = count_if(_folder_name("_metadata.file_path") == name)
        stats_df = spark.table(external).agg(
            file_row_count, count("*"), sum_cents("total_amount")
        )
        load_results.append((*fetch, action, *stats_df.first()))
    return create_literal_df(spark, load_results, _LANDING_SCHEMA)


def _compute_fingerprints(rows: DataFrame, group_key: Column) -> dict[str, str]:
    return dict(rows.groupBy(group_key).agg(fingerprint(rows)).collect())


def _stored_fingerprints(
    spark: SparkSession, paths: list[str], schema: StructType
) -> dict:
    """Return the fingerprint of each directory's rows, keyed by directory name."""
    stored_df = spark.read.schema(schema).parquet(*paths)
    return (
        _compute_fingerprints(stored_df, _folder_name("_metadata.file_path"))
        if paths
        else {}
    )


def _write_verified_staging_dirs(
    rows: DataFrame, expected: Mapping[str, str], root: str
) -> dict[str, str]:
    """Write all `draft` partitions in one job and verify each against its expected fingerprint."""
    spark = rows.sparkSession
    staging_path = _new_staging_path(rows.sparkSession, root)
    even_writer(rows.hint("rebalance", "draft")).partitionBy("draft").parquet(
        staging_path
    )
    staging_dirs = {key: f"{staging_path}/draft={key}" for key in expected}
    written_paths = files.glob(spark, f"{staging_path}/draft=*")
    actual = _stored_fingerprints(spark, written_paths, rows.drop("draft").schema)
    if mismatched := sorted(
        key for key in expected if actual.get(f"draft={key}") != expected[key]
    ):
        raise ExportMismatchError(
            f"what was written for {mismatched} under {root} differs from the source"
        )
    return staging_dirs


def _write_empty_staging_dir(template_df: DataFrame, root: str) -> str:
    staging_path = _new_staging_path(template_df.sparkSession, root)
    template_df.limit(0).write.parquet(staging_path)
    return staging_path


def _new_staging_path(spark: SparkSession, root: str) -> str:
    """Return a new staging path on the tables' file system, so publishing is just a rename."""
    return f"{files.make_temporary_folder(spark, root, '_draft')}/tables"


def _publish_staging_dir(spark: SparkSession, draft: str, root: str, name: str) -> bool:
    """Publish staging directory `draft` as table `name`; return whether it replaced an existing table."""
    path = f"{export_folder(root)}/{name}"
    backup_dir = f"{root.rstrip('/')}/_replaced"
    if not files.exists(spark, path):
        files.move_into_place(spark, draft, path)
        return False
    files.make_folder(spark, backup_dir)
    files.move_into_place(
        spark, path, backup_path := f"{backup_dir}/{name}-{uuid.uuid4().hex}"
    )
    try:
        files.move_into_place(spark, draft, path)
    except BaseException:
        files.move_into_place(spark, backup_path, path)
        raise
    return True


def _folder_name(path: str) -> Column:
    return url_decode(split_part(path, lit("/"), lit(-2)))


def _compute_export_stats(exported_df: DataFrame) -> DataFrame:
    return (
        strip_time_prefix(exported_df.withColumn("path", col("_metadata.file_path")))
        .groupBy("path")
        .agg(
            count("*").alias("rows"),
            F.min("pickup_datetime").alias("first"),
            F.max("pickup_datetime").alias("last"),
        )
        .groupBy(_folder_name("path").alias("table_name"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_pickup"),
            F.max("last").alias("last_pickup"),
        )
    )
