"""Normalize JSON with an unknown schema into relational tables.

Each document is an object whose object-valued members become rows of the root table. Nested objects
are flattened by joining their keys into column names. Arrays become child tables whose rows record
their parent row and list index. Non-object array elements go in the `value` column.

Spark's JSON parsers are limited to 1,000 nesting levels, so documents are flattened in Python on
Arrow batches. Schema inference and table construction run in Spark. Each row's cells are stored in
a map, so the storage schema is fixed regardless of the fields. The wide tables are views over it.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_and,
    col,
    count,
    explode,
    get,
    isnotnull,
    lit,
    map_entries,
    pmod,
    split,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tripmill.functions.parsing import SAFE_INTEGER_PATTERN
from tripmill.operators.json_walk import SEPARATOR, flatten_document
from tripmill.operators.sizing import even_writer, ensure_min_parallelism
from tripmill.sources.scratch import create_scratch_folder

LINK_COLUMNS = ("_row_id", "_parent_id", "_list_idx", "_key")
ROWS_PER_BATCH = 1_000

# Tables are hash-bucketed by name into this many folders. Collisions are rare unless tables are numerous.
NUM_TABLE_BUCKETS = 1_024

_FLAT_ROW_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "_row_id": pa.string(),
        "_parent_id": pa.string(),
        "_list_idx": pa.int32(),
        "_key": pa.string(),
        "cells": pa.map_(pa.string(), pa.string()),
    }
)


@dataclass(frozen=True)
class NormalizedTables(Mapping[str, DataFrame]):
    """A mapping from table name to DataFrame for the tables `normalize` wrote under `path`.

    `_parent_id` references the parent's `_row_id`, or the document ID in the root table.
    If a column has mixed types, the most frequent keeps the column name and the others become
    variant columns named `<column>__v_<kind>`.
    """

    spark: SparkSession
    path: str

    @property
    def rows(self) -> DataFrame:
        """The rows of all tables, with their `table_name` and their `cells` as a map."""
        schema = from_arrow_schema(_FLAT_ROW_SCHEMA).add("folder", "integer")
        return self.spark.read.schema(schema).parquet(f"{self.path}/rows")

    @property
    def columns(self) -> DataFrame:
        """Value counts per table, column and value type, along with each table's row count."""
        stats_df = self._cells().where("key IS NOT NULL")
        grouped = stats_df.groupBy("table_name", "column_name", "value_kind")
        return grouped.agg(F.sum("value_count").alias("value_count")).join(
            self.sizes, "table_name"
        )

    @property
    def sizes(self) -> DataFrame:
        """The row count (`table_rows`) for each `table_name`."""
        counts_df = self._cells().where("key IS NULL")
        return counts_df.selectExpr("table_name", "value_count AS table_rows")

    def __getitem__(self, name: str) -> DataFrame:
        """Return the named table with one column per field, scanning only its bucket."""
        cell_stats = self._cells().where(col("table_name") == name).collect()
        if not cell_stats:
            raise KeyError(name)
        bucket_df = self.rows.where(col("folder") == _table_bucket(lit(name)))
        return _extract_table(
            bucket_df, name, [cell for cell in cell_stats if cell.key]
        )

    def __iter__(self) -> Iterator[str]:
        return (row.table_name for row in self.sizes.collect())

    def __len__(self) -> int:
        return self.sizes.count()

    def _cells(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/cells")


def normalize(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    root: str,
    path: str | None = None,
) -> NormalizedTables:
    """Infer tables from JSON documents and write them to a new `path` (a scratch folder by default).

    Documents that aren't valid JSON objects produce no rows.
    """

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for document_id, text in zip(*batch.columns)
            for row in flatten_document(str(document_id), text.as_py(), root)
        )
        for chunk in batched(rows, ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=_FLAT_ROW_SCHEMA)

    spark = documents.sparkSession
    tables = NormalizedTables(spark, path or create_scratch_folder(spark, "normalized"))
    texts_df = documents.select(id_column, text_column).where(isnotnull(text_column))
    flat_df = ensure_min_parallelism(texts_df).mapInArrow(
        flatten_batches, from_arrow_schema(_FLAT_ROW_SCHEMA)
    )
    bucketed_df = flat_df.withColumn("folder", _table_bucket(col("table_name")))
    even_writer(bucketed_df).partitionBy("folder").parquet(f"{tables.path}/rows")
    _cell_statistics(tables.rows).write.parquet(f"{tables.path}/cells")
    return tables


def _table_bucket(table_name: Column) -> Column:
    return pmod(F.hash(table_name), lit(NUM_TABLE_BUCKETS))


def _cell_statistics(flat_df: DataFrame) -> DataFrame:
    """Compute value statistics per table and cell key. The null key holds the table's row count."""
    entries = array_append(map_entries("cells"), lit(None))
    key_parts = split("key", ":", 3)
    return (
        flat_df.select("table_name", explode(entries).alias("cell"))
        .groupBy("table_name", "cell.key")
        .agg(
            count("*").alias("value_count"),
            bool_and(col("cell.value").rlike(SAFE_INTEGER_PATTERN)).alias("whole"),
        )
        .withColumns(
            {"value_kind": get(key_parts, 0), "column_name": get(key_parts, 2)}
        )
    )


def _extract_table(
    flat_df: DataFrame, table_name: str, cell_stats: Sequence[Row]
) -> DataFrame:
    columns, used_names = [], set(LINK_COLUMNS)
    for cell in sorted(
        cell_stats, key=lambda cell: (cell.column_name, -cell.value_count, cell.key)
    ):
        name = cell.column_name
        # Spark column names are case-insensitive, so `Name` and `name` also collide.
        while not name or name.lower() in used_names:
            name += f"{SEPARATOR}v_{cell.value_kind}"
        used_names.add(name.lower())
        numeric_type = "bigint" if cell.whole else "double"
        data_type = {"text": "string", "boolean": "boolean", "number": numeric_type}[
            cell.value_kind
        ]
        columns.append(col("cells")[cell.key].cast(data_type).alias(name))
    return flat_df.where(col("table_name") == table_name).select(
        *LINK_COLUMNS, *columns
    )
