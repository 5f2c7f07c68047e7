"""Catalog helpers for registering Parquet files as external tables and listing table metadata."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from tripmill.functions import quoted
from tripmill.operators.unions import union_by_name
from tripmill.sources import files
from tripmill.sources.datasets import create_literal_df
from tripmill.sources.scratch import create_scratch_folder

CATALOG_LISTING_SCHEMA = "table_name string, column_name string, ordinal int, data_type string, row_count bigint"


@contextmanager
def temporary_dataset(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a uniquely named catalog database, yield its name and drop it on exit.

    DataFrames over its external tables stay readable afterwards, since their files remain.
    """
    name = f"{label}_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{folder}}",
        folder=create_scratch_folder(spark, label),
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def register_external(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Create or replace an external table over the Parquet files in `path`, without copying."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table, so dropping it could delete data"
            )
        spark.sql(f"DROP TABLE {name}")
    location = files.qualify_path(spark, path)
    return spark.catalog.createTable(name, location, "parquet", schema, **options)


def describe_tables(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one row per column of each table in a catalog database, with the table's row count."""

    def describe_table(table_name: str) -> DataFrame:
        table = spark.table(f"{dataset}.{quoted(table_name)}")
        columns = [
            struct(*map(lit, (table_name, column_name, ordinal, data_type)))
            for ordinal, (column_name, data_type) in enumerate(table.dtypes, start=1)
        ]
        return table.groupBy().count().select(inline(array(*columns)), "count")

    empty_df = create_literal_df(spark, [], CATALOG_LISTING_SCHEMA)
    tables = spark.sql(f"SHOW TABLES IN {dataset}").filter("NOT isTemporary").collect()
    return union_by_name(
        [
            empty_df,
            *(describe_table(row.tableName).toDF(*empty_df.columns) for row in tables),
        ]
    )
