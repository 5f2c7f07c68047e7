"""Readers for source data in its published layout: monthly Parquet files and CSV lookup tables."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmill.functions.parsing import parse_or_null
from tripmill.operators.checks import primary_key, enforce_checks
from tripmill.operators.schema_rules import cast_columns
from tripmill.operators.unions import union_by_name
from tripmill.session import run_concurrently
from tripmill.sources import files
from tripmill.sources.csv_files import read_quoted_csv
from tripmill.sources.datasets import Dataset, create_literal_df
from tripmill.sources.schemas import (
    SERVICE_SCHEMAS,
    TABLE_SCHEMAS,
    Columns,
    to_ddl,
    trip_table,
)

SEEDS = ("taxi_zone_lookup", "payment_type_lookup", "payment_lookup")


class PublishedFiles(Dataset):
    """A folder of files such as `yellow_tripdata_2024-01.parquet` and `taxi_zone_lookup.csv`.

    A service's months are aligned by column name and cast to the declared types, so their case,
    order and types may drift. A filter on `source_month` drops other months from the plan.
    """

    def __getitem__(self, name: str) -> DataFrame:
        if name in SEEDS:
            return read_seed(self.spark, name, f"{self.folder}/{name}.csv")
        if name in map(trip_table, SERVICE_SCHEMAS):
            return read_monthly_files(
                self.spark, f"{self.folder}/{name}", TABLE_SCHEMAS[name]
            )
        return super().__getitem__(name)


def read_monthly_files(
    spark: SparkSession, path_prefix: str, schema: Columns
) -> DataFrame:
    """Union the `<path_prefix>_<year>-<month>.parquet` files, adding `source_month` from their names.

    The year and month may also be separated by an underscore. Strings that are not in the plain
    format of their declared type become null. Undeclared columns are kept, using the widest type
    found across the files.
    """

    def read_month(match: re.Match) -> DataFrame:
        df = spark.read.parquet(match.string)
        source_types = {name.lower(): dtype for name, dtype in df.dtypes}
        parsed_columns = {
            name: parse_or_null(name, dtype if dtype == "timestamp_ntz" else "double")
            for name, dtype in schema.items()
            if source_types.get(name) == "string" != dtype
        }
        month_column = {"source_month": lit(date(int(match[1]), int(match[2]), 1))}
        extra_columns = {
            name: dtype for name, dtype in source_types.items() if name not in schema
        }
        return cast_columns(
            df.withColumns(parsed_columns | month_column), {**schema, **extra_columns}
        )

    paths = files.glob(spark, f"{path_prefix}_*.parquet")
    matches = filter(
        None, (re.search(r"_(\d{4})[-_](\d{2})\.parquet$", path) for path in paths)
    )
    empty_df = create_literal_df(spark, [], to_ddl(schema))
    return union_by_name([empty_df, *run_concurrently(spark, read_month, matches)])


def read_seed(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a seed CSV with its declared schema and check that its first column is a primary key.

    A duplicate key would silently duplicate every trip joined to it.
    """
    df = read_quoted_csv(spark, path, TABLE_SCHEMAS[name])
    enforce_checks(df, primary_key(df.columns[0]))
    return df
