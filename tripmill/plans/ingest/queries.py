"""Ingestion jobs. Each reads a directory of input tables and writes to new scratch tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tripmill.functions.money import sum_cents
from tripmill.plans.ingest import csv_profile
from tripmill.plans.ingest.months import MonthGroup, MonthStore, backfill, select_months
from tripmill.plans.ingest.raw_tables import RawTables
from tripmill.sources import catalog
from tripmill.sources.database import Database, get_default_database
from tripmill.sources.datasets import Dataset, create_literal_df
from tripmill.sources.published import read_monthly_files
from tripmill.sources.schemas import SERVICE_SCHEMAS, TABLE_SCHEMAS, trip_table
from tripmill.sources.scratch import create_scratch_folder
from tripmill.sources.tables import Table

BACKFILL_GROUPS = (
    MonthGroup(["yellow", "green"], [2019, 2020]),
    MonthGroup(["fhv"], [2019]),
    MonthGroup(["green"], [2020, 2021]),
)

# The month filter and force flag for each backfill run.
BACKFILL_RUNS = (
    (MonthGroup(years=[2019]), False),
    (MonthGroup(), False),
    (MonthGroup(["green"], [2020], [6]), True),
)


def months_backfill(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[MonthGroup] = BACKFILL_GROUPS,
    runs: Sequence[tuple[MonthGroup, bool]] = BACKFILL_RUNS,
) -> DataFrame:
    """Run the configured backfills; list the written, skipped and missing months for each run."""
    inputs = Dataset(spark, data_dir)
    store = MonthStore(spark, create_scratch_folder(spark, "months"))
    actions = [
        (run_no, *month, action.value, row_count)
        for run_no, (month_filter, force) in enumerate(runs, start=1)
        for month, action, row_count in backfill(
            inputs, store, select_months(groups, month_filter), force
        )
    ]
    schema = "run_no int, taxi_type string, source_month date, action string, rows_written bigint"
    return create_literal_df(spark, actions, schema)


def raw_table_by_name(
    spark: SparkSession, data_dir: str, taxi_type: str = "yellow"
) -> DataFrame:
    """Load a service's CSV files into one table, aligning differing schemas by name; return it."""
    raw_tables = RawTables(spark, create_scratch_folder(spark, "raw"))
    raw_tables.convert_lines(taxi_type, Dataset(spark, data_dir)["trip_csv_lines"])
    raw_tables.combine([taxi_type])
    return raw_tables.combined(taxi_type).read()


def published_files_load(
    spark: SparkSession, data_dir: str, stem: str = "published"
) -> DataFrame:
    """Load monthly yellow Parquet files into one table, resolving column name/order/type drift."""
    table = MonthStore(spark, create_scratch_folder(spark, "months")).table("yellow")
    table.replace(
        read_monthly_files(
            spark, f"{data_dir}/{stem}", TABLE_SCHEMAS["yellow_tripdata"]
        )
    )
    return table.read()


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column of every monthly CSV file from all its values."""
    return csv_profile.infer_column_types(
        Dataset(spark, data_dir)["trip_csv_lines"]
    ).drop("position")


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that were added, removed, moved or retyped from month to month."""
    column_types = csv_profile.infer_column_types(
        Dataset(spark, data_dir)["trip_csv_lines"]
    )
    return csv_profile.detect_schema_drift(column_types)


def csv_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CSV fields that would become null in a safe cast and fail a strict cast."""
    return csv_profile.count_cast_failures(Dataset(spark, data_dir)["trip_csv_lines"])


def rides_replace_load(
    spark: SparkSession, data_dir: str, cutoff_month: date = date(2020, 1, 1)
) -> DataFrame:
    """Load yellow trips before the cutoff, overwrite them with the rest; return monthly totals."""
    trips = Dataset(spark, data_dir)["yellow_tripdata"]
    rides = Table(spark, f"{create_scratch_folder(spark, 'rides')}/rides")
    is_before_cutoff = col("source_month") < lit(cutoff_month)
    rides.replace(trips.filter(is_before_cutoff))
    rides.replace(trips.filter(~is_before_cutoff))
    return (
        rides.read()
        .groupBy("source_month")
        .agg(
            count("*").alias("row_count"),
            sum_cents("total_amount").alias("total_amount"),
        )
    )


def dataset_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw trip tables in a catalog database and list their columns and row counts."""
    inputs = Dataset(spark, data_dir)
    with catalog.temporary_dataset(spark, "raw_trips") as dataset:
        for name in map(trip_table, SERVICE_SCHEMAS):
            catalog.register_external(spark, f"{dataset}.{name}", inputs.path(name))
        return catalog.describe_tables(spark, dataset)
