"""Interval job entry points that read a directory of input tables and write new scratch tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tripmill.functions.times import TimeWindow, timestamp_ntz_literal
from tripmill.operators.checks import run_checks
from tripmill.operators.incremental import replace_window
from tripmill.operators.ranking import share_of_total, top_n_rows
from tripmill.plans.interval import fetches, report, staging
from tripmill.plans.interval.job import IntervalJob
from tripmill.sources.datasets import Dataset, Inputs
from tripmill.sources.schemas import METERED_SERVICES
from tripmill.sources.scratch import create_scratch_folder
from tripmill.sources.tables import Table

WINDOW = TimeWindow(datetime(2022, 1, 1), datetime(2022, 3, 1))
QUARTER = TimeWindow(datetime(2022, 1, 1), datetime(2022, 4, 1))
BACKFILL_WINDOW = TimeWindow(datetime(2019, 1, 1), datetime(2025, 11, 30))
REPROCESS_WINDOW = TimeWindow(datetime(2022, 2, 10, 12), datetime(2022, 3, 5))

# In jobs that run twice, the first run reads only rows extracted before this time.
SECOND_RUN_FROM = datetime(2022, 4, 1)
FIRST_RUN_STOPS_AFTER = date(2022, 2, 14)

# Start date, end date, taxi types and extraction timestamp of each ingestion run.
INGESTIONS = (
    (
        date(2019, 1, 15),
        date(2020, 12, 1),
        ("yellow", "green"),
        datetime(2021, 3, 1, 6),
    ),
    (date(2020, 12, 1), date(2021, 2, 1), ("yellow",), datetime(2021, 3, 2, 6)),
)


def interval_run(
    spark: SparkSession,
    data_dir: str,
    window: TimeWindow = BACKFILL_WINDOW,
    taxi_types: Sequence[str] = METERED_SERVICES,
) -> DataFrame:
    """Backfill a date range (ingest, stage, aggregate and validate) and return the report."""
    job = _create_scratch_job(spark)
    job.run(Dataset(spark, data_dir), window, taxi_types)
    return job.report.read()


def interval_ingest(
    spark: SparkSession, data_dir: str, runs: Sequence[tuple] = INGESTIONS
) -> DataFrame:
    """Append each run's full monthly files to the raw log, keeping duplicates; return the log."""
    job = _create_scratch_job(spark)
    for run in runs:
        job.ingest(Dataset(spark, data_dir), *run)
    return job.raw_log.read()


def interval_stage_trips(
    spark: SparkSession, data_dir: str, window: TimeWindow = WINDOW
) -> DataFrame:
    """Stage a window's valid, deduplicated trips and return them, newest pickup first."""
    job = _create_scratch_job(spark)
    inputs = Dataset(spark, data_dir)
    job.stage(inputs["trip_extracts"], inputs["payment_lookup"], window)
    return staging.sort_newest_first(job.staged.read())


def interval_daily_report(
    spark: SparkSession, data_dir: str, window: TimeWindow = WINDOW
) -> DataFrame:
    """Write a window's daily trips and revenue by taxi and payment type; return newest first."""
    job = _create_scratch_job(spark)
    day_window = window.whole_days()
    report_df = report.daily_report(_staged(Dataset(spark, data_dir), day_window))
    replace_window(job.report, report_df, "pickup_date", day_window)
    return report.sort_report(job.report.read())


def interval_reprocess_window(
    spark: SparkSession, data_dir: str, window: TimeWindow = REPROCESS_WINDOW
) -> DataFrame:
    """Stage a quarter, reprocess one window with newer extractions and return the staged table."""
    job = _create_scratch_job(spark)
    inputs = Dataset(spark, data_dir)
    raw_df = inputs["trip_extracts"]
    payment_lookup_df = inputs["payment_lookup"]
    job.stage(_filter_first_run_fetches(raw_df), payment_lookup_df, QUARTER)
    job.stage(raw_df, payment_lookup_df, window)
    return job.staged.read()


def interval_daily_catchup(
    spark: SparkSession, data_dir: str, stop_after: date = FIRST_RUN_STOPS_AFTER
) -> DataFrame:
    """Run a quarter's daily schedule through `stop_after`, then catch up; return completed days."""
    job = _create_scratch_job(spark)
    inputs = Dataset(spark, data_dir)
    raw_df = inputs["trip_extracts"]
    payment_lookup_df = inputs["payment_lookup"]
    job.catch_up(
        _filter_first_run_fetches(raw_df),
        payment_lookup_df,
        QUARTER.first_day,
        stop_after,
    )
    job.catch_up(raw_df, payment_lookup_df, QUARTER.first_day, QUARTER.last_day)
    return job.completed_days.read()


def interval_staging_checks(
    spark: SparkSession, data_dir: str, window: TimeWindow = WINDOW
) -> DataFrame:
    """Run the data quality checks on a window's staged trips."""
    return run_checks(_staged(Dataset(spark, data_dir), window), report.STAGING_CHECKS)


def interval_report_checks(
    spark: SparkSession, data_dir: str, window: TimeWindow = WINDOW
) -> DataFrame:
    """Run the data quality checks on a window's daily report."""
    return run_checks(
        interval_daily_report(spark, data_dir, window), report.REPORT_CHECKS
    )


def latest_trips_preview(
    spark: SparkSession, data_dir: str, window: TimeWindow = WINDOW, count: int = 20
) -> DataFrame:
    """Preview the most recent staged trips in a window."""
    preview_columns = ["tpep_pickup_datetime", "total_amount", "extracted_at"]
    raw_df = Dataset(spark, data_dir)["trip_extracts"].filter(
        window.holds("pickup_datetime")
    )
    valid_df = staging.filter_valid_trips(raw_df).select(
        *dict.fromkeys([*preview_columns, *staging.TRIP_KEY])
    )
    latest_df = top_n_rows(
        staging.latest_versions(valid_df), staging.newest_first_order(), count, "row_no"
    )
    return latest_df.select("row_no", staging.trip_id(), *preview_columns)


def top_payment_types(
    spark: SparkSession, data_dir: str, window: TimeWindow = WINDOW, count: int = 10
) -> DataFrame:
    """Return a window's top payment types by trip count, with trip share and total revenue."""
    report_df = report.daily_report(_staged(Dataset(spark, data_dir), window))
    totals_df = report_df.groupBy("payment_type_name").agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum("total_amount").alias("total_amount"),
    )
    trip_share = share_of_total("trip_count").alias("trip_share")
    shares_df = totals_df.select(
        "payment_type_name", "trip_count", trip_share, "total_amount"
    )
    return top_n_rows(
        shares_df, [desc("trip_count"), "payment_type_name"], count, "usage_rank"
    )


def dedup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows on trip times, locations and fare; keep the latest and count copies."""
    value_columns = (
        "vendorid",
        "taxi_type",
        "passenger_count",
        "trip_distance",
        "payment_type",
    )
    raw_df = Dataset(spark, data_dir)["trip_extracts"]
    return fetches.latest_by_composite_key(
        raw_df.select(
            *staging.COMPOSITE_KEY,
            *value_columns,
            "tip_amount",
            "total_amount",
            "extracted_at"
        )
    )


def delete_insert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fetches incrementally using delete+insert by key and return the resulting table."""
    raw_df = Dataset(spark, data_dir)["trip_extracts"]
    table = Table(
        spark, create_scratch_folder(spark, "fetches"), fetches.FETCH_PARTITIONING
    )
    fetches.apply_fetches(table, _filter_first_run_fetches(raw_df))
    fetches.apply_fetches(table, raw_df)
    return table.read()


def _create_scratch_job(spark: SparkSession) -> IntervalJob:
    return IntervalJob(spark, create_scratch_folder(spark, "interval"))


def _staged(inputs: Inputs, window: TimeWindow) -> DataFrame:
    return staging.stage_window(
        inputs["trip_extracts"], inputs["payment_lookup"], window
    )


def _filter_first_run_fetches(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(col("extracted_at") < timestamp_ntz_literal(SECOND_RUN_FROM))
