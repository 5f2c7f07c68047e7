"""Streaming versions of the batch jobs for the raw log, trip fact table and daily report."""

from pyspark.sql import DataFrame

from tripmill.functions.times import truncate_to_month, utc_now
from tripmill.operators.incremental import compact, merge, refresh_derived
from tripmill.operators.unions import union_by_name
from tripmill.plans.interval import report, staging
from tripmill.plans.interval.job import IntervalJob
from tripmill.plans.warehouse.build import Warehouse
from tripmill.plans.warehouse.staging import staged_trips
from tripmill.sources.datasets import Inputs
from tripmill.sources.schemas import METERED_SERVICES, trip_table
from tripmill.sources.tables import TableMetadata, Partitioning, Table
from tripmill.streaming.arrivals import Arrivals, StreamJob


def raw_append(arrivals: Arrivals, lookups: Inputs, root: str) -> StreamJob:
    """Append incoming yellow and green trips, unchanged, to the interval job's raw log."""
    raw_log = IntervalJob(arrivals.spark, root).raw_log
    stream_df = union_by_name(
        staging.to_log_schema(arrivals[trip_table(name)], name)
        for name in METERED_SERVICES
    )

    def process_batch(batch_df: DataFrame, metadata: TableMetadata) -> None:
        raw_log.append(staging.with_extracted_at(batch_df, utc_now()), metadata)

    return StreamJob(stream_df, raw_log, process_batch)


def fact_upsert(arrivals: Arrivals, lookups: Inputs, root: str) -> StreamJob:
    """Upsert new, late and corrected trips into the fact table so it matches a full rebuild."""
    warehouse = Warehouse(arrivals.spark, lookups, root)
    return StreamJob(
        staged_trips(arrivals), warehouse.table("fct_trips"), warehouse.merge_versions
    )


def daily_report(arrivals: Arrivals, lookups: Inputs, root: str) -> StreamJob:
    """Update the daily report incrementally as extractions arrive.

    A minimum can't be retracted when a later extraction replaces the trip that produced it, so the
    staged trips are also stored and the affected months are re-aggregated.
    """
    spark = arrivals.spark
    partitioning = Partitioning("month", "tpep_pickup_datetime")
    staging_table = Table(spark, f"{root}/live_trips", partitioning, clustered=True)
    subtotals_table = Table(
        spark, f"{root}/live_subtotals", Partitioning("month", "trip_month")
    )
    report_table = Table(spark, f"{root}/live_report")

    def compute_monthly_subtotals(trips: DataFrame) -> DataFrame:
        return report.compute_subtotals(
            trips, truncate_to_month("tpep_pickup_datetime").alias("trip_month")
        )

    def process_batch(batch_df: DataFrame, metadata: TableMetadata) -> None:
        trips = staging.stage_trips(batch_df, lookups["payment_lookup"])
        merge(staging_table, trips, staging.TRIP_KEY, staging.latest_versions)
        compact(staging_table)
        refresh_derived(subtotals_table, staging_table, compute_monthly_subtotals)
        report_table.replace(
            report.report_from_subtotals(subtotals_table.read()), metadata
        )

    return StreamJob(
        arrivals["trip_extracts"].filter("pickup_datetime IS NOT NULL"),
        report_table,
        process_batch,
    )
