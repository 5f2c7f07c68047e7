"""Streaming metrics: demand per zone, activity per base, and data quality per extraction."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    window,
)

from tripmill.functions.labels import UNKNOWN_ZONE, normalize_base_number, fill_label
from tripmill.functions.times import truncate_to_month
from tripmill.operators import spans
from tripmill.operators.incremental import upsert_aggregates
from tripmill.operators.joins import lookup_join
from tripmill.plans.interval.staging import is_valid
from tripmill.sources.datasets import Inputs
from tripmill.sources.scratch import stash
from tripmill.sources.tables import TableMetadata, Partitioning, Table, get_source_files
from tripmill.streaming.arrivals import Arrivals, StreamJob

DEMAND_WINDOW = "1 hour"
DEMAND_SLIDE = "15 minutes"
SESSION_GAP = timedelta(minutes=30)
MIN_VALID_SHARE = 0.92

_SESSION_COLUMNS = {"first": "first_pickup", "last": "last_pickup", "events": "trips"}


def zone_demand(arrivals: Arrivals, lookups: Inputs, root: str) -> StreamJob:
    """Count high-volume for-hire pickups per zone in sliding windows."""
    table = Table(
        arrivals.spark, f"{root}/zone_demand", Partitioning("month", "window_start")
    )
    zones = lookups["taxi_zone_lookup"].selectExpr("locationid AS pulocationid", "zone")

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return _sum_counts(
            counts, "window_start", "window_end", "pulocationid", "pickup_zone"
        )

    def process_batch(batch_df: DataFrame, metadata: TableMetadata) -> None:
        # Pre-aggregate by slide interval so only the counts are expanded into overlapping windows.
        slide_counts = batch_df.groupBy(
            window("pickup_datetime", DEMAND_SLIDE), "pulocationid"
        ).agg(count("*").alias("pickups"), count("sr_flag").alias("shared_pickups"))
        windowed_df = slide_counts.withColumn(
            "window", window("window.start", DEMAND_WINDOW, DEMAND_SLIDE)
        )
        counts = lookup_join(windowed_df, zones, ["pulocationid"]).select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "pulocationid",
            fill_label("zone", UNKNOWN_ZONE).alias("pickup_zone"),
            "pickups",
            "shared_pickups",
        )
        upsert_aggregates(
            table,
            aggregate_counts(counts),
            ["window_start", "pulocationid"],
            aggregate_counts,
            metadata,
        )

    pickups = arrivals["fhvhv_tripdata"].select(
        "pickup_datetime", "pulocationid", "sr_flag"
    )
    return StreamJob(
        pickups.dropna(subset=["pickup_datetime", "pulocationid"]), table, process_batch
    )


def base_sessions(arrivals: Arrivals, lookups: Inputs, root: str) -> StreamJob:
    """Sessionize each base's dispatches. A late-arriving row can merge two existing sessions."""
    table = Table(
        arrivals.spark, f"{root}/base_sessions", Partitioning("month", "last_pickup")
    )
    key = ["base_num"]

    def process_batch(batch_df: DataFrame, metadata: TableMetadata) -> None:
        partial_sessions = stash(
            spans.build_partial_sessions(batch_df, key, "pickup_datetime", SESSION_GAP)
        )
        # Sessions that ended more than SESSION_GAP before the batch's first pickup can't change.
        min_month = partial_sessions.agg(
            truncate_to_month(F.min("first") - lit(SESSION_GAP))
        ).first()[0]
        snapshot = table.contents()
        stale_files = frozenset()
        if candidates := snapshot.only(
            {month for month in snapshot.partitions if min_month and month >= min_month}
        ):
            existing_df = table.with_file(table.read(candidates)).toDF(
                *partial_sessions.columns, "_file"
            )
            reopened_df = stash(
                spans.find_sessions_within_gap(
                    existing_df, partial_sessions, key, SESSION_GAP
                )
            )
            stale_files = get_source_files(reopened_df)
            partial_sessions = partial_sessions.union(reopened_df.drop("_file"))
        sessions = spans.merge_sessions(partial_sessions, key, SESSION_GAP)
        if stale_files:
            colocated_df = table.read_files(stale_files, snapshot.schema).toDF(
                *sessions.columns
            )
            sessions = sessions.unionByName(
                colocated_df.join(reopened_df, [*key, "first"], "left_anti")
            )
        new_contents = table.write(sessions.withColumnsRenamed(_SESSION_COLUMNS))
        table.publish(table.without(snapshot, stale_files) + new_contents, metadata)

    base_num = normalize_base_number("dispatching_base_num").alias("base_num")
    dispatches = arrivals["fhvhv_tripdata"].select(base_num, "pickup_datetime").dropna()
    return StreamJob(dispatches, table, process_batch)


def quality_monitor(arrivals: Arrivals, lookups: Inputs, root: str) -> StreamJob:
    """Track row validity and unmatched lookup keys per extraction; alert if too few rows are valid."""
    table = Table(arrivals.spark, f"{root}/extraction_quality")
    extraction_key = ("extracted_at", "taxi_type")
    lookup_keys = {
        "payment_type": lookups["payment_lookup"].select("payment_type_id"),
        "pulocationid": lookups["taxi_zone_lookup"].select("locationid"),
        "dolocationid": lookups["taxi_zone_lookup"].select("locationid"),
    }

    def is_unmatched(column: str) -> Column:
        return isnotnull(column) & isnull(f"{column}_listed")

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        alert = expr(f"valid_rows <= {MIN_VALID_SHARE} * row_count")
        return _sum_counts(counts.drop("alert"), *extraction_key).withColumn(
            "alert", alert
        )

    def process_batch(batch_df: DataFrame, metadata: TableMetadata) -> None:
        for column, keys_df in lookup_keys.items():
            lookup_df = keys_df.toDF(column).withColumn(f"{column}_listed", lit(True))
            batch_df = lookup_join(batch_df, lookup_df, [column])
        has_unmatched_location = is_unmatched("pulocationid") | is_unmatched(
            "dolocationid"
        )
        counts = batch_df.groupBy(*extraction_key).agg(
            count("*").alias("row_count"),
            count_if(is_valid()).alias("valid_rows"),
            count_if(col("fare_amount") < 0).alias("negative_fares"),
            count_if(is_unmatched("payment_type")).alias("unlisted_payments"),
            count_if(has_unmatched_location).alias("unlisted_locations"),
        )
        upsert_aggregates(
            table, aggregate_counts(counts), extraction_key, aggregate_counts, metadata
        )

    return StreamJob(arrivals["trip_extracts"], table, process_batch)


def _sum_counts(counts: DataFrame, *key: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in counts.columns if name not in key)
    return counts.groupBy(*key).agg(*sums)
