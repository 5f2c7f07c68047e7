"""Staging transformations that normalize, validate and deduplicate raw trips."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    lit,
    rint,
    when,
)

from tripmill.functions import ColumnOrName
from tripmill.functions.keys import readable_trip_id
from tripmill.functions.labels import fill_label
from tripmill.functions.times import TimeWindow, timestamp_ntz_literal
from tripmill.operators.dedup import keep_best
from tripmill.operators.joins import lookup_join

UNKNOWN = "unknown"

# Rejection reasons and their SQL predicates. A raw row gets the first reason that matches.
REJECTION_RULES = {
    "no_vendor": "vendorid IS NULL",
    "no_pickup": "tpep_pickup_datetime IS NULL",
    "no_dropoff": "tpep_dropoff_datetime IS NULL",
    "bad_passengers": "passenger_count IS NULL OR rint(passenger_count) <= 0",
    "bad_distance": "trip_distance IS NULL OR trip_distance <= 0",
    "no_payment": "payment_type IS NULL",
    "bad_total": "total_amount IS NULL OR total_amount <= 0",
}

# Map raw column names to staged column names.
COLUMN_RENAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pulocation_id",
    "dolocationid": "dolocation_id",
}

STAGED_COLUMNS = (
    "trip_id",
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecode_id",
    "store_and_fwd_flag",
    "pulocation_id",
    "dolocation_id",
    "payment_type",
    "payment_type_name",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "pickup_datetime",
    "taxi_type",
    "extracted_at",
)

TRIP_KEY = ("tpep_pickup_datetime", "vendor_id", "passenger_count")

# A stricter deduplication key for raw rows that distinguishes trips starting in the same second.
COMPOSITE_KEY = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "fare_amount",
)


def to_log_schema(trips: DataFrame, taxi_type: str) -> DataFrame:
    """Conform a service's trips to the raw log's column names without changing any values."""
    trips = trips.toDF(
        *(name.lower().replace("lpep_", "tpep_") for name in trips.columns)
    )
    if "taxi_type" not in trips.columns:
        trips = trips.withColumn("taxi_type", lit(taxi_type))
    return trips.drop("source_month").withColumn(
        "pickup_datetime", col("tpep_pickup_datetime")
    )


def with_extracted_at(df: DataFrame, extracted_at: datetime) -> DataFrame:
    """Add the extraction timestamp and move the raw log's metadata columns to the end."""
    metadata_columns = ["taxi_type", "pickup_datetime"]
    trip_columns = [name for name in df.columns if name not in metadata_columns]
    return df.select(
        *trip_columns,
        *metadata_columns,
        timestamp_ntz_literal(extracted_at).alias("extracted_at"),
    )


def is_valid() -> Column:
    """Return a predicate for valid raw rows. Negative fares pass; quality checks report them."""
    return expr(
        " AND ".join(f"NOT ({condition})" for condition in REJECTION_RULES.values())
    )


def rejection_reason() -> Column:
    """Return the first rejection reason that matches a raw row, or null if the row is valid."""
    return coalesce(
        *(when(expr(rule), reason) for reason, rule in REJECTION_RULES.items())
    )


def filter_valid_trips(raw_df: DataFrame) -> DataFrame:
    """Return valid rows with staged column names and `passenger_count` rounded half to even."""
    valid_df = raw_df.filter(is_valid()).withColumnsRenamed(COLUMN_RENAMES)
    valid_df = valid_df.withColumn(
        "passenger_count", rint("passenger_count").try_cast("int")
    )
    return valid_df.select(
        *(name for name in STAGED_COLUMNS if name in valid_df.columns)
    )


def trip_id() -> Column:
    return readable_trip_id(
        "vendor_id", "tpep_pickup_datetime", "passenger_count"
    ).alias("trip_id")


def latest_versions(trips: DataFrame, *within: ColumnOrName) -> DataFrame:
    """Deduplicate on trip key and `within`, keeping the latest extraction, then the highest total.

    The remaining columns break ties in alphabetical order, so the result is deterministic.
    """
    priority_columns = ["extracted_at", "total_amount"]
    tiebreakers = sorted(set(trips.columns) - {"trip_id", *TRIP_KEY, *priority_columns})
    return keep_best(
        trips,
        [*TRIP_KEY, *within],
        [desc_nulls_last(c) for c in priority_columns + tiebreakers],
    )


def stage_window(
    raw_df: DataFrame,
    payment_lookup_df: DataFrame,
    window: TimeWindow,
    *within: ColumnOrName,
) -> DataFrame:
    """Return staged trips for the raw rows whose pickup time falls in the window."""
    return stage_trips(
        raw_df.filter(window.holds("pickup_datetime")), payment_lookup_df, *within
    )


def stage_trips(
    raw_df: DataFrame, payment_lookup_df: DataFrame, *within: ColumnOrName
) -> DataFrame:
    """Return valid, deduplicated trips enriched with their payment type name.

    Filtering runs first, so a trip whose latest version is invalid keeps its last valid version.
    """
    payment_names_df = payment_lookup_df.selectExpr(
        "payment_type_id AS payment_type", "payment_type_name"
    )
    deduped_df = latest_versions(filter_valid_trips(raw_df), *within).select(
        trip_id(), "*"
    )
    return (
        lookup_join(deduped_df, payment_names_df, ["payment_type"])
        .withColumn("payment_type_name", fill_label("payment_type_name", UNKNOWN))
        .select(*STAGED_COLUMNS)
    )


def sort_newest_first(staged_df: DataFrame) -> DataFrame:
    """Sort staged trips by pickup time descending, breaking ties on the rest of the trip key."""
    return staged_df.orderBy(*newest_first_order())


def newest_first_order() -> list[Column]:
    return [desc("tpep_pickup_datetime"), asc("vendor_id"), asc("passenger_count")]
