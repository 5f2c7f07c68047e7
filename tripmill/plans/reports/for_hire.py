"""Reports on the raw trips of for-hire bases and high-volume operators."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
)

from tripmill.functions.labels import normalize_base_number, encode_base_id
from tripmill.functions.times import truncate_to_date, truncate_to_month
from tripmill.operators.spans import daily_peak_concurrency

# Longer trips are treated as timestamp errors.
MAX_TRIP_DURATION = timedelta(hours=24)


def select_operator_trips(fhvhv: DataFrame, license_num: str) -> DataFrame:
    """Select the timestamps and locations of one operator's trips."""
    return fhvhv.filter(col("hvfhs_license_num") == license_num).select(
        "pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid"
    )


def with_base_ids(fhvhv: DataFrame) -> DataFrame:
    """Return each trip's encoded base ID, dates and locations."""
    return fhvhv.select(
        encode_base_id("dispatching_base_num").alias("base_id"),
        truncate_to_date("pickup_datetime").alias("pickup_date"),
        truncate_to_date("dropoff_datetime").alias("dropoff_date"),
        "pulocationid",
        "dolocationid",
    )


def aggregate_base_activity(fhv: DataFrame) -> DataFrame:
    """Count trips and active days per base and month.

    Also counts shared rides, trips by vehicles affiliated with another base, and trips with no
    pickup location.
    """
    trips = fhv.filter(
        "pickup_datetime IS NOT NULL AND trim(dispatching_base_num) != ''"
    )
    # Track active days in a bitmask (one bit per day) to avoid the shuffle of a distinct count.
    day_bit = expr("shiftleft(1L, day(pickup_datetime))")
    is_other_base = normalize_base_number("affiliated_base_number") != col("base_num")
    return (
        trips.withColumn("base_num", normalize_base_number("dispatching_base_num"))
        .groupBy("base_num", truncate_to_month("pickup_datetime").alias("pickup_month"))
        .agg(
            count("*").alias("trips"),
            count("sr_flag").alias("shared_trips"),
            count_if(is_other_base).alias("borrowed_trips"),
            count_if(isnull("pulocationid")).alias("unlocated_trips"),
            bit_count(bit_or(day_bit)).cast("bigint").alias("active_days"),
        )
    )


def compute_peak_concurrency(fhvhv: DataFrame) -> DataFrame:
    """Compute each operator's daily peak number of concurrent trips and when it occurred."""
    pickup = col("pickup_datetime")
    dropoff = col("dropoff_datetime")
    has_valid_duration = (dropoff > pickup) & (
        dropoff <= pickup + lit(MAX_TRIP_DURATION)
    )
    trips = fhvhv.filter(isnotnull("hvfhs_license_num") & has_valid_duration)
    peaks = daily_peak_concurrency(
        trips, ["hvfhs_license_num"], "pickup_datetime", "dropoff_datetime"
    )
    return peaks.withColumnsRenamed({"day": "service_date", "peak": "peak_trips"})
