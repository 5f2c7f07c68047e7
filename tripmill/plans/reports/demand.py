"""Reports on trip demand by location, time and duration.

Each report aggregates trips first, then computes shares and peaks over the small aggregated result.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    hour,
    lit,
    weekday,
)

from tripmill.functions.labels import UNKNOWN_BOROUGH, UNKNOWN_ZONE, fill_label
from tripmill.functions.money import AMOUNT_SUM_TYPE, exact_mean
from tripmill.functions.times import truncate_to_date, truncate_to_month
from tripmill.operators.joins import lookup_join
from tripmill.operators.ranking import exact_percentiles, share_of_total

# The fact columns that each report reads.
HOURLY_INPUT_COLUMNS = (
    "service_type",
    "pickup_borough",
    "pickup_datetime",
    "total_amount",
)
ROLLUP_INPUT_COLUMNS = (*HOURLY_INPUT_COLUMNS, "pickup_zone")
FLOWS_INPUT_COLUMNS = (
    *HOURLY_INPUT_COLUMNS,
    "dropoff_borough",
    "trip_duration_minutes",
)
ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")
DURATIONS_INPUT_COLUMNS = (*ROUTE_KEY, "trip_duration_minutes")

DURATION_PERCENTILES = {
    "median_minutes": Fraction(1, 2),
    "p90_minutes": Fraction(9, 10),
    "max_minutes": Fraction(1),
}


def with_pickup_borough(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Add the pickup borough to raw trips, defaulting to `UNKNOWN_BOROUGH`."""
    boroughs = zone_lookup.selectExpr(
        "locationid AS pulocationid", "borough AS pickup_borough"
    )
    joined = lookup_join(trips, boroughs, ["pulocationid"])
    return joined.withColumn("pickup_borough", _borough("pickup"))


def build_revenue_rollup(fact: DataFrame) -> DataFrame:
    """Roll up trips, revenue and active days by zone, borough and service, with a grand total."""
    rollup_columns = ("service_type", "pickup_borough", "pickup_zone")
    # A rollup duplicates each row once per level, so pre-aggregate trips to daily totals.
    daily_totals = fact.groupBy(
        "service_type",
        _borough("pickup"),
        fill_label("pickup_zone", UNKNOWN_ZONE).alias("pickup_zone"),
        truncate_to_date("pickup_datetime").alias("day"),
    ).agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    grain = lit(["zone", "borough", "service", "all"])[bit_count(grouping_id())]
    totals = daily_totals.rollup(*rollup_columns).agg(
        grain.alias("grain"),
        F.sum("trips").alias("trips"),
        F.sum("revenue").cast(AMOUNT_SUM_TYPE).alias("revenue"),
        count_distinct("day").alias("active_days"),
    )
    return totals.select("grain", *rollup_columns, "trips", "revenue", "active_days")


def aggregate_borough_flows(fact: DataFrame) -> DataFrame:
    """Aggregate monthly trips, revenue and mean duration by pickup and dropoff borough."""
    month = truncate_to_month("pickup_datetime").alias("pickup_month")
    flows = fact.groupBy(
        "service_type", month, _borough("pickup"), _borough("dropoff")
    ).agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        avg("trip_duration_minutes").alias("avg_minutes"),
    )
    origin_key = ("service_type", "pickup_month", "pickup_borough")
    return flows.withColumn("origin_share", share_of_total("trips", *origin_key))


def build_hourly_profile(fact: DataFrame) -> DataFrame:
    """Compute each borough's trip count and mean total amount by weekday (Monday = 1) and hour."""
    hourly_stats = (
        fact.filter("pickup_datetime IS NOT NULL")
        .groupBy(
            "service_type",
            _borough("pickup"),
            (weekday("pickup_datetime") + 1).alias("weekday"),
            hour("pickup_datetime").alias("pickup_hour"),
        )
        .agg(count("*").alias("trips"), exact_mean("total_amount").alias("avg_total"))
    )
    borough_key = ("service_type", "pickup_borough")
    is_peak = col("trips") == F.max("trips").over(Window.partitionBy(*borough_key))
    return hourly_stats.withColumns(
        {"week_share": share_of_total("trips", *borough_key), "is_peak": is_peak}
    )


def compute_route_duration_percentiles(fact: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum of positive durations per route."""
    valid_trips = fact.dropna(subset=list(ROUTE_KEY)).filter(
        "trip_duration_minutes > 0"
    )
    percentiles = exact_percentiles(
        valid_trips, ROUTE_KEY, "trip_duration_minutes", DURATION_PERCENTILES
    )
    return percentiles.withColumnRenamed("row_count", "trips")


def market_share(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Compute each service's monthly pickup share per borough, for trips with a vendor or base."""
    valid_trips = trips.filter(
        "pickup_datetime IS NOT NULL AND (vendorid IS NOT NULL OR dispatching_base_num IS NOT NULL)"
    )
    return (
        with_pickup_borough(valid_trips, zone_lookup)
        .groupBy(
            truncate_to_month("pickup_datetime").alias("pickup_month"),
            "pickup_borough",
            "taxi_type",
        )
        .agg(count("*").alias("trips"))
        .withColumn(
            "market_share", share_of_total("trips", "pickup_month", "pickup_borough")
        )
    )


def _borough(prefix: str) -> Column:
    return fill_label(f"{prefix}_borough", UNKNOWN_BOROUGH).alias(f"{prefix}_borough")
