"""Single-pass aggregations of raw trips tagged with `taxi_type`. No trip rows are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    percentile_approx,
    xxhash64,
)

from tripmill.functions.times import truncate_to_month

# 2^14 registers per HyperLogLog sketch give a standard error below 1%.
SKETCH_BITS = 14

FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

HEAVY_ROUTE_SHARE = 0.0015


def estimate_distinct_trips(trips: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trips and routes per file and per service (null month).

    A service's sketch is the union of its per-file sketches, so a trip in two files counts once.
    """

    def build_sketch(*columns: str) -> Column:
        # xxhash64 skips nulls, so add null flags to keep (null, 7) and (7, null) from colliding.
        return hll_sketch_agg(xxhash64(*columns, *map(isnull, columns)), SKETCH_BITS)

    file_sketches = (
        trips.filter("vendorid IS NOT NULL")
        .groupBy("taxi_type", "source_month")
        .agg(
            count("*").alias("rows"),
            build_sketch("vendorid", "pickup_datetime", "pulocationid").alias("trips"),
            build_sketch("pulocationid", "dolocationid").alias("routes"),
        )
    )
    return (
        file_sketches.withColumn(
            "source_month", explode(array("source_month", lit(None)))
        )
        .groupBy("taxi_type", "source_month")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("trips")).alias("approx_trips"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("approx_routes"),
        )
    )


def estimate_fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of positive fares per service and month."""
    estimates = percentile_approx(
        "fare_amount", list(FARE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        trips.filter(
            "pickup_datetime IS NOT NULL AND fare_amount > 0 AND trip_distance > 0"
        )
        .groupBy(
            "taxi_type", truncate_to_month("pickup_datetime").alias("pickup_month")
        )
        .agg(count("*").alias("trips"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[i] for i, name in enumerate(FARE_QUANTILES)}
        )
        .drop("estimates")
    )


def find_heavy_routes(
    trips: DataFrame, min_share: float = HEAVY_ROUTE_SHARE
) -> DataFrame:
    """Find the routes that account for at least `min_share` of their service's trips.

    Per-task counters for all routes are no larger than a sketch, so exact counts are used.
    """
    valid_trips = trips.dropna(subset=["pulocationid", "dolocationid"])
    route_counts = valid_trips.groupBy("taxi_type", "pulocationid", "dolocationid").agg(
        count("*").alias("approx_trips")
    )
    service_totals = route_counts.groupBy("taxi_type").agg(
        F.sum("approx_trips").alias("service_trips")
    )
    # Safe to broadcast: one row for each of the four services.
    return route_counts.join(broadcast(service_totals), "taxi_type").filter(
        col("approx_trips") >= min_share * col("service_trips")
    )
