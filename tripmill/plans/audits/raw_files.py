"""Data quality checks for the raw monthly files. Each takes raw trips tagged with `taxi_type`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    months_between,
    posexplode,
    size,
    sort_array,
    when,
)

from tripmill.functions.money import sum_or_zero
from tripmill.functions.times import (
    TimeWindow,
    truncate_to_date,
    explode_date_range,
    truncate_to_month,
)
from tripmill.operators.joins import lookup_join
from tripmill.sources.datasets import create_literal_df

PROFILED_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "total_amount",
)

# Alert when daily volume differs from the trailing median by more than the alert factor.
BASELINE_DAYS = 28
VOLUME_ALERT_FACTOR = 2

_FILE_KEY = ("taxi_type", "source_month")


def find_orphan_locations(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Return location IDs missing from the lookup, with row counts and source month ranges."""
    trip_ends = expr("stack(2, 'pickup', pulocationid, 'dropoff', dolocationid)")
    trip_locations = trips.select(
        *_FILE_KEY, trip_ends.alias("trip_end", "location_id")
    ).dropna(subset="location_id")
    known_locations = zone_lookup.selectExpr("locationid AS location_id")
    return (
        lookup_join(trip_locations, known_locations, ["location_id"], "left_anti")
        .groupBy("taxi_type", "trip_end", "location_id")
        .agg(
            count("*").alias("row_count"),
            F.min("source_month").alias("first_month"),
            F.max("source_month").alias("last_month"),
        )
    )


def late_rows(trips: DataFrame) -> DataFrame:
    """Count rows per file whose pickup time is in, before or after the file's month, or is null."""
    monthly_counts = trips.groupBy(
        *_FILE_KEY, truncate_to_month("pickup_datetime").alias("pickup_month")
    ).count()
    months_late = months_between("source_month", "pickup_month").cast("int")
    conditions = {
        "on_time_rows": months_late == 0,
        "late_rows": months_late > 0,
        "early_rows": months_late < 0,
        "undated_rows": months_late.isNull(),
    }
    return monthly_counts.groupBy(*_FILE_KEY).agg(
        F.sum("count").alias("row_count"),
        *(
            sum_or_zero(when(condition, col("count"))).alias(name)
            for name, condition in conditions.items()
        ),
        greatest(F.max(months_late), lit(0)).alias("max_months_late"),
        count("pickup_month").alias("months_touched"),
    )


def profile_columns(
    trips: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile numeric columns per file: null, zero, negative and distinct counts, range and mean.

    All metrics come from a single value histogram, so the exact distinct count adds no cost.
    """
    values = array(*(col(name).cast("double") for name in columns))
    histogram = (
        trips.select(*_FILE_KEY, posexplode(values).alias("place", "value"))
        .groupBy(*_FILE_KEY, "place", "value")
        .count()
    )
    value, frequency = col("value"), col("count")
    conditions = {
        "null_count": value.isNull(),
        "zero_count": value == 0,
        "negative_count": value < 0,
    }
    column_name = lit(list(columns))[col("place")].alias("column_name")
    return histogram.groupBy(*_FILE_KEY, column_name).agg(
        F.sum(frequency).alias("row_count"),
        *(
            sum_or_zero(when(condition, frequency)).alias(name)
            for name, condition in conditions.items()
        ),
        count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (F.sum(value * frequency) / F.sum(when(value.isNotNull(), frequency))).alias(
            "mean_value"
        ),
    )


def volume_alerts(
    trips: DataFrame, taxi_types: Sequence[str], window: TimeWindow
) -> DataFrame:
    """Return the trip count, trailing median and alert status per service and day in `window`."""
    join_keys = ("taxi_type", "pickup_date")
    services = create_literal_df(
        trips.sparkSession, zip(taxi_types), "taxi_type string"
    )
    date_spine = services.withColumn(
        "pickup_date", explode_date_range(window.first_day, window.last_day)
    )
    daily_counts = (
        trips.filter(window.holds("pickup_datetime"))
        .groupBy("taxi_type", truncate_to_date("pickup_datetime").alias("pickup_date"))
        .agg(count("*").alias("trips"))
    )
    trailing_window = (
        Window.partitionBy("taxi_type")
        .orderBy("pickup_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    recent_counts = col("recent")
    trip_count = col("trips")
    baseline = col("baseline")
    median = (
        recent_counts[(BASELINE_DAYS - 1) // 2] + recent_counts[BASELINE_DAYS // 2]
    ) / 2
    status = (
        when(baseline.isNull() | (baseline == 0), "no_baseline")
        .when(trip_count == 0, "missing")
        .when(trip_count < baseline / VOLUME_ALERT_FACTOR, "low")
        .when(trip_count > baseline * VOLUME_ALERT_FACTOR, "high")
        .otherwise("ok")
    )
    return (
        date_spine.join(daily_counts, list(join_keys), "left")
        .fillna(0, ["trips"])
        .withColumn("recent", sort_array(collect_list("trips").over(trailing_window)))
        .withColumn("baseline", when(size(recent_counts) == BASELINE_DAYS, median))
        .select(*join_keys, "trips", "baseline", status.alias("status"))
    )
