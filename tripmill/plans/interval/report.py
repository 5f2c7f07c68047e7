"""Daily report aggregations, and data quality checks for the report and its upstream tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, try_divide

from tripmill.functions.labels import fill_label
from tripmill.functions.money import sum_cents
from tripmill.functions.times import truncate_to_date, truncate_to_month
from tripmill.operators.checks import (
    RowCheck,
    min_completeness,
    no_duplicate_rows,
    non_negative,
    not_null,
    positive,
    unique,
)
from tripmill.plans.interval.staging import UNKNOWN

REPORT_GRAIN = ("pickup_date", "taxi_type", "payment_type_name")

# Map each report column to the staged column it aggregates.
TOTALS = {
    "total_fare": "fare_amount",
    "total_tip": "tip_amount",
    "total_amount": "total_amount",
}
MEANS = {
    "avg_fare": "fare_amount",
    "avg_tip": "tip_amount",
    "avg_trip_distance": "trip_distance",
    "avg_passenger_count": "passenger_count",
}

LOOKUP_CHECKS = [
    *not_null("payment_type_id", "payment_type_name"),
    unique("payment_type_id"),
]

_MEASURE_COLUMNS = ("passenger_count", "trip_distance", "total_amount")
_CHARGE_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")
STAGING_CHECKS = [
    *not_null(
        "trip_id", "vendor_id", "payment_type", *_MEASURE_COLUMNS, *_CHARGE_COLUMNS
    ),
    *not_null("tpep_pickup_datetime", "tpep_dropoff_datetime", "pickup_datetime"),
    *positive(*_MEASURE_COLUMNS),
    *non_negative(*_CHARGE_COLUMNS),
    no_duplicate_rows("no_duplicate_trips", "trip_id"),
    min_completeness("payment_type_coverage", "payment_type_name", 0.95),
]

REPORT_CHECKS = [
    *not_null(*REPORT_GRAIN, "trip_count", *TOTALS, *MEANS, "max_fare", "min_fare"),
    *positive("trip_count", "avg_trip_distance", "avg_passenger_count"),
    *non_negative(*TOTALS, "avg_fare", "avg_tip", "max_fare", "min_fare"),
    no_duplicate_rows("no_duplicate_aggregations", *REPORT_GRAIN),
    RowCheck(
        "positive_trip_counts", "trip_count", "trip_count IS NULL OR trip_count <= 0"
    ),
]


def daily_report(staged_df: DataFrame) -> DataFrame:
    """Return trip counts, totals, averages and min/max fares by day, taxi type and payment type."""
    return report_from_subtotals(compute_subtotals(staged_df))


def compute_subtotals(staged_df: DataFrame, *extra_group_keys: Column) -> DataFrame:
    """Compute partial aggregates of the report metrics that can be rolled up to a coarser grain."""
    return staged_df.groupBy(
        truncate_to_date("pickup_datetime").alias("pickup_date"),
        fill_label("taxi_type", UNKNOWN).alias("taxi_type"),
        fill_label("payment_type_name", UNKNOWN).alias("payment_type_name"),
        *extra_group_keys,
    ).agg(
        count("*").alias("trip_count"),
        *(
            F.sum(name).alias(f"sum_{name}")
            for name in sorted({*(TOTALS | MEANS).values()})
        ),
        *(count(name).alias(f"count_{name}") for name in MEANS.values()),
        F.max("fare_amount").alias("max_fare"),
        F.min("fare_amount").alias("min_fare"),
    )


def report_from_subtotals(subtotals_df: DataFrame) -> DataFrame:
    return subtotals_df.groupBy(*REPORT_GRAIN).agg(
        F.sum("trip_count").alias("trip_count"),
        *(F.sum(f"sum_{source}").alias(name) for name, source in TOTALS.items()),
        *(
            try_divide(F.sum(f"sum_{source}"), F.sum(f"count_{source}")).alias(name)
            for name, source in MEANS.items()
        ),
        F.max("max_fare").alias("max_fare"),
        F.min("min_fare").alias("min_fare"),
    )


def sort_report(report_df: DataFrame) -> DataFrame:
    """Sort by pickup date descending, then by taxi type and payment type."""
    return report_df.orderBy(desc("pickup_date"), "taxi_type", "payment_type_name")


def monthly_log_totals(raw_df: DataFrame) -> DataFrame:
    """Total raw log rows and amounts by taxi type and pickup month, for source reconciliation."""
    return raw_df.groupBy(
        "taxi_type", truncate_to_month("pickup_datetime").alias("pickup_month")
    ).agg(
        count("*").alias("row_count"), sum_cents("total_amount").alias("total_amount")
    )
