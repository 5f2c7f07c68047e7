"""Fare consistency checks. Both functions take raw metered trips tagged with `taxi_type`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, least, lit

from tripmill.functions.money import CENTS_TYPE, to_cents
from tripmill.functions.parsing import safe_cast
from tripmill.functions.times import truncate_to_month

# Components of `total_amount`, except the green service's `ehail_fee`, which arrives as a string.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)

# Columns that, together with the absolute amount, match a reversal to its original charge.
TRIP_MATCH_KEY = (
    "taxi_type",
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
)


def find_total_mismatches(trips: DataFrame) -> DataFrame:
    """Count and sum discrepancies between trip totals and itemized charges, per file and vendor."""
    charges = [*map(to_cents, CHARGE_COLUMNS), safe_cast("ehail_fee", CENTS_TYPE)]
    discrepancy = to_cents("total_amount") - sum(
        coalesce(charge, lit(0)) for charge in charges
    )
    return (
        trips.filter("total_amount IS NOT NULL")
        .withColumn("gap", discrepancy)
        .groupBy("taxi_type", "source_month", "vendorid")
        .agg(
            count("*").alias("trips"),
            count_if(col("gap") != 0).alias("mismatched_trips"),
            F.sum("gap").cast(CENTS_TYPE).alias("net_gap"),
            F.sum(F.abs("gap")).cast(CENTS_TYPE).alias("absolute_gap"),
        )
    )


def match_reversals(trips: DataFrame) -> DataFrame:
    """Summarize matched and unmatched reversals (negative totals) per service and month.

    Reversals match charges one to one. Rows with the same trip and amount are interchangeable, so
    the match count is the smaller of the reversal and charge counts, which avoids a self-join.
    """
    total = col("total")
    match_counts = (
        trips.withColumn("total", to_cents("total_amount"))
        .filter("pickup_datetime IS NOT NULL AND total_amount != 0")
        .groupBy(*TRIP_MATCH_KEY, F.abs(total).alias("amount"))
        .agg(
            count_if(total < 0).alias("reversals"), count_if(total > 0).alias("charges")
        )
        .filter("reversals > 0")
        .withColumn("matched", least("reversals", "charges"))
    )
    return match_counts.groupBy(
        "taxi_type", truncate_to_month("pickup_datetime").alias("pickup_month")
    ).agg(
        F.sum("reversals").alias("reversals"),
        F.sum("matched").alias("matched_reversals"),
        expr("sum(amount * matched)").cast(CENTS_TYPE).alias("matched_amount"),
        expr("sum(amount * (reversals - matched))")
        .cast(CENTS_TYPE)
        .alias("unmatched_amount"),
    )
