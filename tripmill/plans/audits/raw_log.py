"""Audits of the interval job's raw log: rows staging rejects or merges, and issues it masks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    rint,
    struct,
    when,
)

from tripmill.functions.money import CENTS_TYPE, sum_cents, sum_or_zero, to_cents
from tripmill.functions.times import truncate_to_date, truncate_to_month
from tripmill.operators.joins import lookup_join
from tripmill.operators.ranking import share_of_total
from tripmill.operators.unions import tagged_union
from tripmill.plans.interval.staging import COMPOSITE_KEY, is_valid, rejection_reason
from tripmill.sources.scratch import stash
from tripmill.sources.tables import Table

MIN_MATCH_RATE = 0.95

# The three keys that the jobs use to deduplicate trips, in raw column names.
TRIP_KEYS = {
    "warehouse": ("taxi_type", "vendorid", "tpep_pickup_datetime", "pulocationid"),
    "interval": ("vendorid", "tpep_pickup_datetime", "passenger_count"),
    "composite": COMPOSITE_KEY,
}

# Rows that differ in these columns have different routes, so they are distinct trips.
_ROUTE_COLUMNS = ("pulocationid", "dolocationid", "trip_distance")

_FETCH_KEY = ("taxi_type", "extracted_at")


def quarantine(extracts: DataFrame, quarantine_table: Table) -> DataFrame:
    """Quarantine each rejected row with its reason, and count all rows by taxi type and reason."""
    quarantine_table.replace(
        extracts.filter(~is_valid()).withColumn("reason", rejection_reason())
    )
    reason = coalesce(rejection_reason(), lit("valid")).alias("reason")
    counts = extracts.groupBy("taxi_type", reason).agg(count("*").alias("row_count"))
    return counts.withColumn("row_share", share_of_total("row_count", "taxi_type"))


def payment_coverage(staged: DataFrame, payment_lookup: DataFrame) -> DataFrame:
    """Compute the payment lookup match rate per day and taxi type.

    Staging labels unmatched codes `unknown`, so a null check on the name would miss them.
    """
    group_keys = ("pickup_date", "taxi_type")
    code_counts = staged.groupBy(
        truncate_to_date("pickup_datetime").alias("pickup_date"),
        "taxi_type",
        "payment_type",
    ).count()
    known_codes = payment_lookup.selectExpr(
        "payment_type_id AS payment_type", "true AS listed"
    )
    return (
        lookup_join(code_counts, known_codes, ["payment_type"])
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("trips"),
            sum_or_zero(when(col("listed"), col("count"))).alias("matched_trips"),
            count_if(isnull("listed")).alias("unmatched_codes"),
        )
        .withColumn("match_rate", col("matched_trips") / col("trips"))
        .withColumn("passed", col("match_rate") > MIN_MATCH_RATE)
    )


def compare_keys(extracts: DataFrame) -> DataFrame:
    """Count the valid rows kept and removed by each deduplication key, and its key collisions."""
    valid_trips = extracts.filter(is_valid()).withColumn(
        "passenger_count", rint("passenger_count")
    )

    def compute_dedup_stats(key: tuple[str, ...]) -> DataFrame:
        route_counts = valid_trips.groupBy(*dict.fromkeys(key + _ROUTE_COLUMNS)).count()
        key_counts = route_counts.groupBy(*key).agg(
            F.sum("count").alias("rows"), count("*").alias("journeys")
        )
        return key_counts.agg(
            count("*").alias("kept_rows"),
            sum_or_zero(col("rows") - 1).alias("removed_rows"),
            coalesce(F.max("rows"), lit(0)).alias("largest_group"),
            count_if(col("journeys") > 1).alias("mixed_groups"),
        )

    return tagged_union(
        "key_name", {name: compute_dedup_stats(key) for name, key in TRIP_KEYS.items()}
    )


def find_changed_amounts(extracts: DataFrame) -> DataFrame:
    """Return the trips whose total or tip changed since their previous fetch.

    Amounts are first summed per trip and fetch, so the window contains no duplicates.
    """
    trip_key = TRIP_KEYS["warehouse"]
    versions = (
        extracts.dropna(subset=list(trip_key))
        .groupBy(*trip_key, "extracted_at")
        .agg(
            sum_or_zero(to_cents("total_amount")).cast(CENTS_TYPE).alias("new_total"),
            sum_or_zero(to_cents("tip_amount")).cast(CENTS_TYPE).alias("new_tip"),
        )
    )
    trip_window = Window.partitionBy(*trip_key).orderBy("extracted_at")
    return versions.select(
        *trip_key,
        "extracted_at",
        lag("extracted_at").over(trip_window).alias("previous_extracted_at"),
        lag("new_total").over(trip_window).alias("old_total"),
        "new_total",
        lag("new_tip").over(trip_window).alias("old_tip"),
        "new_tip",
    ).filter("old_total != new_total OR old_tip != new_tip")


def infer_fetched_files(extracts: DataFrame) -> DataFrame:
    """Return each fetch with its `file_month` and that file's previous and next fetch times.

    The log has no file names, so `file_month` is inferred as the fetch's most frequent pickup
    month. Ties go to the earliest month.
    """
    grouped_by_month = extracts.filter("tpep_pickup_datetime IS NOT NULL").groupBy(
        *_FETCH_KEY, truncate_to_month("tpep_pickup_datetime").alias("month")
    )
    most_frequent_month = F.min(struct(-col("count"), "month"))["month"].alias(
        "file_month"
    )
    file_window = Window.partitionBy("taxi_type", "file_month").orderBy("extracted_at")
    return (
        grouped_by_month.count()
        .groupBy(*_FETCH_KEY)
        .agg(most_frequent_month)
        .withColumn("previous_extracted_at", lag("extracted_at").over(file_window))
        .withColumn("next_extracted_at", lead("extracted_at").over(file_window))
    )


def compute_fetch_churn(extracts: DataFrame) -> DataFrame:
    """Count each fetch's trips, and those added and withdrawn since the file's previous fetch.

    Staging keeps the last seen version of each trip, so withdrawn trips stay in the report.
    `withdrawn_amount` is their total amount in the previous fetch.
    """
    trip_key = TRIP_KEYS["warehouse"]
    fetches = stash(infer_fetched_files(extracts))
    # Emit each row for both its own fetch and the next one to avoid a self-join between fetches.
    stack_expr = (
        "stack(2, extracted_at, true, next_extracted_at, false) AS (extracted_at, own)"
    )
    trip_presence = (
        lookup_join(
            extracts.dropna(subset=list(trip_key)), fetches, _FETCH_KEY, "inner"
        )
        .selectExpr(*trip_key, "total_amount", stack_expr)
        .filter("extracted_at IS NOT NULL")
        .groupBy(*trip_key, "extracted_at")
        .agg(
            bool_or("own").alias("now"),
            bool_or(~col("own")).alias("before"),
            sum_cents("total_amount").alias("amount"),
        )
    )
    is_withdrawn = ~col("now")
    churn_metrics = trip_presence.groupBy(*_FETCH_KEY).agg(
        count_if("now").alias("trips"),
        count_if(~col("before")).alias("added_trips"),
        count_if(is_withdrawn).alias("withdrawn_trips"),
        sum_or_zero(when(is_withdrawn, col("amount")))
        .cast(CENTS_TYPE)
        .alias("withdrawn_amount"),
    )
    return fetches.drop("next_extracted_at").join(churn_metrics, list(_FETCH_KEY))
