"""Reconciliation and drift checks across warehouse layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    initcap,
    isnull,
    lit,
    struct,
    when,
)

from tripmill.functions.money import AMOUNT_SUM_TYPE, sum_or_zero, to_amount
from tripmill.functions.times import truncate_to_month, timestamp_ntz_literal
from tripmill.operators.unions import union_by_name
from tripmill.plans.warehouse.trips import trip_key

_GRAIN = ("service_type", "pickup_month")

# The fact columns that `drift` compares.
DRIFT_INPUT_COLUMNS = (
    "trip_id",
    "service_type",
    "pickup_datetime",
    "dropoff_datetime",
    "total_amount",
)


def reconcile(
    raw: DataFrame, staged: DataFrame, fact: DataFrame, mart: DataFrame
) -> DataFrame:
    """Reconcile row counts and amounts across layers, per service and month.

    Each metric is computed from its own layer rather than derived as the difference of two
    others, so `balanced` is an independent check.
    """
    raw = raw.select(
        initcap("taxi_type").alias("service_type"),
        "pickup_datetime",
        isnull("vendorid").alias("no_vendor"),
        to_amount("total_amount").alias("amount"),
    )
    layer_metrics = [
        _aggregate_by_month(
            raw,
            raw_rows=count("*"),
            no_vendor_rows=count_if("no_vendor"),
            raw_amount=F.sum("amount"),
            dropped_amount=F.sum(when(col("no_vendor"), col("amount"))),
        ),
        _aggregate_by_month(
            _duplicate_totals(staged),
            duplicate_rows=F.sum("rows"),
            dropped_amount=F.sum("amount"),
        ),
        _aggregate_by_month(
            fact, fact_rows=count("*"), fact_amount=F.sum("total_amount")
        ),
        _aggregate_by_month(
            mart.withColumnRenamed("revenue_month", "pickup_datetime"),
            mart_trips=F.sum("total_monthly_trips"),
            mart_amount=F.sum("revenue_monthly_total_amount"),
        ),
    ]
    count_cols = (
        "raw_rows",
        "no_vendor_rows",
        "duplicate_rows",
        "fact_rows",
        "mart_trips",
    )
    amount_cols = ("raw_amount", "dropped_amount", "fact_amount", "mart_amount")
    is_balanced = """raw_rows = no_vendor_rows + duplicate_rows + fact_rows AND fact_rows = mart_trips
                  AND raw_amount = dropped_amount + fact_amount AND fact_amount = mart_amount"""
    return (
        union_by_name(layer_metrics)
        .groupBy(*_GRAIN)
        .agg(
            *(sum_or_zero(name).alias(name) for name in count_cols),
            *(
                sum_or_zero(name).cast(AMOUNT_SUM_TYPE).alias(name)
                for name in amount_cols
            ),
        )
        .withColumn("balanced", expr(is_balanced))
    )


def drift(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the trips an incremental fact load would miss or leave stale, per service and month.

    The load ingests trips after the watermark (the latest stored pickup), so they count as current.
    """
    watermark = stored.agg(F.max("pickup_datetime")).first()[0]
    is_after_watermark = (
        col("pickup_datetime") > timestamp_ntz_literal(watermark)
        if watermark
        else lit(True)
    )
    version = struct("dropoff_datetime", "total_amount")
    stored_version = col("kept")
    stored_trips = stored.select("trip_id", version.alias("kept"))
    joined = rebuilt.join(stored_trips.hint("merge"), "trip_id", "left")
    amount_diff = sum_or_zero("total_amount") - sum_or_zero("kept.total_amount")
    return _aggregate_by_month(
        joined.withColumn(
            "kept", when(is_after_watermark, version).otherwise(stored_version)
        ),
        full_trips=count("*"),
        missing_trips=count_if(stored_version.isNull()),
        stale_trips=count_if(stored_version != version),
        amount_gap=amount_diff.cast(AMOUNT_SUM_TYPE),
    )


def _aggregate_by_month(df: DataFrame, **metrics: Column) -> DataFrame:
    grouped = df.groupBy(
        "service_type", truncate_to_month("pickup_datetime").alias("pickup_month")
    )
    return grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))


def _duplicate_totals(staged: DataFrame) -> DataFrame:
    """Return the row count and amount that deduplication should drop for each duplicated trip."""
    sort_key = expr(
        "struct(isnull(dropoff_datetime), dropoff_datetime, isnull(total_amount), -total_amount, "
        "coalesce(total_amount, 0) AS amount)"
    )
    return (
        staged.groupBy(*trip_key())
        .agg(
            F.min("pickup_datetime").alias("pickup_datetime"),
            (count("*") - 1).alias("rows"),
            (F.sum("total_amount") - F.min(sort_key)["amount"]).alias("amount"),
        )
        .filter("rows > 0")
    )
