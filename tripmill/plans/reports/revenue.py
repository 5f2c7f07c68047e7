"""Reports on the revenue mart. The mart has one row per zone, month and service, so it is small."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    when,
)

from tripmill.functions.money import AMOUNT_SUM_TYPE
from tripmill.operators.joins import lookup_join
from tripmill.operators.ranking import share_of_total, top_n_rows

_REVENUE_COLUMN = "revenue_monthly_total_amount"


def rank_zones_by_annual_revenue(
    mart: DataFrame,
    zone_lookup: DataFrame,
    year: int,
    service: str,
    zone_names: Sequence[str],
) -> DataFrame:
    """Rank the given zones by one service's revenue in one year.

    Joining the mart to the zone lookup by name fans out to one row per location with that name.
    `annual_revenue` includes this fan-out; `revenue_once` is the actual revenue.
    """
    predicate = (
        (F.year("revenue_month") == year)
        & (col("service_type") == service)
        & col("pickup_zone").isin(*zone_names)
    )
    zone_totals = (
        mart.filter(predicate)
        .groupBy("pickup_zone")
        .agg(F.sum(_REVENUE_COLUMN).alias("earned"))
    )
    id_counts = zone_lookup.groupBy(col("zone").alias("pickup_zone")).agg(
        count("*").alias("zone_ids")
    )
    revenue = lookup_join(zone_totals, id_counts, ["pickup_zone"], "inner").select(
        "pickup_zone",
        "zone_ids",
        col("earned").cast(AMOUNT_SUM_TYPE).alias("revenue_once"),
        expr("earned * zone_ids").cast(AMOUNT_SUM_TYPE).alias("annual_revenue"),
    )
    order_by = [desc_nulls_last("annual_revenue"), "pickup_zone"]
    ranked = top_n_rows(revenue, order_by, len(zone_names), "revenue_rank")
    return ranked.select(*revenue.columns, "revenue_rank")


def get_monthly_trip_total(mart: DataFrame, service: str, month: date) -> DataFrame:
    """Return one row with a service's trip count for a month (null if there were no trips)."""
    return mart.filter(
        (col("service_type") == service) & (col("revenue_month") == month)
    ).agg(
        lit(service).alias("service_type"),
        lit(month).alias("revenue_month"),
        F.sum("total_monthly_trips").alias("total_trips"),
    )


def get_top_zones(mart: DataFrame, top_n: int) -> DataFrame:
    """Return the top zones by revenue for each service and month, with their revenue share."""
    group_key = ("service_type", "revenue_month")
    rank_window = Window.partitionBy(*group_key).orderBy(
        desc(_REVENUE_COLUMN), "pickup_zone"
    )
    ranked = mart.dropna(subset=["revenue_month", _REVENUE_COLUMN]).select(
        *group_key,
        row_number().over(rank_window).alias("revenue_rank"),
        "pickup_zone",
        col(_REVENUE_COLUMN).alias("revenue"),
        col("total_monthly_trips").alias("trips"),
        share_of_total(_REVENUE_COLUMN, *group_key).alias("revenue_share"),
    )
    return ranked.filter(col("revenue_rank") <= top_n)


def compute_zone_growth(mart: DataFrame) -> DataFrame:
    """Return monthly zone revenue with prior-month, prior-year and YTD revenue and YoY growth."""
    series_key = ("pickup_zone", "service_type")
    month_index = F.year("revenue_month") * 12 + F.month("revenue_month")

    def lag_revenue(months: int) -> Column:
        # A range frame offsets by calendar month, so months without trips don't shift the lag.
        lag_window = (
            Window.partitionBy(*series_key)
            .orderBy(month_index)
            .rangeBetween(-months, -months)
        )
        return F.max("revenue").over(lag_window)

    ytd_window = Window.partitionBy(*series_key, F.year("revenue_month")).orderBy(
        "revenue_month"
    )
    revenue = col("revenue")
    prior_year_revenue = col("prior_year_revenue")
    yoy_growth = (revenue - prior_year_revenue).cast(
        "double"
    ) / prior_year_revenue.cast("double")
    return (
        mart.filter("revenue_month IS NOT NULL")
        .select(
            *series_key,
            "revenue_month",
            coalesce(_REVENUE_COLUMN, lit(0)).alias("revenue"),
        )
        .withColumns(
            {
                "prior_month_revenue": lag_revenue(1),
                "prior_year_revenue": lag_revenue(12),
            }
        )
        .withColumn("yoy_growth", when(prior_year_revenue > 0, yoy_growth))
        .withColumn(
            "ytd_revenue", F.sum(revenue).over(ytd_window).cast(AMOUNT_SUM_TYPE)
        )
    )
