"""Dimension tables and the monthly revenue mart."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from tripmill.functions.labels import UNKNOWN_ZONE, fill_label, vendor_name
from tripmill.functions.money import exact_mean
from tripmill.functions.times import truncate_to_month

REVENUE_GRAIN = ("pickup_zone", "revenue_month", "service_type")

# Maps each revenue column in the mart to the fact column it sums.
REVENUE_SUMS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_ehail_fee": "ehail_fee",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
}

# Fact columns required by `aggregate_monthly_zone_totals` and `monthly_zone_revenue`.
_GRAIN_INPUT_COLUMNS = ("pickup_zone", "pickup_datetime", "service_type")
TOTALS_INPUT_COLUMNS = (*_GRAIN_INPUT_COLUMNS, "total_amount")
REVENUE_INPUT_COLUMNS = (
    *_GRAIN_INPUT_COLUMNS,
    *REVENUE_SUMS.values(),
    "passenger_count",
    "trip_distance",
)


def zone_dimension(zone_lookup: DataFrame) -> DataFrame:
    """Build the zone dimension with one row per location. Zone names are not unique."""
    return zone_lookup.selectExpr(
        "locationid AS location_id", "borough", "zone", "service_zone"
    )


def vendor_dimension(trips: DataFrame) -> DataFrame:
    """Build the vendor dimension with one row per distinct vendor in `trips`."""
    return (
        trips.select("vendor_id")
        .distinct()
        .withColumn("vendor_name", vendor_name("vendor_id"))
    )


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Aggregate fare components, trip counts and averages by pickup zone, month and service."""
    return _group_by_zone_and_month(fact).agg(
        *(
            F.sum(fact_column).alias(alias)
            for alias, fact_column in REVENUE_SUMS.items()
        ),
        count("*").alias("total_monthly_trips"),
        avg("passenger_count").alias("avg_monthly_passenger_count"),
        exact_mean("trip_distance").alias("avg_monthly_trip_distance"),
    )


def aggregate_monthly_zone_totals(fact: DataFrame) -> DataFrame:
    """Aggregate only total amount and trip count, which most reports need, at the mart's grain."""
    return _group_by_zone_and_month(fact).agg(
        F.sum("total_amount").alias("revenue_monthly_total_amount"),
        count("*").alias("total_monthly_trips"),
    )


def _group_by_zone_and_month(fact: DataFrame) -> GroupedData:
    return fact.groupBy(
        fill_label("pickup_zone", UNKNOWN_ZONE).alias("pickup_zone"),
        truncate_to_month("pickup_datetime").alias("revenue_month"),
        "service_type",
    )
