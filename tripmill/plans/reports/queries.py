"""Entry points that run each report from a directory of input tables.

Each derives only the fact columns it needs. If the warehouse is already built, pass its stored
fact table or mart to the report functions instead.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmill.functions.times import TimeWindow
from tripmill.plans.reports import demand, estimates, for_hire, revenue
from tripmill.plans.warehouse.marts import (
    TOTALS_INPUT_COLUMNS,
    aggregate_monthly_zone_totals,
)
from tripmill.plans.warehouse.staging import staged_trips
from tripmill.plans.warehouse.trips import derive_fact
from tripmill.sources.datasets import Dataset, Inputs, raw_trips
from tripmill.sources.schemas import SERVICE_SCHEMAS

COMPARED_ZONES = (
    "Ostrel Market North",
    "Ostrel Market South",
    "Quillon Basin",
    "Varrow Heights",
)


def annual_zone_revenue(
    spark: SparkSession,
    data_dir: str,
    year: int = 2020,
    service: str = "Green",
    zones: Sequence[str] = COMPARED_ZONES,
) -> DataFrame:
    """Rank the given pickup zones by one service's revenue in one year."""
    data = Dataset(spark, data_dir)
    mart = _build_filtered_mart(
        data, service, TimeWindow.of_days(date(year, 1, 1), date(year, 12, 31))
    )
    return revenue.rank_zones_by_annual_revenue(
        mart, data["taxi_zone_lookup"], year, service, zones
    )


def monthly_trip_total(
    spark: SparkSession,
    data_dir: str,
    service: str = "Green",
    month: date = date(2019, 10, 1),
) -> DataFrame:
    """Count one service's trips in one month."""
    mart = _build_filtered_mart(
        Dataset(spark, data_dir), service, TimeWindow.of_month(month)
    )
    return revenue.get_monthly_trip_total(mart, service, month)


def top_zones_per_month(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank the top pickup zones by revenue for each service and month."""
    return revenue.get_top_zones(_build_mart(Dataset(spark, data_dir)), count)


def zone_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's revenue month over month and year over year."""
    return revenue.compute_zone_growth(_build_mart(Dataset(spark, data_dir)))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips and revenue by service, borough and zone, with subtotals and a grand total."""
    return demand.build_revenue_rollup(
        derive_fact(Dataset(spark, data_dir), demand.ROLLUP_INPUT_COLUMNS)
    )


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly origin-destination matrix between boroughs."""
    return demand.aggregate_borough_flows(
        derive_fact(Dataset(spark, data_dir), demand.FLOWS_INPUT_COLUMNS)
    )


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's trip count and mean total amount by weekday and hour."""
    return demand.build_hourly_profile(
        derive_fact(Dataset(spark, data_dir), demand.HOURLY_INPUT_COLUMNS)
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 90th percentile of trip duration for every route."""
    return demand.compute_route_duration_percentiles(
        derive_fact(Dataset(spark, data_dir), demand.DURATIONS_INPUT_COLUMNS)
    )


def service_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all four services by their share of each borough's monthly pickups."""
    data = Dataset(spark, data_dir)
    return demand.market_share(
        raw_trips(data, SERVICE_SCHEMAS), data["taxi_zone_lookup"]
    )


def fhvhv_license_trips(
    spark: SparkSession, data_dir: str, license_num: str = "HV0003"
) -> DataFrame:
    """Extract the timestamps and locations of all trips for one high-volume operator."""
    return for_hire.select_operator_trips(
        Dataset(spark, data_dir)["fhvhv_tripdata"], license_num
    )


def fhvhv_base_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive trip dates and the encoded base ID for every high-volume trip."""
    return for_hire.with_base_ids(Dataset(spark, data_dir)["fhvhv_tripdata"])


def fhv_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each for-hire base's monthly trips, shared rides, cross-base trips and data gaps."""
    return for_hire.aggregate_base_activity(Dataset(spark, data_dir)["fhv_tripdata"])


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each high-volume operator's daily peak number of concurrent trips."""
    return for_hire.compute_peak_concurrency(Dataset(spark, data_dir)["fhvhv_tripdata"])


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips and routes per file and per service to monitor for duplicates."""
    return estimates.estimate_distinct_trips(raw_trips(Dataset(spark, data_dir)))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of fares per service and month."""
    return estimates.estimate_fare_quantiles(raw_trips(Dataset(spark, data_dir)))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest routes of each service."""
    return estimates.find_heavy_routes(
        raw_trips(Dataset(spark, data_dir), SERVICE_SCHEMAS)
    )


def _build_mart(data: Inputs) -> DataFrame:
    return aggregate_monthly_zone_totals(derive_fact(data, TOTALS_INPUT_COLUMNS))


def _build_filtered_mart(data: Inputs, service: str, window: TimeWindow) -> DataFrame:
    # All versions of a trip share a service and pickup second, so the filter can be pushed down
    # to the scan, ahead of deduplication.
    predicate = (col("service_type") == service) & window.holds("pickup_datetime")
    return aggregate_monthly_zone_totals(
        derive_fact(data, TOTALS_INPUT_COLUMNS, staged_trips(data).filter(predicate))
    )
