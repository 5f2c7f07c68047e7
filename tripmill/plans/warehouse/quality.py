"""Data quality tests for the warehouse models and freshness checks for the raw sources."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tripmill.functions.times import seconds_between, timestamp_ntz_literal
from tripmill.operators.checks import (
    Check,
    accepted_values,
    not_null,
    primary_key,
    relationships,
    unique_combination,
)
from tripmill.operators.unions import union_by_name
from tripmill.plans.warehouse.marts import REVENUE_GRAIN
from tripmill.plans.warehouse.staging import SERVICE_TYPES
from tripmill.sources.datasets import Inputs, strip_time_prefix

SOURCE_TABLES = ("green_tripdata", "yellow_tripdata", "fhv_tripdata")
WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 48

_TRIP_TESTS = [
    *primary_key("trip_id", by_hash=True),
    *not_null("vendor_id", "service_type", "pickup_datetime", "total_amount"),
    accepted_values("service_type", SERVICE_TYPES),
]

MODEL_TESTS = {
    "payment_type_lookup": primary_key("payment_type"),
    "stg_green_tripdata": not_null("vendor_id", "pickup_datetime"),
    "stg_yellow_tripdata": not_null("vendor_id", "pickup_datetime"),
    "stg_fhv_tripdata": not_null("dispatching_base_num", "pickup_datetime"),
    "int_trips": _TRIP_TESTS,
    "fct_trips": _TRIP_TESTS,
    "dim_zones": primary_key("location_id"),
    "dim_vendors": primary_key("vendor_id"),
    "fct_monthly_zone_revenue": [
        unique_combination(*REVENUE_GRAIN),
        *not_null(
            *REVENUE_GRAIN, "revenue_monthly_total_amount", "total_monthly_trips"
        ),
        accepted_values("service_type", SERVICE_TYPES),
    ],
}


def get_model_tests(model: str, read_model: Callable[[str], DataFrame]) -> list[Check]:
    """Return a model's tests. `read_model` loads the models referenced by its foreign keys."""
    tests = list(MODEL_TESTS[model])
    if model == "fct_trips":
        zones = read_model("dim_zones")
        for column in ("pickup_location_id", "dropoff_location_id"):
            tests.append(relationships(column, zones, "location_id"))
    return tests


def check_source_freshness(data: Inputs, now: datetime) -> DataFrame:
    """Return each source's latest pickup time, its age and a pass, warn or error status.

    A single future-dated pickup would mask a stale source, so `past_status` repeats the check
    using only pickups up to `now`.
    """
    pickup = col("pickup_datetime")
    as_of = timestamp_ntz_literal(now)

    def age_hours(timestamp_column: str) -> Column:
        return seconds_between(timestamp_column, as_of) / 3600

    def freshness_status(timestamp_column: str) -> Column:
        age = age_hours(timestamp_column)
        pass_case = when(age <= WARN_AFTER_HOURS, "pass")
        return pass_case.when(age <= ERROR_AFTER_HOURS, "warn").otherwise("error")

    latest_pickups = union_by_name(
        strip_time_prefix(data[source]).agg(
            lit(source).alias("source_table"),
            F.max(pickup).alias("newest_pickup"),
            F.max(when(pickup <= as_of, pickup)).alias("newest_past_pickup"),
        )
        for source in SOURCE_TABLES
    )
    return latest_pickups.select(
        "source_table",
        "newest_pickup",
        age_hours("newest_pickup").alias("age_hours"),
        freshness_status("newest_pickup").alias("status"),
        "newest_past_pickup",
        freshness_status("newest_past_pickup").alias("past_status"),
    )
