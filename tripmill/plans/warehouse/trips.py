"""Build the trip fact table: deduplicate staged rows and add trip IDs, payment labels and zones.

A trip's natural key is its service, vendor, pickup time (to the second) and pickup location.
Meters can resend a trip, sometimes with different values, so deduplication must be deterministic.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, desc_nulls_last, lit

from tripmill.functions import ColumnOrName
from tripmill.functions.keys import surrogate_key
from tripmill.functions.labels import fill_label
from tripmill.functions.money import AMOUNT_TYPE
from tripmill.functions.times import (
    count_minute_boundaries,
    epoch_second,
    format_timestamp,
)
from tripmill.operators.dedup import keep_best, keep_best_in_ranges
from tripmill.operators.joins import lookup_join
from tripmill.plans.warehouse.marts import zone_dimension
from tripmill.plans.warehouse.staging import staged_trips
from tripmill.sources.datasets import Inputs

# Schema contract for the fact table, validated before every write.
FACT_COLUMNS = {
    "trip_id": "string",
    "vendor_id": "bigint",
    "service_type": "string",
    "rate_code_id": "bigint",
    "pickup_location_id": "bigint",
    "pickup_borough": "string",
    "pickup_zone": "string",
    "dropoff_location_id": "bigint",
    "dropoff_borough": "string",
    "dropoff_zone": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "passenger_count": "int",
    "trip_distance": AMOUNT_TYPE,
    "trip_type": "int",
    "trip_duration_minutes": "bigint",
    "fare_amount": AMOUNT_TYPE,
    "extra": AMOUNT_TYPE,
    "mta_tax": AMOUNT_TYPE,
    "tip_amount": AMOUNT_TYPE,
    "tolls_amount": AMOUNT_TYPE,
    "ehail_fee": AMOUNT_TYPE,
    "improvement_surcharge": AMOUNT_TYPE,
    "total_amount": AMOUNT_TYPE,
    "payment_type": "bigint",
    "payment_type_description": "string",
}

# Duplicates with the same dropoff time are ranked by these columns in order, each descending.
TIE_BREAKERS = (
    "total_amount",
    "dropoff_location_id",
    "ehail_fee",
    "extra",
    "fare_amount",
    "improvement_surcharge",
    "mta_tax",
    "passenger_count",
    "payment_type",
    "pickup_datetime",
    "rate_code_id",
    "store_and_fwd_flag",
    "tip_amount",
    "tolls_amount",
    "trip_distance",
    "trip_type",
)

# Maps lookup-derived fact columns to the tie-breaker column used as their join key.
LOOKUP_JOIN_KEYS = {
    "dropoff_borough": "dropoff_location_id",
    "dropoff_zone": "dropoff_location_id",
    "payment_type_description": "payment_type",
}

# Default code and description for a missing payment type.
DEFAULT_PAYMENT_TYPE = 0
UNKNOWN_PAYMENT_LABEL = "Unknown"


def trip_key() -> list[ColumnOrName]:
    """Return the trip deduplication key. The pickup second comes first for the fastest sort."""
    return [
        epoch_second("pickup_datetime"),
        "pickup_location_id",
        "vendor_id",
        "service_type",
    ]


def best_versions(
    trips: DataFrame,
    tie_breakers: Collection[str] = TIE_BREAKERS,
    clustered: bool = False,
) -> DataFrame:
    """Keep one row per trip, ranked by earliest dropoff and then `tie_breakers`, with nulls last.

    `clustered` range-partitions by pickup time, so the result can be written without rebalancing.
    """
    sort_order = [
        asc_nulls_last("dropoff_datetime"),
        *map(desc_nulls_last, tie_breakers),
    ]
    return (keep_best_in_ranges if clustered else keep_best)(
        trips, trip_key(), sort_order
    )


def deduplicate(
    staged: DataFrame, payment_types: DataFrame, clustered: bool = False
) -> DataFrame:
    """Deduplicate staged trips and add the trip ID and payment description."""
    trips = _with_payment_description(
        _deduplicate_with_trip_id(staged, TIE_BREAKERS, clustered), payment_types
    )
    return trips.select(*(name for name in FACT_COLUMNS if name in trips.columns))


def trip_fact(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add duration and both zones to deduplicated trips. Unmatched locations get null zones."""
    trips_with_zones = with_zone(with_zone(trips, zones, "pickup"), zones, "dropoff")
    return _with_duration(trips_with_zones).select(*FACT_COLUMNS)


def derive_fact(
    data: Inputs,
    columns: Collection[str] = FACT_COLUMNS,
    staged: DataFrame | None = None,
    exact_pickups: bool = False,
    clustered: bool = False,
) -> DataFrame:
    """Compute the requested fact columns directly from the raw tables or from `staged` rows.

    Tie-breakers after the last requested column cannot affect the output. Pruning them lets a
    totals report read and shuffle five columns instead of twenty. Reports only need pickup times
    to the second, so fractional seconds may come from another duplicate unless `exact_pickups`
    is set. With `clustered`, the result can be written or merged without rebalancing.
    """
    required_columns = {LOOKUP_JOIN_KEYS.get(name, name) for name in columns}
    if not exact_pickups:
        required_columns.discard("pickup_datetime")
    num_tie_breakers = max(
        (i + 1 for i, name in enumerate(TIE_BREAKERS) if name in required_columns),
        default=0,
    )
    staged = staged_trips(data) if staged is None else staged
    trips = _with_duration(
        _deduplicate_with_trip_id(staged, TIE_BREAKERS[:num_tie_breakers], clustered)
    )
    if "payment_type_description" in columns:
        trips = _with_payment_description(trips, data["payment_type_lookup"])
    for prefix in ("pickup", "dropoff"):
        if f"{prefix}_borough" in columns or f"{prefix}_zone" in columns:
            trips = with_zone(trips, zone_dimension(data["taxi_zone_lookup"]), prefix)
    return trips.select(*columns)


def with_zone(trips: DataFrame, zones: DataFrame, prefix: str) -> DataFrame:
    """Add `<prefix>_borough` and `<prefix>_zone` by joining `zones` on `<prefix>_location_id`."""
    zone_lookup = zones.selectExpr(
        *(f"{c} AS {prefix}_{c}" for c in ("location_id", "borough", "zone"))
    )
    return lookup_join(trips, zone_lookup, [f"{prefix}_location_id"])


def _deduplicate_with_trip_id(
    staged: DataFrame, tie_breakers: Collection[str], clustered: bool
) -> DataFrame:
    # Hash the ID after the shuffle so it is computed once per trip and adds no shuffle data.
    trips = staged.withColumn(
        "payment_type", coalesce("payment_type", lit(DEFAULT_PAYMENT_TYPE))
    )
    pickup = format_timestamp("pickup_datetime")
    trip_id = surrogate_key("vendor_id", pickup, "pickup_location_id", "service_type")
    return best_versions(trips, tie_breakers, clustered).withColumn("trip_id", trip_id)


def _with_payment_description(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    payment_lookup = payment_types.select("payment_type", "description")
    return (
        lookup_join(trips, payment_lookup, ["payment_type"])
        .withColumn(
            "payment_type_description", fill_label("description", UNKNOWN_PAYMENT_LABEL)
        )
        .drop("description")
    )


def _with_duration(trips: DataFrame) -> DataFrame:
    minutes = count_minute_boundaries("pickup_datetime", "dropoff_datetime")
    return trips.withColumn("trip_duration_minutes", minutes)
