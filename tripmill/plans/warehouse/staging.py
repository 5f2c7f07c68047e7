"""Staging models that rename and cast raw trip columns to the warehouse schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripmill.functions.money import AMOUNT_TYPE
from tripmill.operators.schema_rules import cast_columns
from tripmill.sources.datasets import Inputs, strip_time_prefix
from tripmill.sources.schemas import Columns

SERVICE_TYPES = ("Green", "Yellow")

# Maps raw column names to warehouse column names.
COLUMN_RENAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

METERED_COLUMNS = {
    "vendor_id": "bigint",
    "rate_code_id": "bigint",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "passenger_count": "int",
    "trip_distance": AMOUNT_TYPE,
    "trip_type": "int",
    "fare_amount": AMOUNT_TYPE,
    "extra": AMOUNT_TYPE,
    "mta_tax": AMOUNT_TYPE,
    "tip_amount": AMOUNT_TYPE,
    "tolls_amount": AMOUNT_TYPE,
    "ehail_fee": AMOUNT_TYPE,
    "improvement_surcharge": AMOUNT_TYPE,
    "total_amount": AMOUNT_TYPE,
    "payment_type": "bigint",
}

FHV_COLUMNS = {
    "dispatching_base_num": "string",
    "affiliated_base_number": "string",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "sr_flag": "string",
}

# Yellow cabs are street-hail only, so their source files lack these two columns.
YELLOW_DEFAULTS = {"trip_type": 1, "ehail_fee": 0}


def stage_green(raw: DataFrame) -> DataFrame:
    """Stage green trips with a non-null vendor. Values that fail to cast become null."""
    return _stage(raw.filter("vendorid IS NOT NULL"), METERED_COLUMNS)


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Stage yellow trips with a non-null vendor. Values that fail to cast become null."""
    columns = {
        name: dtype
        for name, dtype in METERED_COLUMNS.items()
        if name not in YELLOW_DEFAULTS
    }
    return _stage(raw.filter("vendorid IS NOT NULL"), columns)


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Stage for-hire trips with a non-null dispatching base."""
    return _stage(raw.filter("dispatching_base_num IS NOT NULL"), FHV_COLUMNS)


def union_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Union staged green and yellow trips, tagging each row with its `service_type`."""
    defaults = {
        name: lit(value).cast(METERED_COLUMNS[name])
        for name, value in YELLOW_DEFAULTS.items()
    }
    return green.withColumn("service_type", lit("Green")).unionByName(
        yellow.withColumns({**defaults, "service_type": lit("Yellow")})
    )


def staged_trips(data: Inputs) -> DataFrame:
    """Stage and union green and yellow trips directly from the raw tables."""
    green = data["green_tripdata"]
    yellow = data["yellow_tripdata"]
    return union_services(stage_green(green), stage_yellow(yellow))


def _stage(raw: DataFrame, columns: Columns) -> DataFrame:
    renamed = raw.toDF(
        *(COLUMN_RENAMES.get(name, name) for name in map(str.lower, raw.columns))
    )
    return cast_columns(strip_time_prefix(renamed), columns)
