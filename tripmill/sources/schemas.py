"""Declared schemas for all input tables, with columns in source order."""

from collections.abc import Mapping

Columns = Mapping[str, str]

YELLOW_SCHEMA = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

GREEN_SCHEMA = {
    "vendorid": "bigint",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecodeid": "bigint",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "string",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "bigint",
    "trip_type": "int",
    "congestion_surcharge": "double",
}

FHV_SCHEMA = {
    "dispatching_base_num": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "sr_flag": "string",
    "affiliated_base_number": "string",
}

FHVHV_SCHEMA = {
    "hvfhs_license_num": "string",
    "dispatching_base_num": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "sr_flag": "int",
}

SERVICE_SCHEMAS = {
    "yellow": YELLOW_SCHEMA,
    "green": GREEN_SCHEMA,
    "fhv": FHV_SCHEMA,
    "fhvhv": FHVHV_SCHEMA,
}
METERED_SERVICES = ("yellow", "green")


def trip_table(taxi_type: str) -> str:
    """Return the name of the raw trip table for a taxi type."""
    return f"{taxi_type}_tripdata"


TABLE_SCHEMAS = {
    **{
        trip_table(name): columns | {"source_month": "date"}
        for name, columns in SERVICE_SCHEMAS.items()
    },
    "trip_extracts": {
        **YELLOW_SCHEMA,
        "passenger_count": "double",
        "taxi_type": "string",
        "pickup_datetime": "timestamp_ntz",
        "extracted_at": "timestamp_ntz",
    },
    "trip_fetches": {
        "fetch_id": "bigint",
        "taxi_type": "string",
        "source_month": "date",
        "extracted_at": "timestamp_ntz",
    },
    "trip_csv_lines": {
        "file_id": "bigint",
        "taxi_type": "string",
        "source_month": "date",
        "line_no": "bigint",
        "line_text": "string",
    },
    "trip_api_pages": {
        "response_id": "bigint",
        "pull_id": "bigint",
        "page_no": "int",
        "http_status": "int",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
    "book_responses": {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
    "taxi_zone_lookup": {
        "locationid": "bigint",
        "borough": "string",
        "zone": "string",
        "service_zone": "string",
    },
    "payment_type_lookup": {"payment_type": "bigint", "description": "string"},
    "payment_lookup": {"payment_type_id": "bigint", "payment_type_name": "string"},
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
