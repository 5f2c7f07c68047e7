"""DuckDB reference SQL defining the expected results of the warehouse queries."""


def _cast_amounts(*columns: str) -> str:
    return ", ".join(f"TRY_CAST({name} AS DECIMAL(18,3)) AS {name}" for name in columns)


def _staged(table: str, prefix: str, extra_columns: str, file_filter: str) -> str:
    return f"""
SELECT vendorid AS vendor_id, ratecodeid AS rate_code_id,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, passenger_count, payment_type,
       {_cast_amounts("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount")},
       {_cast_amounts("tolls_amount", "improvement_surcharge", "total_amount")} {extra_columns}
FROM {table} WHERE vendorid IS NOT NULL AND {file_filter}"""


def _staged_green_sql(file_filter: str) -> str:
    return _staged(
        "green_tripdata",
        "lpep",
        f", trip_type, {_cast_amounts('ehail_fee')}",
        file_filter,
    )


def _staged_yellow_sql(file_filter: str) -> str:
    return _staged("yellow_tripdata", "tpep", "", file_filter)


def build_union_sql(file_filter: str) -> str:
    return f"""
SELECT *, 'Green' AS service_type FROM ({_staged_green_sql(file_filter)})
UNION ALL BY NAME
SELECT *, 1 AS trip_type, 0::DECIMAL(18,3) AS ehail_fee, 'Yellow' AS service_type
FROM ({_staged_yellow_sql(file_filter)})"""


def build_deduplication_sql(file_filter: str) -> str:
    return f"""
SELECT DISTINCT ON (trip_id) * FROM (
    SELECT md5(array_to_string(list_transform(
               [vendor_id::VARCHAR, strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                pickup_location_id::VARCHAR, service_type],
               lambda part: coalesce(part, '_dbt_utils_surrogate_key_null_')), '-')) AS trip_id,
           paid.*, coalesce(description, 'Unknown') AS payment_type_description
    FROM (SELECT * REPLACE (coalesce(payment_type, 0) AS payment_type)
          FROM ({build_union_sql(file_filter)})) paid
    LEFT JOIN payment_type_lookup USING (payment_type))
ORDER BY trip_id, dropoff_datetime, total_amount DESC, dropoff_location_id DESC, ehail_fee DESC,
         extra DESC, fare_amount DESC, improvement_surcharge DESC, mta_tax DESC,
         passenger_count DESC, payment_type DESC, payment_type_description DESC,
         pickup_datetime DESC, rate_code_id DESC, store_and_fwd_flag DESC, tip_amount DESC,
         tolls_amount DESC, trip_distance DESC, trip_type DESC"""


def build_fact_sql(file_filter: str, zone_table: str = "taxi_zone_lookup") -> str:
    """Build the fact query for raw rows matching `file_filter`, a predicate on `source_month`."""
    return f"""
SELECT trip.*, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
       date_diff('minute', pickup_datetime, dropoff_datetime) AS trip_duration_minutes
FROM ({build_deduplication_sql(file_filter)}) trip
LEFT JOIN {zone_table} origin ON origin.locationid = pickup_location_id
LEFT JOIN {zone_table} destination ON destination.locationid = dropoff_location_id"""


def build_revenue_sql(fact_sql: str) -> str:
    charge_columns = ("extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee")
    sum_exprs = ", ".join(
        f"sum({name})::DECIMAL(28,3) AS revenue_monthly_{name}"
        for name in (*charge_columns, "improvement_surcharge", "total_amount")
    )
    return f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       date_trunc('month', pickup_datetime)::DATE AS revenue_month, service_type,
       sum(fare_amount)::DECIMAL(28,3) AS revenue_monthly_fare, {sum_exprs},
       count(*) AS total_monthly_trips, avg(passenger_count) AS avg_monthly_passenger_count,
       avg(trip_distance) AS avg_monthly_trip_distance
FROM ({fact_sql}) GROUP BY 1, 2, 3"""


STAGED_GREEN = _staged_green_sql("true")
STAGED_YELLOW = _staged_yellow_sql("true")
UNIONED_TRIPS = build_union_sql("true")
DEDUPLICATED_TRIPS = build_deduplication_sql("true")
TRIP_FACT = build_fact_sql("true")
EARLIER_FACT = build_fact_sql("source_month < DATE '2020-01-01'")
LATER_FACT = build_fact_sql("source_month >= DATE '2020-01-01'")
MONTHLY_ZONE_REVENUE = build_revenue_sql(TRIP_FACT)

STAGED_FHV = """
SELECT dispatching_base_num, affiliated_base_number, pulocationid AS pickup_location_id,
       dolocationid AS dropoff_location_id, pickup_datetime, dropoff_datetime, sr_flag
FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL"""

VENDOR_DIMENSION = f"""
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM ({TRIP_FACT})"""

INCREMENTAL_FACT = f"""
WITH earlier AS ({EARLIER_FACT}),
newer AS (
    SELECT * FROM ({TRIP_FACT})
    WHERE pickup_datetime > (SELECT max(pickup_datetime) FROM earlier)
       OR (SELECT max(pickup_datetime) FROM earlier) IS NULL)
SELECT * FROM earlier ANTI JOIN newer USING (trip_id)
UNION ALL BY NAME SELECT * FROM newer"""

REFRESHED_REVENUE = f"""
WITH delta AS ({LATER_FACT}),
merged AS (
    SELECT * FROM ({EARLIER_FACT}) ANTI JOIN delta USING (trip_id)
    UNION ALL BY NAME SELECT * FROM delta)
SELECT *, EXISTS (FROM delta WHERE date_trunc('month', pickup_datetime)::DATE
                                   IS NOT DISTINCT FROM revenue_month) AS refreshed
FROM ({build_revenue_sql("FROM merged")})"""

DEV_MODEL_SIZES = f"""
WITH staged AS (
    FROM ({UNIONED_TRIPS}) WHERE date_trunc('month', pickup_datetime) = DATE '2019-01-01'),
fact AS (FROM ({TRIP_FACT}) WHERE date_trunc('month', pickup_datetime) = DATE '2019-01-01')
SELECT 'stg_green_tripdata' AS model, count(*) AS row_count FROM staged WHERE service_type = 'Green'
UNION ALL SELECT 'stg_yellow_tripdata', count(*) FROM staged WHERE service_type = 'Yellow'
UNION ALL SELECT 'stg_fhv_tripdata', count(*) FROM ({STAGED_FHV})
          WHERE date_trunc('month', pickup_datetime) = DATE '2019-01-01'
UNION ALL SELECT 'int_trips_unioned', count(*) FROM staged
UNION ALL SELECT 'int_trips', count(*) FROM fact
UNION ALL SELECT 'fct_trips', count(*) FROM fact
UNION ALL SELECT 'dim_zones', count(*) FROM taxi_zone_lookup
UNION ALL SELECT 'dim_vendors', count(DISTINCT vendor_id) FROM fact
UNION ALL SELECT 'fct_monthly_zone_revenue', count(*) FROM ({build_revenue_sql("FROM fact")})"""

SOURCE_FRESHNESS = """
WITH pickups(source_table, pickup) AS (
    SELECT 'green_tripdata', lpep_pickup_datetime FROM green_tripdata
    UNION ALL SELECT 'yellow_tripdata', tpep_pickup_datetime FROM yellow_tripdata
    UNION ALL SELECT 'fhv_tripdata', pickup_datetime FROM fhv_tripdata
    UNION ALL SELECT unnest(['green_tripdata', 'yellow_tripdata', 'fhv_tripdata']), NULL),
newest AS (
    SELECT source_table, TIMESTAMP '2021-01-02 12:00:00' AS clock, max(pickup) AS newest_pickup,
           max(pickup) FILTER (pickup <= TIMESTAMP '2021-01-02 12:00:00') AS newest_past_pickup
    FROM pickups GROUP BY 1)
SELECT * EXCLUDE (clock), (epoch_us(clock) - epoch_us(newest_pickup)) / 3.6e9 AS age_hours,
       CASE WHEN newest_pickup >= clock - INTERVAL 24 HOUR THEN 'pass'
            WHEN newest_pickup >= clock - INTERVAL 48 HOUR THEN 'warn' ELSE 'error' END AS status,
       CASE WHEN newest_past_pickup >= clock - INTERVAL 24 HOUR THEN 'pass'
            WHEN newest_past_pickup >= clock - INTERVAL 48 HOUR THEN 'warn'
            ELSE 'error' END AS past_status
FROM newest"""

_FAILURE_QUERY_TEMPLATES = {
    "not_null": "FROM {model} WHERE {column} IS NULL",
    "unique": "SELECT {column} FROM {model} GROUP BY 1 HAVING count({column}) > 1",
    "accepted_values": "SELECT DISTINCT {column} FROM {model} "
    "WHERE {column} NOT IN ('Green', 'Yellow')",
    "relationships": "FROM {model} ANTI JOIN dim_zones ON {column} = location_id "
    "WHERE {column} IS NOT NULL",
    "unique_combination": "SELECT pickup_zone, revenue_month, service_type FROM {model} "
    "GROUP BY ALL HAVING count(*) > 1",
}

# Each entry is (tests, models, columns), with the names separated by spaces.
_TESTS = (
    ("not_null", "stg_green_tripdata stg_yellow_tripdata", "vendor_id pickup_datetime"),
    ("not_null", "stg_fhv_tripdata", "dispatching_base_num pickup_datetime"),
    ("not_null", "int_trips fct_trips", "trip_id vendor_id service_type"),
    ("not_null", "int_trips fct_trips", "pickup_datetime total_amount"),
    ("not_null", "fct_monthly_zone_revenue", "pickup_zone revenue_month service_type"),
    (
        "not_null",
        "fct_monthly_zone_revenue",
        "revenue_monthly_total_amount total_monthly_trips",
    ),
    ("not_null unique", "dim_zones", "location_id"),
    ("not_null unique", "dim_vendors", "vendor_id"),
    ("not_null unique", "payment_type_lookup", "payment_type"),
    ("unique", "int_trips fct_trips", "trip_id"),
    ("accepted_values", "int_trips fct_trips fct_monthly_zone_revenue", "service_type"),
    ("relationships", "fct_trips", "pickup_location_id dropoff_location_id"),
    ("unique_combination", "fct_monthly_zone_revenue", "*"),
)

FAILURE_COUNTS = " UNION ALL ".join(
    f"SELECT '{model}', '{test}', '{column}', count(*) "
    f"FROM ({_FAILURE_QUERY_TEMPLATES[test].format(model=model, column=column)})"
    for tests, models, columns in _TESTS
    for test in tests.split()
    for model in models.split()
    for column in columns.split()
)

TEST_RESULTS = f"""
WITH stg_green_tripdata AS ({STAGED_GREEN}), stg_yellow_tripdata AS ({STAGED_YELLOW}),
stg_fhv_tripdata AS ({STAGED_FHV}), int_trips AS ({DEDUPLICATED_TRIPS}), fct_trips AS ({TRIP_FACT}),
dim_zones AS (SELECT locationid AS location_id FROM taxi_zone_lookup),
dim_vendors AS (SELECT DISTINCT vendor_id FROM fct_trips),
fct_monthly_zone_revenue AS ({build_revenue_sql("FROM fct_trips")}),
results(model, test, column_name, failures) AS ({FAILURE_COUNTS})
SELECT *, failures = 0 AS passed FROM results"""

FAILING_TRIPS = f"""
SELECT if(column_name LIKE '%location_id', 'relationships', 'not_null') AS test, column_name, value,
       trip_id, service_type
FROM (SELECT trip_id, service_type,
             unnest(['pickup_datetime', 'total_amount', 'pickup_location_id',
                     'dropoff_location_id']) AS column_name,
             unnest([pickup_datetime::VARCHAR, total_amount::VARCHAR, pickup_location_id::VARCHAR,
                     dropoff_location_id::VARCHAR]) AS value
      FROM ({TRIP_FACT}))
WHERE if(test = 'not_null', value IS NULL,
         value NOT IN (SELECT locationid::VARCHAR FROM taxi_zone_lookup))"""
