"""DuckDB reference SQL for the expected results of the ingestion queries."""


def is_timestamp(expr: str) -> str:
    """Return a SQL predicate testing that `expr` is a valid `YYYY-MM-DD HH:MM:SS` timestamp."""
    return (
        f"coalesce(try_strptime({expr}, '%Y-%m-%d %H:%M:%S')::VARCHAR = {expr}, false)"
    )


def is_number(expr: str) -> str:
    return rf"regexp_full_match({expr}, '-?[0-9]+(\.[0-9]+)?')"


_TEXT_COLUMNS = """('store_and_fwd_flag', 'ehail_fee', 'dispatching_base_num',
                    'affiliated_base_number', 'hvfhs_license_num')"""

# Shared CTEs: `names` has one row per header column, `lines` one per data line, and `cells` one
# per field, limited to lines whose field count matches the header.
CSV_CTES = f"""
headers AS (
    SELECT file_id, taxi_type, source_month, string_split(lower(line_text), ',') AS header
    FROM trip_csv_lines WHERE line_no = 0),
names AS (
    SELECT taxi_type, source_month, unnest(header) AS column_name,
           generate_subscripts(header, 1) AS place FROM headers),
lines AS (
    SELECT line.*, header, string_split(line_text, ',') AS fields
    FROM trip_csv_lines line JOIN headers USING (file_id) WHERE line_no > 0 AND line_text <> ''),
cells AS (
    SELECT *, CASE WHEN field = '' OR column_name IN {_TEXT_COLUMNS} THEN true
                   WHEN column_name LIKE '%datetime' THEN {is_timestamp("field")}
                   WHEN column_name IN ('vendorid', 'pulocationid', 'dolocationid')
                   THEN regexp_full_match(field, '-?[0-9]+')
                        AND TRY_CAST(field AS BIGINT) IS NOT NULL
                   ELSE {is_number("field")} END AS sound
    FROM (SELECT file_id, line_no, taxi_type, source_month, unnest(header) AS column_name,
                 unnest(fields) AS field FROM lines WHERE len(fields) = len(header)))"""

_YELLOW_TYPES = {
    "BIGINT": "vendorid pulocationid dolocationid",
    "TIMESTAMP": "tpep_pickup_datetime tpep_dropoff_datetime",
    "VARCHAR": "store_and_fwd_flag",
    "DOUBLE": "passenger_count trip_distance ratecodeid payment_type fare_amount extra mta_tax "
    "tip_amount tolls_amount improvement_surcharge total_amount congestion_surcharge airport_fee",
}
_YELLOW_FIELDS = ", ".join(
    f"TRY_CAST(max(field) FILTER (column_name = '{column}' AND field <> '') AS {sql_type}) AS {column}"
    for sql_type, columns in _YELLOW_TYPES.items()
    for column in columns.split()
)
YELLOW_BY_HEADER = f"""
WITH {CSV_CTES}
SELECT {_YELLOW_FIELDS}, source_month FROM cells WHERE taxi_type = 'yellow'
GROUP BY file_id, line_no, source_month HAVING bool_and(sound)"""

_TYPES = f"""
WITH {CSV_CTES}
SELECT taxi_type, source_month, column_name, place, count(field) AS value_count,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]{{1,18}}')) THEN 'integer'
            WHEN bool_and({is_number("field")}) THEN 'double'
            WHEN bool_and({is_timestamp("field")}) THEN 'timestamp' ELSE 'string' END AS inferred_type
FROM (SELECT taxi_type, source_month, column_name, min(place) AS place FROM names GROUP BY ALL)
LEFT JOIN (FROM cells WHERE field <> '') USING (taxi_type, source_month, column_name)
GROUP BY 1, 2, 3, 4"""

INFERRED_TYPES = f"SELECT * EXCLUDE (place) FROM ({_TYPES})"

SCHEMA_DRIFT = f"""
WITH types AS ({_TYPES}),
steps AS (
    SELECT *, lag(source_month) OVER (PARTITION BY taxi_type ORDER BY source_month)
                  AS previous_month
    FROM (SELECT DISTINCT taxi_type, source_month FROM types) QUALIFY previous_month IS NOT NULL),
earlier AS (
    SELECT steps.*, column_name, place AS old_place, inferred_type AS old_type,
           value_count AS old_count
    FROM steps JOIN types ON types.taxi_type = steps.taxi_type
                         AND types.source_month = previous_month),
pairs AS (
    FROM earlier FULL JOIN (FROM steps JOIN types USING (taxi_type, source_month))
    USING (taxi_type, source_month, previous_month, column_name))
SELECT taxi_type, source_month, previous_month, column_name, change, before_value, after_value
FROM pairs, LATERAL (VALUES
    (old_place IS NULL, 'added', NULL, inferred_type),
    (place IS NULL, 'removed', old_type, NULL),
    (place <> old_place, 'moved', old_place::VARCHAR, place::VARCHAR),
    (old_type <> inferred_type AND old_count > 0 AND value_count > 0, 'retyped', old_type,
     inferred_type)) AS changes(happened, change, before_value, after_value)
WHERE happened"""

CAST_FAILURES = f"""
WITH {CSV_CTES},
worst AS (
    SELECT DISTINCT ON (taxi_type, column_name) taxi_type, column_name, field AS top_failure
    FROM cells WHERE NOT sound GROUP BY 1, 2, 3 ORDER BY 1, 2, count(*) DESC, 3)
SELECT taxi_type, column_name, top_failure, count(field) AS field_count,
       count(*) FILTER (field = '') AS empty_count, count(*) FILTER (NOT sound) AS failed_count,
       failed_count = 0 AS strict_ok
FROM (SELECT DISTINCT taxi_type, column_name FROM names WHERE column_name NOT IN {_TEXT_COLUMNS})
LEFT JOIN cells USING (taxi_type, column_name) LEFT JOIN worst USING (taxi_type, column_name)
GROUP BY 1, 2, 3"""

BACKFILL_ACTIONS = """
WITH sizes AS (
    SELECT taxi_type, source_month, count(*) AS size FROM (
        SELECT 'yellow' AS taxi_type, source_month FROM yellow_tripdata
        UNION ALL SELECT 'green', source_month FROM green_tripdata
        UNION ALL SELECT 'fhv', source_month FROM fhv_tripdata) GROUP BY ALL),
months AS (
    SELECT taxi_type, make_date(y, m, 1) AS source_month
    FROM (VALUES ('yellow', 2019), ('yellow', 2020), ('green', 2019), ('green', 2020),
                 ('green', 2021), ('fhv', 2019)) years(taxi_type, y), range(1, 13) numbers(m)),
runs AS (
    SELECT 1 AS run_no, *, 'new' AS planned FROM months WHERE year(source_month) = 2019
    UNION ALL SELECT 2, *, if(year(source_month) = 2019, 'skipped', 'new') FROM months
    UNION ALL SELECT 3, 'green', DATE '2020-06-01', 'forced')
SELECT run_no, taxi_type, source_month, if(size IS NULL, 'missing', planned) AS action,
       if(planned = 'skipped', 0, coalesce(size, 0)) AS rows_written
FROM runs LEFT JOIN sizes USING (taxi_type, source_month)"""

REPLACED_RIDES = """
SELECT source_month, count(*) AS row_count,
       sum(total_amount::DECIMAL(28,2))::DECIMAL(28,2) AS total_amount
FROM yellow_tripdata WHERE source_month >= '2020-01-01' GROUP BY 1"""

DATABASE_COUNTS = """
SELECT *, source_rows AS database_rows, true AS counts_match FROM (
    SELECT 'green_taxi_data' AS target_table, count(*) AS source_rows FROM green_tripdata
    UNION ALL SELECT 'zone_lookup', count(*) FROM taxi_zone_lookup)"""

DATASET_LISTING = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, column_name, row_number() OVER ()::INT AS ordinal,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
       (SELECT count(*) FROM {table}) AS row_count
FROM (DESCRIBE {table})"""
    for table in ("yellow_tripdata", "green_tripdata", "fhv_tripdata", "fhvhv_tripdata")
)
