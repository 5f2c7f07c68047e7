"""DuckDB reference SQL for the layout queries."""

EXPORTED_TABLES = """
SELECT 'yellow_tripdata_' || strftime(source_month, '%Y_%m') AS table_name, count(*) AS row_count,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM yellow_tripdata GROUP BY 1"""

BASIC_COUNTS = """
SELECT unnest(['external', 'stored']) AS table_kind, count(*) AS row_count,
       count(DISTINCT pulocationid) AS distinct_pickup_locations,
       count(*) FILTER (fare_amount = 0) AS zero_fare_trips
FROM yellow_tripdata"""

DAILY_VENDOR_TOTALS = """
SELECT tpep_pickup_datetime::DATE AS pickup_date, vendorid, count(*) AS trip_count,
       sum(total_amount::DECIMAL(28,2))::DECIMAL(28,2) AS total_amount
FROM yellow_tripdata GROUP BY 1, 2"""

VENDORS_IN_RANGE = """
SELECT DISTINCT unnest(['plain', 'partitioned']) AS layout, vendorid FROM yellow_tripdata
WHERE tpep_pickup_datetime::DATE BETWEEN '2020-03-01' AND '2020-03-15'"""

TRIP_LOCATIONS = "SELECT pulocationid, dolocationid FROM yellow_tripdata"

LANDINGS = """
WITH fetches AS (
    SELECT fetch_id, taxi_type, source_month,
           row_number() OVER (ORDER BY extracted_at, fetch_id) AS turn,
           coalesce(file_rows, 0) AS file_rows, amount
    FROM trip_fetches LEFT JOIN (
        SELECT taxi_type, extracted_at, count(*) AS file_rows,
               sum(total_amount::DECIMAL(28,2)) AS amount
        FROM trip_extracts GROUP BY ALL) USING (taxi_type, extracted_at)),
copies AS (
    SELECT *, lag(turn) OVER same_file AS replaces, lead(turn) OVER same_file AS replaced_at
    FROM fetches WINDOW same_file AS (PARTITION BY taxi_type, source_month ORDER BY turn))
SELECT own.fetch_id, own.taxi_type, own.source_month,
       if(own.replaces IS NULL, 'new', 'replaced') AS action, own.file_rows,
       sum(live.file_rows)::BIGINT AS table_rows, sum(live.amount)::DECIMAL(28,2) AS table_amount
FROM copies own
JOIN copies live ON live.turn <= own.turn AND coalesce(live.replaced_at > own.turn, true)
GROUP BY ALL"""
