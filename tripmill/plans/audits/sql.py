"""DuckDB reference queries that define the expected audit results."""

from tripmill.plans.interval.sql import STAGED_TRIPS, VALID_ROW
from tripmill.plans.warehouse.sql import (
    INCREMENTAL_FACT,
    MONTHLY_ZONE_REVENUE,
    TRIP_FACT,
)

RAW_METERED = """(
SELECT * RENAME (tpep_pickup_datetime AS pickup_datetime,
                 tpep_dropoff_datetime AS dropoff_datetime), 'yellow' AS taxi_type
FROM yellow_tripdata
UNION ALL BY NAME
SELECT * RENAME (lpep_pickup_datetime AS pickup_datetime,
                 lpep_dropoff_datetime AS dropoff_datetime), 'green' AS taxi_type
FROM green_tripdata)"""

RAW_TRIPS = f"""(
FROM {RAW_METERED}
UNION ALL BY NAME SELECT * EXCLUDE (sr_flag), 'fhv' AS taxi_type FROM fhv_tripdata
UNION ALL BY NAME SELECT * EXCLUDE (sr_flag), 'fhvhv' AS taxi_type FROM fhvhv_tripdata)"""

PICKUP_MONTH = "date_trunc('month', pickup_datetime)::DATE AS pickup_month"

LAYER_TOTALS = f"""
WITH raw AS (
    SELECT if(taxi_type = 'green', 'Green', 'Yellow') AS service_type, {PICKUP_MONTH},
           count(*) AS raw_rows, count(*) - count(vendorid) AS no_vendor_rows,
           coalesce(sum(total_amount::DECIMAL(18,3)), 0)::DECIMAL(28,3) AS raw_amount
    FROM {RAW_METERED} GROUP BY 1, 2),
fact AS (
    SELECT service_type, {PICKUP_MONTH}, count(*) AS size, sum(total_amount) AS amount
    FROM ({TRIP_FACT}) GROUP BY 1, 2),
mart AS (
    SELECT service_type, revenue_month, sum(total_monthly_trips)::BIGINT AS size,
           sum(revenue_monthly_total_amount) AS amount
    FROM ({MONTHLY_ZONE_REVENUE}) GROUP BY 1, 2)
SELECT raw.*, coalesce(fact.size, 0) AS fact_rows, coalesce(mart.size, 0) AS mart_trips,
       raw_rows - no_vendor_rows - fact_rows AS duplicate_rows,
       coalesce(fact.amount, 0)::DECIMAL(28,3) AS fact_amount,
       coalesce(mart.amount, 0)::DECIMAL(28,3) AS mart_amount,
       (raw_amount - fact_amount)::DECIMAL(28,3) AS dropped_amount, true AS balanced
FROM raw
LEFT JOIN fact ON fact.service_type = raw.service_type
              AND fact.pickup_month IS NOT DISTINCT FROM raw.pickup_month
LEFT JOIN mart ON mart.service_type = raw.service_type
              AND mart.revenue_month IS NOT DISTINCT FROM raw.pickup_month"""

INCREMENTAL_DRIFT = f"""
SELECT service_type, {PICKUP_MONTH}, count(*) AS full_trips,
       count(*) - count(kept) AS missing_trips,
       count(kept) FILTER (old_dropoff IS DISTINCT FROM dropoff_datetime
                           OR old_total IS DISTINCT FROM total_amount) AS stale_trips,
       sum(coalesce(total_amount, 0) - coalesce(old_total, 0))::DECIMAL(28,3) AS amount_gap
FROM ({TRIP_FACT}) LEFT JOIN (
    SELECT trip_id, true AS kept, dropoff_datetime AS old_dropoff, total_amount AS old_total
    FROM ({INCREMENTAL_FACT})) USING (trip_id)
GROUP BY 1, 2"""

REJECTION_COUNTS = """
SELECT taxi_type,
       CASE WHEN vendorid IS NULL THEN 'no_vendor'
            WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
            WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff'
            WHEN (round_even(passenger_count, 0) > 0) IS NOT TRUE THEN 'bad_passengers'
            WHEN (trip_distance > 0) IS NOT TRUE THEN 'bad_distance'
            WHEN payment_type IS NULL THEN 'no_payment'
            WHEN (total_amount > 0) IS NOT TRUE THEN 'bad_total' ELSE 'valid' END AS reason,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY taxi_type) AS row_share
FROM trip_extracts GROUP BY 1, 2"""

PAYMENT_COVERAGE = f"""
SELECT pickup_datetime::DATE AS pickup_date, taxi_type, count(*) AS trips,
       count(payment_type_id) AS matched_trips,
       count(DISTINCT payment_type) FILTER (payment_type_id IS NULL) AS unmatched_codes,
       matched_trips / trips AS match_rate, 20 * matched_trips > 19 * trips AS passed
FROM ({STAGED_TRIPS}) LEFT JOIN payment_lookup ON payment_type = payment_type_id GROUP BY 1, 2"""

_KEYS = {
    "warehouse": "taxi_type, vendorid, tpep_pickup_datetime, pulocationid",
    "interval": "vendorid, tpep_pickup_datetime, round_even(passenger_count, 0)",
    "composite": "tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, "
    "fare_amount",
}
KEY_COMPARISON = " UNION ALL ".join(
    f"""
SELECT '{name}' AS key_name, count(*) AS kept_rows,
       coalesce(sum(size - 1), 0)::BIGINT AS removed_rows, coalesce(max(size), 0) AS largest_group,
       count(*) FILTER (journeys > 1) AS mixed_groups
FROM (SELECT count(*) AS size,
             count(DISTINCT (pulocationid, dolocationid, trip_distance)) AS journeys
      FROM trip_extracts WHERE {VALID_ROW} GROUP BY {key})"""
    for name, key in _KEYS.items()
)

CHANGED_AMOUNTS = """
WITH versions AS (
    SELECT taxi_type, vendorid, tpep_pickup_datetime, pulocationid, extracted_at,
           sum(coalesce(total_amount, 0)::DECIMAL(28,2))::DECIMAL(28,2) AS new_total,
           sum(coalesce(tip_amount, 0)::DECIMAL(28,2))::DECIMAL(28,2) AS new_tip
    FROM trip_extracts GROUP BY ALL)
SELECT later.*, earlier.extracted_at AS previous_extracted_at, earlier.new_total AS old_total,
       earlier.new_tip AS old_tip
FROM versions later ASOF JOIN versions earlier
  ON later.taxi_type = earlier.taxi_type AND later.vendorid = earlier.vendorid
 AND later.tpep_pickup_datetime = earlier.tpep_pickup_datetime
 AND later.pulocationid = earlier.pulocationid AND later.extracted_at > earlier.extracted_at
WHERE later.new_total <> earlier.new_total OR later.new_tip <> earlier.new_tip"""

FETCH_TURNOVER = """
WITH months AS (
    SELECT taxi_type, extracted_at, date_trunc('month', tpep_pickup_datetime)::DATE AS file_month,
           count(*) AS size
    FROM trip_extracts WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL),
fetches AS (
    SELECT *, lag(extracted_at) OVER (PARTITION BY taxi_type, file_month ORDER BY extracted_at)
              AS previous_extracted_at
    FROM (SELECT taxi_type, extracted_at, first(file_month ORDER BY size DESC, file_month)
                 AS file_month FROM months GROUP BY 1, 2)),
versions AS (
    SELECT taxi_type, extracted_at, (vendorid, tpep_pickup_datetime, pulocationid) AS trip,
           sum(total_amount::DECIMAL(28,2)) AS amount
    FROM trip_extracts
    WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
    GROUP BY ALL),
earlier AS (
    SELECT fetches.taxi_type, fetches.extracted_at, trip, amount, true AS was
    FROM fetches JOIN versions ON versions.taxi_type = fetches.taxi_type
                              AND versions.extracted_at = previous_extracted_at),
later AS (SELECT taxi_type, extracted_at, trip, true AS present FROM versions)
SELECT taxi_type, extracted_at, file_month, previous_extracted_at, count(present) AS trips,
       count(*) - count(was) AS added_trips, count(*) - count(present) AS withdrawn_trips,
       coalesce(sum(amount) FILTER (present IS NULL), 0)::DECIMAL(28,2) AS withdrawn_amount
FROM later FULL JOIN earlier USING (taxi_type, extracted_at, trip)
JOIN fetches USING (taxi_type, extracted_at)
GROUP BY 1, 2, 3, 4"""

ORPHAN_LOCATIONS = f"""
SELECT taxi_type, trip_end, location_id, count(*) AS row_count, min(source_month) AS first_month,
       max(source_month) AS last_month
FROM (SELECT taxi_type, source_month, unnest(['pickup', 'dropoff']) AS trip_end,
             unnest([pulocationid, dolocationid]) AS location_id FROM {RAW_TRIPS})
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT locationid FROM taxi_zone_lookup)
GROUP BY ALL"""

LATE_ROWS = f"""
SELECT taxi_type, source_month, count(*) AS row_count, count(*) FILTER (late = 0) AS on_time_rows,
       count(*) FILTER (late > 0) AS late_rows, count(*) FILTER (late < 0) AS early_rows,
       count(*) - count(late) AS undated_rows, greatest(max(late), 0)::INT AS max_months_late,
       count(DISTINCT late) AS months_touched
FROM (SELECT *, date_diff('month', pickup_datetime::DATE, source_month) AS late FROM {RAW_TRIPS})
GROUP BY 1, 2"""

COLUMN_PROFILE = f"""
SELECT taxi_type, source_month, column_name, count(*) AS row_count,
       count(*) - count(x) AS null_count, count(*) FILTER (x = 0) AS zero_count,
       count(*) FILTER (x < 0) AS negative_count, count(DISTINCT x + 0) AS distinct_count,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM {RAW_METERED} UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, congestion_surcharge, total_amount))
GROUP BY 1, 2, 3"""

VOLUME_ALERTS = f"""
WITH days AS (
    SELECT unnest(['yellow', 'green', 'fhv']) AS taxi_type,
           DATE '2019-01-01' + n::INT AS pickup_date FROM range(731) t(n)),
counts AS (
    SELECT taxi_type, pickup_date, count(pickup_datetime) AS trips
    FROM days LEFT JOIN (SELECT *, pickup_datetime::DATE AS pickup_date FROM {RAW_TRIPS})
    USING (taxi_type, pickup_date) GROUP BY 1, 2)
SELECT *, CASE WHEN coalesce(baseline, 0) = 0 THEN 'no_baseline' WHEN trips = 0 THEN 'missing'
               WHEN 2 * trips < baseline THEN 'low' WHEN trips > 2 * baseline THEN 'high'
               ELSE 'ok' END AS status
FROM (SELECT *, if(pickup_date > '2019-01-28', median(trips::DOUBLE) OVER (
                    PARTITION BY taxi_type ORDER BY pickup_date
                    ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), NULL) AS baseline FROM counts)"""

_CHARGES = " + ".join(
    f"coalesce(TRY_CAST({name} AS DECIMAL(28,2)), 0)"
    for name in "fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge "
    "congestion_surcharge ehail_fee".split()
)
TOTAL_MISMATCHES = f"""
SELECT taxi_type, source_month, vendorid, count(*) AS trips,
       count(*) FILTER (gap <> 0) AS mismatched_trips, sum(gap)::DECIMAL(28,2) AS net_gap,
       sum(abs(gap))::DECIMAL(28,2) AS absolute_gap
FROM (SELECT *, total_amount::DECIMAL(28,2) - ({_CHARGES}) AS gap FROM {RAW_METERED})
WHERE total_amount IS NOT NULL GROUP BY 1, 2, 3"""

REVERSAL_MATCHES = f"""
WITH numbered AS (
    SELECT taxi_type, {PICKUP_MONTH}, total_amount::DECIMAL(28,2) AS total,
           (taxi_type, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid)
               AS trip, row_number() OVER (PARTITION BY trip, total) AS turn
    FROM {RAW_METERED} WHERE pickup_datetime IS NOT NULL),
reversed AS (
    SELECT *, EXISTS (FROM numbered charge WHERE charge.trip IS NOT DISTINCT FROM back.trip
                      AND charge.turn = back.turn AND charge.total = -back.total) AS paired
    FROM numbered back WHERE total < 0)
SELECT taxi_type, pickup_month, count(*) AS reversals,
       count(*) FILTER (paired) AS matched_reversals,
       sum(if(paired, -total, 0))::DECIMAL(28,2) AS matched_amount,
       sum(if(paired, 0, -total))::DECIMAL(28,2) AS unmatched_amount
FROM reversed GROUP BY 1, 2"""
