"""DuckDB reference queries that define the expected output of each report."""

import string

from tripmill.plans.audits.sql import PICKUP_MONTH, RAW_METERED, RAW_TRIPS
from tripmill.plans.warehouse.sql import MONTHLY_ZONE_REVENUE, TRIP_FACT


def clean_base_number(column: str) -> str:
    """Return SQL that trims a base number, uppercases ASCII letters and maps blanks to null."""
    translate_args = f"'{string.ascii_lowercase}', '{string.ascii_uppercase}'"
    return f"nullif(translate(trim({column}, ' '), {translate_args}), '')"


_LABELLED_FACT = f"""(
SELECT * REPLACE (coalesce(pickup_borough, 'Unknown Borough') AS pickup_borough,
                  coalesce(dropoff_borough, 'Unknown Borough') AS dropoff_borough,
                  coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone), {PICKUP_MONTH}
FROM ({TRIP_FACT}))"""

ANNUAL_ZONE_REVENUE = f"""
SELECT pickup_zone, count(DISTINCT locationid) AS zone_ids,
       (sum(revenue_monthly_total_amount) FILTER (turn = 1))::DECIMAL(28,3) AS revenue_once,
       sum(revenue_monthly_total_amount)::DECIMAL(28,3) AS annual_revenue,
       row_number() OVER (ORDER BY annual_revenue DESC, pickup_zone)::INT AS revenue_rank
FROM ({MONTHLY_ZONE_REVENUE})
JOIN (SELECT *, row_number() OVER (PARTITION BY zone) AS turn FROM taxi_zone_lookup)
  ON zone = pickup_zone
WHERE service_type = 'Green' AND year(revenue_month) = 2020 AND pickup_zone IN (
    'Ostrel Market North', 'Ostrel Market South', 'Quillon Basin', 'Varrow Heights')
GROUP BY 1"""

MONTHLY_TRIP_TOTAL = f"""
SELECT 'Green' AS service_type, DATE '2019-10-01' AS revenue_month,
       (SELECT sum(total_monthly_trips)::BIGINT FROM ({MONTHLY_ZONE_REVENUE}) mart
        WHERE mart.service_type = 'Green' AND mart.revenue_month = '2019-10-01') AS total_trips"""

TOP_ZONES = f"""
SELECT service_type, revenue_month, pickup_zone, revenue_monthly_total_amount AS revenue,
       total_monthly_trips AS trips,
       revenue::DOUBLE / nullif(sum(revenue) OVER peers, 0)::DOUBLE AS revenue_share,
       row_number() OVER (peers ORDER BY revenue DESC, pickup_zone)::INT AS revenue_rank
FROM ({MONTHLY_ZONE_REVENUE}) WHERE revenue_month IS NOT NULL AND revenue IS NOT NULL
WINDOW peers AS (PARTITION BY service_type, revenue_month) QUALIFY revenue_rank <= 5"""

ZONE_GROWTH = f"""
WITH months AS (
    SELECT pickup_zone, service_type, revenue_month,
           coalesce(revenue_monthly_total_amount, 0) AS revenue
    FROM ({MONTHLY_ZONE_REVENUE}) WHERE revenue_month IS NOT NULL),
pairs AS (
    SELECT this.*, other.revenue AS earlier,
           date_diff('month', other.revenue_month, this.revenue_month) AS apart
    FROM months this JOIN months other USING (pickup_zone, service_type))
SELECT pickup_zone, service_type, revenue_month, revenue,
       max(earlier) FILTER (apart = 1) AS prior_month_revenue,
       max(earlier) FILTER (apart = 12) AS prior_year_revenue,
       if(prior_year_revenue > 0, revenue::DOUBLE / prior_year_revenue::DOUBLE - 1, NULL)
           AS yoy_growth,
       (sum(earlier) FILTER (apart BETWEEN 0 AND month(revenue_month) - 1))::DECIMAL(28,3)
           AS ytd_revenue
FROM pairs GROUP BY 1, 2, 3, 4"""

REVENUE_ROLLUP = f"""
SELECT CASE WHEN service_type IS NULL THEN 'all' WHEN pickup_borough IS NULL THEN 'service'
            WHEN pickup_zone IS NULL THEN 'borough' ELSE 'zone' END AS grain,
       service_type, pickup_borough, pickup_zone, count(*) AS trips,
       sum(total_amount)::DECIMAL(28,3) AS revenue,
       count(DISTINCT pickup_datetime::DATE) AS active_days
FROM {_LABELLED_FACT} GROUP BY ROLLUP (service_type, pickup_borough, pickup_zone)
HAVING trips > 0"""

BOROUGH_FLOWS = f"""
SELECT service_type, pickup_month, pickup_borough, dropoff_borough, count(*) AS trips,
       sum(total_amount)::DECIMAL(28,3) AS revenue, avg(trip_duration_minutes) AS avg_minutes,
       count(*) / sum(count(*)) OVER (PARTITION BY service_type, pickup_month, pickup_borough)
           AS origin_share
FROM {_LABELLED_FACT} GROUP BY 1, 2, 3, 4"""

HOURLY_PROFILE = f"""
SELECT service_type, pickup_borough, isodow(pickup_datetime)::INT AS weekday,
       hour(pickup_datetime)::INT AS pickup_hour, count(*) AS trips, avg(total_amount) AS avg_total,
       count(*) / sum(count(*)) OVER peers AS week_share,
       count(*) = max(count(*)) OVER peers AS is_peak
FROM {_LABELLED_FACT} WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3, 4
WINDOW peers AS (PARTITION BY service_type, pickup_borough)"""

ROUTE_DURATIONS = f"""
SELECT pickup_location_id, dropoff_location_id, len(durations) AS trips,
       durations[(trips + 1) // 2] AS median_minutes,
       durations[(9 * trips + 9) // 10] AS p90_minutes, durations[-1] AS max_minutes
FROM (SELECT pickup_location_id, dropoff_location_id,
             list_sort(list(trip_duration_minutes)) AS durations
      FROM ({TRIP_FACT}) WHERE trip_duration_minutes > 0 GROUP BY 1, 2)
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL"""

MARKET_SHARE = f"""
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month, pickup_borough) AS market_share
FROM (SELECT {PICKUP_MONTH}, coalesce(borough, 'Unknown Borough') AS pickup_borough, taxi_type,
             count(*) AS trips
      FROM {RAW_TRIPS} LEFT JOIN taxi_zone_lookup ON locationid = pulocationid
      WHERE pickup_datetime IS NOT NULL
        AND if(taxi_type LIKE 'fhv%', dispatching_base_num IS NOT NULL, vendorid IS NOT NULL)
      GROUP BY 1, 2, 3)"""

OPERATOR_TRIPS = """
SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid
FROM fhvhv_tripdata WHERE hvfhs_license_num = 'HV0003'"""

BASE_IDS = """
SELECT printf('%s/%03x', if(n % 7 = 0, 's', 'e'), n) AS base_id,
       pickup_datetime::DATE AS pickup_date, dropoff_datetime::DATE AS dropoff_date,
       pulocationid, dolocationid
FROM (SELECT *, TRY_CAST(regexp_extract(dispatching_base_num, '(?s)^. *([0-9]{1,18}) *$', 1)
                         AS BIGINT) AS n FROM fhvhv_tripdata)"""

BASE_ACTIVITY = f"""
SELECT base_num, {PICKUP_MONTH}, count(*) AS trips, count(sr_flag) AS shared_trips,
       count(*) FILTER ({clean_base_number("affiliated_base_number")} <> base_num) AS borrowed_trips,
       count(*) - count(pulocationid) AS unlocated_trips,
       count(DISTINCT pickup_datetime::DATE) AS active_days
FROM (SELECT *, {clean_base_number("dispatching_base_num")} AS base_num FROM fhv_tripdata)
WHERE base_num IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY 1, 2"""

# A daily concurrency peak can only start at a pickup, or at midnight with carried-over trips.
DAILY_PEAKS = """
WITH trips AS (
    FROM fhvhv_tripdata WHERE dropoff_datetime > pickup_datetime
                          AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR),
instants AS (
    SELECT DISTINCT hvfhs_license_num,
           unnest([pickup_datetime, dropoff_datetime::DATE::TIMESTAMP]) AS peak_at FROM trips)
SELECT DISTINCT ON (hvfhs_license_num, service_date)
       hvfhs_license_num, peak_at::DATE AS service_date, count(*) AS peak_trips, peak_at
FROM instants JOIN trips USING (hvfhs_license_num)
WHERE pickup_datetime <= peak_at AND peak_at < dropoff_datetime
GROUP BY hvfhs_license_num, peak_at ORDER BY 1, 2, 3 DESC, 4"""

HEAVY_ROUTES = f"""
SELECT taxi_type, pulocationid, dolocationid, count(*) AS approx_trips,
       (sum(count(*)) OVER (PARTITION BY taxi_type))::BIGINT AS service_trips
FROM {RAW_TRIPS} WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY 1, 2, 3
QUALIFY approx_trips >= 0.0015::DOUBLE * service_trips"""

# Exact baselines used to validate the two approximate reports.
DISTINCT_TRIPS = f"""
SELECT taxi_type, source_month, count(*), count(DISTINCT (vendorid, pickup_datetime, pulocationid)),
       count(DISTINCT (pulocationid, dolocationid))
FROM {RAW_METERED} WHERE vendorid IS NOT NULL GROUP BY taxi_type, ROLLUP (source_month)"""

MONTHLY_FARES = f"""
SELECT taxi_type, {PICKUP_MONTH}, list(fare_amount) FROM {RAW_METERED}
WHERE pickup_datetime IS NOT NULL AND fare_amount > 0 AND trip_distance > 0 GROUP BY 1, 2"""
