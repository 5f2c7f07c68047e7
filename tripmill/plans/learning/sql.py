"""DuckDB reference SQL for the models' training and scoring data."""

from tripmill.plans.audits.sql import RAW_METERED
from tripmill.plans.warehouse.sql import TRIP_FACT

STANDARD_RATE_TRIPS = f"""
SELECT taxi_type, fare_amount AS fare, 1 AS base, trip_distance AS miles,
       epoch(dropoff_datetime - pickup_datetime) / 60 AS duration
FROM {RAW_METERED} WHERE ratecodeid = 1 AND fare > 0 AND fare <= 500 AND miles > 0 AND miles <= 100
                     AND duration BETWEEN 1 AND 180"""

LATER_DURATIONS = f"""
SELECT trip_id, trip_duration_minutes FROM ({TRIP_FACT})
WHERE pickup_datetime >= '2020-07-01' AND trip_duration_minutes BETWEEN 1 AND 180
  AND trip_distance > 0 AND trip_distance <= 100"""

LATER_TIPS = f"""
SELECT trip_id, 5 * tip_amount >= fare_amount FROM ({TRIP_FACT})
WHERE pickup_datetime >= '2020-07-01' AND payment_type = 1 AND fare_amount > 0
  AND tip_amount >= 0"""

DAILY_DEMAND = """
SELECT coalesce(borough, 'Unknown Borough'), tpep_pickup_datetime::DATE AS pickup_date, count(*)
FROM yellow_tripdata LEFT JOIN taxi_zone_lookup ON locationid = pulocationid
WHERE pickup_date >= '2019-01-01' GROUP BY 1, 2"""

PICKUP_HOURS = f"SELECT pulocationid, hour(pickup_datetime) FROM {RAW_METERED}"

TRIP_IDS = f"SELECT trip_id FROM ({TRIP_FACT})"
