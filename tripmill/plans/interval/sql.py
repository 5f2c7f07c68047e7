"""DuckDB reference SQL for the expected results of the interval queries."""

VALID_ROW = """
(vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
 AND payment_type IS NOT NULL AND round_even(passenger_count, 0) > 0 AND trip_distance > 0
 AND total_amount > 0)"""

_EARLIER_FETCHES = "(FROM trip_extracts WHERE extracted_at < '2022-04-01')"


def _pickup_range_predicate(start: str, end: str) -> str:
    return f"(pickup_datetime >= '{start}' AND pickup_datetime < '{end}')"


def staged_trips_sql(raw_relation: str, condition: str, within: str = "") -> str:
    """Return SQL that builds staged trips from the `raw_relation` rows matching `condition`."""
    dedup_key = f"vendor_id, tpep_pickup_datetime, passenger_count {within}"
    return f"""
SELECT DISTINCT ON ({dedup_key}) *,
       format('{{}}_{{}}_{{}}', vendor_id, strftime(tpep_pickup_datetime, '%Y%m%d%H%M%S'),
              passenger_count) AS trip_id
FROM (
    SELECT vendorid AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
           round_even(passenger_count, 0)::INT AS passenger_count, trip_distance,
           ratecodeid AS ratecode_id, store_and_fwd_flag, pulocationid AS pulocation_id,
           dolocationid AS dolocation_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, total_amount, pickup_datetime, taxi_type, extracted_at,
           coalesce(payment_type_name, 'unknown') AS payment_type_name
    FROM {raw_relation} LEFT JOIN payment_lookup ON payment_type = payment_type_id
    WHERE {condition} AND {VALID_ROW})
ORDER BY {dedup_key}, extracted_at DESC, total_amount DESC, dolocation_id DESC, extra DESC,
         fare_amount DESC, mta_tax DESC, payment_type DESC, pickup_datetime DESC,
         pulocation_id DESC, ratecode_id DESC, store_and_fwd_flag DESC, taxi_type DESC,
         tip_amount DESC, tolls_amount DESC, tpep_dropoff_datetime DESC, trip_distance DESC"""


def daily_report_sql(staged_sql: str) -> str:
    """Return SQL that aggregates a staged trips query into the daily report."""
    return f"""
SELECT pickup_datetime::DATE AS pickup_date, taxi_type, payment_type_name, count(*) AS trip_count,
       sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tip,
       sum(total_amount) AS total_amount, avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
       avg(trip_distance) AS avg_trip_distance, avg(passenger_count) AS avg_passenger_count,
       max(fare_amount) AS max_fare, min(fare_amount) AS min_fare
FROM ({staged_sql}) GROUP BY ALL"""


def _ingested_rows_sql(condition: str, extracted_at: str) -> str:
    return f"""
SELECT * EXCLUDE (source_month), tpep_pickup_datetime AS pickup_datetime,
       TIMESTAMP '{extracted_at}' AS extracted_at
FROM (SELECT *, 'yellow' AS taxi_type FROM yellow_tripdata
      UNION ALL BY NAME
      SELECT * RENAME (lpep_pickup_datetime AS tpep_pickup_datetime,
                       lpep_dropoff_datetime AS tpep_dropoff_datetime), 'green' AS taxi_type
      FROM green_tripdata)
WHERE {condition}"""


STAGED_TRIPS = staged_trips_sql(
    "trip_extracts", _pickup_range_predicate("2022-01-01", "2022-03-01")
)
DAILY_REPORT = daily_report_sql(STAGED_TRIPS)

_BACKFILL_LOG = _ingested_rows_sql(
    "source_month BETWEEN '2019-01-01' AND '2025-11-01'", "2025-12-01"
)
BACKFILL_REPORT = daily_report_sql(
    staged_trips_sql(
        f"({_BACKFILL_LOG})", _pickup_range_predicate("2019-01-01", "2025-11-30")
    )
)

_FIRST_RUN = "source_month BETWEEN '2019-01-01' AND '2020-12-01'"
_SECOND_RUN = (
    "taxi_type = 'yellow' AND source_month BETWEEN '2020-12-01' AND '2021-02-01'"
)
RAW_LOG = f"""{_ingested_rows_sql(_FIRST_RUN, "2021-03-01 06:00:00")}
UNION ALL {_ingested_rows_sql(_SECOND_RUN, "2021-03-02 06:00:00")}"""

_QUARTER = _pickup_range_predicate("2022-01-01", "2022-04-01")
_REPROCESSED = _pickup_range_predicate("2022-02-10 12:00:00", "2022-03-05")
REPROCESSED_TRIPS = f"""
FROM ({staged_trips_sql(_EARLIER_FETCHES, _QUARTER)}) WHERE NOT {_REPROCESSED}
UNION ALL FROM ({staged_trips_sql("trip_extracts", _REPROCESSED)})"""

COMPLETED_DAYS = f"""
WITH seen AS (
    FROM trip_extracts WHERE pickup_datetime >= '2022-02-15' OR extracted_at < '2022-04-01'),
staged AS ({staged_trips_sql("seen", _QUARTER, within=", pickup_datetime::DATE")}),
report AS ({daily_report_sql("FROM staged")}),
days AS (SELECT DATE '2022-01-01' + n::INT AS run_date FROM range(90) t(n))
SELECT run_date, if(run_date <= '2022-02-14', 1, 2) AS invocation,
       (SELECT count(*) FROM seen WHERE pickup_datetime::DATE = run_date) AS raw_rows,
       (SELECT count(*) FROM staged WHERE pickup_datetime::DATE = run_date) AS staged_trips,
       (SELECT count(*) FROM report WHERE pickup_date = run_date) AS report_rows,
       (SELECT coalesce(sum(total_amount), 0) FROM staged
        WHERE pickup_datetime::DATE = run_date) AS total_amount
FROM days"""


def _column_checks_sql(**columns_by_check: str) -> str:
    failure_conditions = {
        "not_null": "IS NULL",
        "positive": "<= 0",
        "non_negative": "< 0",
    }
    return " UNION ALL ".join(
        f"SELECT '{check}' AS check_name, '{column}' AS column_name, count(*) AS failures, "
        f"count(*) = 0 AS passed FROM checked WHERE {column} {failure_conditions[check]}"
        for check, columns in columns_by_check.items()
        for column in columns.split()
    )


_MEASURE_COLUMNS = "passenger_count trip_distance total_amount"
_CHARGE_COLUMNS = "fare_amount extra mta_tax tip_amount tolls_amount"
_KEYS = "trip_id vendor_id tpep_pickup_datetime tpep_dropoff_datetime pickup_datetime payment_type"
STAGING_CHECK_RESULTS = f"""
WITH checked AS ({STAGED_TRIPS})
{_column_checks_sql(not_null=f"{_KEYS} {_MEASURE_COLUMNS} {_CHARGE_COLUMNS}", positive=_MEASURE_COLUMNS, non_negative=_CHARGE_COLUMNS)}
UNION ALL SELECT 'no_duplicate_trips', 'trip_id', count(*) - count(DISTINCT trip_id) AS surplus,
                 surplus = 0 FROM checked
UNION ALL SELECT 'payment_type_coverage', 'payment_type_name', count(*) - count(payment_type_name),
                 20 * count(payment_type_name) > 19 * count(*) FROM checked"""

_COUNTS = "trip_count avg_trip_distance avg_passenger_count"
_AMOUNT_COLUMNS = "total_fare total_tip total_amount avg_fare avg_tip max_fare min_fare"
_GRAIN = "pickup_date taxi_type payment_type_name"
REPORT_CHECK_RESULTS = f"""
WITH checked AS ({DAILY_REPORT})
{_column_checks_sql(not_null=f"{_GRAIN} {_COUNTS} {_AMOUNT_COLUMNS}", positive=_COUNTS, non_negative=_AMOUNT_COLUMNS)}
UNION ALL SELECT 'no_duplicate_aggregations', '*',
                 count(*) - count(DISTINCT (pickup_date, taxi_type, payment_type_name)) AS surplus,
                 surplus = 0 FROM checked
UNION ALL SELECT 'positive_trip_counts', 'trip_count', count(*), count(*) = 0
          FROM checked WHERE (trip_count > 0) IS NOT TRUE"""

LATEST_TRIPS = f"""
SELECT row_number() OVER (ORDER BY tpep_pickup_datetime DESC, vendor_id, passenger_count)::INT
           AS row_no, trip_id, tpep_pickup_datetime, total_amount, extracted_at
FROM ({STAGED_TRIPS}) QUALIFY row_no <= 20"""

TOP_PAYMENT_TYPES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, payment_type_name)::INT AS usage_rank,
       payment_type_name, count(*) AS trip_count, count(*) / sum(count(*)) OVER () AS trip_share,
       sum(total_amount) AS total_amount
FROM ({STAGED_TRIPS}) GROUP BY payment_type_name QUALIFY usage_rank <= 10"""

LATEST_BY_COMPOSITE_KEY = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount,
       vendorid, taxi_type, passenger_count, trip_distance, payment_type, tip_amount, total_amount,
       extracted_at, count(*) OVER trip AS copies
FROM trip_extracts
WINDOW trip AS (PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
                             dolocationid, fare_amount)
QUALIFY row_number() OVER (
    trip ORDER BY extracted_at DESC, vendorid DESC, taxi_type DESC, passenger_count DESC,
                  trip_distance DESC, payment_type DESC, tip_amount DESC, total_amount DESC) = 1"""

ROWS_OF_LAST_FETCH = """
FROM trip_extracts mine WHERE NOT EXISTS (
    FROM trip_extracts later
    WHERE later.extracted_at > mine.extracted_at AND later.taxi_type = mine.taxi_type
      AND later.vendorid = mine.vendorid
      AND later.tpep_pickup_datetime = mine.tpep_pickup_datetime)"""
