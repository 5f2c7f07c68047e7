"""DuckDB reference SQL for base affiliation groups and zone graph edges."""

from tripmill.plans.audits.sql import RAW_METERED
from tripmill.plans.reports.sql import clean_base_number


def _normalize_base_number(column: str) -> str:
    return f"nullif(regexp_extract({clean_base_number(column)}, '^B[0-9]{{5}}$'), '')"


AFFILIATION_GROUPS = f"""
WITH RECURSIVE trips AS (
    SELECT {_normalize_base_number("dispatching_base_num")} AS a, {_normalize_base_number("affiliated_base_number")} AS b
    FROM fhv_tripdata),
links AS (SELECT a, b FROM trips UNION SELECT b, a FROM trips),
reach(base_num, member) AS (
    SELECT DISTINCT a, a FROM links WHERE a IS NOT NULL
    UNION SELECT base_num, b FROM reach JOIN links ON a = member WHERE b IS NOT NULL)
SELECT base_num, min(member) AS group_id, count(*) AS group_size,
       coalesce(sum(dispatched), 0)::BIGINT AS group_trips
FROM reach LEFT JOIN (SELECT a, count(*) AS dispatched FROM trips GROUP BY 1) ON a = member
GROUP BY 1"""

_INTERZONE_TRIPS = f"""(
SELECT *, date_sub('second', pickup_datetime, dropoff_datetime) AS elapsed FROM {RAW_METERED}
WHERE pulocationid <> dolocationid AND pulocationid IN (SELECT locationid FROM taxi_zone_lookup)
  AND dolocationid IN (SELECT locationid FROM taxi_zone_lookup))"""

ZONE_FLOWS = (
    f"SELECT pulocationid, dolocationid, count(*) FROM {_INTERZONE_TRIPS} GROUP BY 1, 2"
)

MEDIAN_ROUTE_SECONDS = f"""
SELECT pulocationid, dolocationid, list_sort(list(elapsed))[(count(*) + 1) // 2]
FROM {_INTERZONE_TRIPS} WHERE elapsed BETWEEN 60 AND 10800 GROUP BY 1, 2"""
