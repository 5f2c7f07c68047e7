import pytest

from tests.support import assert_query_matches_sql
from tripmill.plans.interval import queries, sql

EXPECTED_SQL = {
    queries.interval_run: sql.BACKFILL_REPORT,
    queries.interval_ingest: sql.RAW_LOG,
    queries.interval_stage_trips: sql.STAGED_TRIPS,
    queries.interval_daily_report: sql.DAILY_REPORT,
    queries.interval_reprocess_window: sql.REPROCESSED_TRIPS,
    queries.interval_daily_catchup: sql.COMPLETED_DAYS,
    queries.interval_staging_checks: sql.STAGING_CHECK_RESULTS,
    queries.interval_report_checks: sql.REPORT_CHECK_RESULTS,
    queries.latest_trips_preview: sql.LATEST_TRIPS,
    queries.top_payment_types: sql.TOP_PAYMENT_TYPES,
    queries.dedup_composite_key: sql.LATEST_BY_COMPOSITE_KEY,
    queries.delete_insert_by_key: sql.ROWS_OF_LAST_FETCH,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dirs, query):
    assert_query_matches_sql(spark, query, EXPECTED_SQL[query], data_dirs)


def test_staged_trips_are_sorted_by_pickup_descending(spark, sample_dir):
    staged = queries.interval_stage_trips(spark, sample_dir).collect()
    pickups = [row.tpep_pickup_datetime for row in staged]
    assert pickups == sorted(pickups, reverse=True)


def test_report_is_sorted_by_date_descending_then_by_name(spark, sample_dir):
    report = queries.interval_daily_report(spark, sample_dir).collect()
    keys = [
        (-row.pickup_date.toordinal(), row.taxi_type, row.payment_type_name)
        for row in report
    ]
    assert keys == sorted(keys)
