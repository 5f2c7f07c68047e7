import pytest

from tests.support import assert_query_matches_sql
from tripmill.plans.audits import queries, sql

EXPECTED_SQL = {
    queries.layer_reconciliation: sql.LAYER_TOTALS,
    queries.incremental_drift_audit: sql.INCREMENTAL_DRIFT,
    queries.rejected_trips_quarantine: sql.REJECTION_COUNTS,
    queries.payment_lookup_coverage: sql.PAYMENT_COVERAGE,
    queries.dedup_key_comparison: sql.KEY_COMPARISON,
    queries.extract_changes: sql.CHANGED_AMOUNTS,
    queries.fetch_turnover: sql.FETCH_TURNOVER,
    queries.orphan_locations: sql.ORPHAN_LOCATIONS,
    queries.late_rows_by_file: sql.LATE_ROWS,
    queries.column_profile: sql.COLUMN_PROFILE,
    queries.daily_volume_alerts: sql.VOLUME_ALERTS,
    queries.fare_total_mismatches: sql.TOTAL_MISMATCHES,
    queries.fare_reversal_matching: sql.REVERSAL_MATCHES,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dirs, query):
    assert_query_matches_sql(spark, query, EXPECTED_SQL[query], data_dirs)
