import pytest

from tests.support import assert_query_matches_sql
from tripmill.plans.warehouse import queries, sql

EXPECTED_SQL = {
    queries.warehouse_build: sql.TRIP_FACT,
    queries.warehouse_dev_build: sql.DEV_MODEL_SIZES,
    queries.warehouse_tests: sql.TEST_RESULTS,
    queries.warehouse_incremental_run: sql.INCREMENTAL_FACT,
    queries.warehouse_file_merge: sql.TRIP_FACT,
    queries.fact_test_failures: sql.FAILING_TRIPS,
    queries.stage_green: sql.STAGED_GREEN,
    queries.stage_yellow: sql.STAGED_YELLOW,
    queries.stage_fhv: sql.STAGED_FHV,
    queries.trips_unioned: sql.UNIONED_TRIPS,
    queries.trips_deduplicated: sql.DEDUPLICATED_TRIPS,
    queries.monthly_zone_revenue: sql.MONTHLY_ZONE_REVENUE,
    queries.monthly_revenue_refresh: sql.REFRESHED_REVENUE,
    queries.dim_vendors: sql.VENDOR_DIMENSION,
    queries.source_freshness: sql.SOURCE_FRESHNESS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dirs, query):
    assert_query_matches_sql(spark, query, EXPECTED_SQL[query], data_dirs)
