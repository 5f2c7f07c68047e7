import pytest

from tests.support import assert_query_matches_sql
from tripmill.plans.reports import queries, sql

EXPECTED_SQL = {
    queries.annual_zone_revenue: sql.ANNUAL_ZONE_REVENUE,
    queries.monthly_trip_total: sql.MONTHLY_TRIP_TOTAL,
    queries.top_zones_per_month: sql.TOP_ZONES,
    queries.zone_revenue_growth: sql.ZONE_GROWTH,
    queries.revenue_rollup: sql.REVENUE_ROLLUP,
    queries.borough_flows: sql.BOROUGH_FLOWS,
    queries.hourly_demand_profile: sql.HOURLY_PROFILE,
    queries.route_duration_percentiles: sql.ROUTE_DURATIONS,
    queries.service_market_share: sql.MARKET_SHARE,
    queries.fhvhv_license_trips: sql.OPERATOR_TRIPS,
    queries.fhvhv_base_ids: sql.BASE_IDS,
    queries.fhv_base_activity: sql.BASE_ACTIVITY,
    queries.peak_concurrent_trips: sql.DAILY_PEAKS,
    queries.approx_heavy_routes: sql.HEAVY_ROUTES,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dirs, query):
    assert_query_matches_sql(spark, query, EXPECTED_SQL[query], data_dirs)
