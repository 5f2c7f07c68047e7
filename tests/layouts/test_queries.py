import pytest

from tests.support import assert_query_matches_sql
from tripmill.plans.layouts import queries, sql

EXPECTED_SQL = {
    queries.monthly_tables_export: sql.EXPORTED_TABLES,
    queries.external_and_stored_table: sql.BASIC_COUNTS,
    queries.clustered_table_write: sql.DAILY_VENDOR_TOTALS,
    queries.vendors_between_dates: sql.VENDORS_IN_RANGE,
    queries.republished_months_land: sql.LANDINGS,
    queries.trip_location_columns: sql.TRIP_LOCATIONS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dirs, query):
    assert_query_matches_sql(spark, query, EXPECTED_SQL[query], data_dirs)
