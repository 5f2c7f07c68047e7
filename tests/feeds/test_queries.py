import pytest

from tests.support import assert_query_matches_sql
from tripmill.plans.feeds import queries, sql

EXPECTED_SQL = {
    queries.api_trips_load: sql.FEED_TRIPS,
    queries.api_pull_audit: sql.PULL_AUDIT,
    queries.api_payment_summary: sql.PAYMENT_SUMMARY,
    queries.books_load: sql.BOOKS,
    queries.book_child_tables: sql.BOOK_LIST_ELEMENTS,
    queries.book_subject_summary: sql.SUBJECT_SUMMARY,
    queries.json_normalize_any_schema: sql.DISCOVERED_COLUMNS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dirs, query):
    assert_query_matches_sql(spark, query, EXPECTED_SQL[query], data_dirs)
