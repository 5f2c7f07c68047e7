from urllib.error import HTTPError

import pytest

from tests.support import get_physical_plan, collect_sorted_rows, table_frame
from tripmill.operators import joins
from tripmill.plans.feeds import books, trip_pages
from tripmill.sources import rest
from tripmill.sources.datasets import Dataset
from tripmill.sources.schemas import TABLE_SCHEMAS
from tripmill.sources.tables import TableSet


def test_load_keeps_referential_integrity_and_records_unreadable_responses(
    spark, odd_dir, tmp_path
):
    tables = TableSet(spark, str(tmp_path))
    books.load_books(Dataset(spark, odd_dir)["book_responses"], tables)
    parents = dict.fromkeys([*books.SIMPLE_LISTS, "books__ebooks"], "books")
    for child, parent in (parents | {"books__ebooks__loans": "books__ebooks"}).items():
        parent_ids = collect_sorted_rows(tables.read(parent), "row_id")
        assert len(parent_ids) == len(set(parent_ids))
        assert set(collect_sorted_rows(tables.read(child), "parent_id")) <= set(
            parent_ids
        )
    loans = collect_sorted_rows(tables.read("books__ebooks__loans"), "list_idx", "days")
    assert set(loans) == {(0, 3), (1, None)}
    assert collect_sorted_rows(tables.read("unreadable_responses")) == list(
        zip([6, 7, 8, 9, 11, 12])
    )


def test_parsing_keeps_last_duplicate_key_and_accepts_mixed_type_arrays(spark):
    payload = '{"ISBN:1":{"title": "old", "title": "new", "authors": ["Bo", {"name": "Al"}, null]}}'
    responses = table_frame(
        spark, "book_responses", [{"response_id": 1, "payload": payload}]
    )
    tables = books.build_book_tables(books.parse_books(responses)[0])
    assert collect_sorted_rows(tables["books"], "title") == [("new",)]
    assert collect_sorted_rows(
        tables["books__authors"], "list_idx", "name", "value"
    ) == [
        (0, None, "Bo"),
        (1, "Al", None),
        (2, None, None),
    ]


def test_long_pull_stops_at_first_missing_page_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    pages = [
        {
            "response_id": page,
            "pull_id": 1,
            "page_no": page,
            "http_status": 200,
            "payload": "[{}]",
        }
        for page in range(1, 3001)
        if page != 2500
    ]
    index = trip_pages.build_page_index(table_frame(spark, "trip_api_pages", pages))
    assert collect_sorted_rows(trip_pages.audit_pulls(index)) == [
        (1, 2499, 2499, "missing", 500, 0)
    ]


def test_parsed_trips_do_not_rescan_raw_payloads(spark, odd_dir):
    trips, _ = trip_pages.parse_pulls(Dataset(spark, odd_dir)["trip_api_pages"])
    assert "payload" not in get_physical_plan(trips) and not any(
        odd_dir in p for p in trips.inputFiles()
    )


def test_pagination_stops_after_batch_with_empty_page(spark, tmp_path):
    for page in range(1, 8):
        (tmp_path / f"{page}.json").write_text(
            f'[{{"Fare_Amt": {page}}}]' if page < 7 else "[]"
        )
    responses = trip_pages.fetch_pages(
        spark, f"{tmp_path.as_uri()}/{{}}.json", 3, pages_per_step=4
    )
    assert responses.dtypes == list(TABLE_SCHEMAS["trip_api_pages"].items())
    audit = trip_pages.audit_pulls(trip_pages.build_page_index(responses))
    assert collect_sorted_rows(audit) == [(3, 6, 6, "empty", 0, 1)]


def test_each_book_is_requested_once(spark, tmp_path):
    (tmp_path / "ISBN:1").write_text('{"ISBN:1": {"title": "Été"}}')
    keys = spark.range(3).selectExpr("if(id > 0, 'ISBN:1', NULL) AS bib_key")
    parsed, _ = books.parse_books(books.fetch_books(keys, f"{tmp_path.as_uri()}/{{}}"))
    assert collect_sorted_rows(parsed, "bib_key", "title") == [("ISBN:1", "Été")]


@pytest.mark.parametrize("status, attempts", [(404, 1), (429, 3), (503, 3)])
def test_only_transient_errors_are_retried(monkeypatch, status, attempts):
    requested_urls = []

    def raise_http_error(url, timeout):
        requested_urls.append(url)
        raise HTTPError(url, status, "refused", None, None)

    monkeypatch.setattr(rest, "urlopen", raise_http_error)
    monkeypatch.setattr(rest, "RETRY_PAUSES_SECONDS", (0, 0))
    assert (rest.get("https://feed.invalid/1"), len(requested_urls)) == (
        (status, None),
        attempts,
    )
