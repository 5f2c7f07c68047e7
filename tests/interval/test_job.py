from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.odd_tables import FETCH_TIMES
from tests.support import (
    assert_matches_sql,
    at,
    collect_sorted_rows,
    rows_scanned,
    stopping_at_publish,
    table_frame,
)
from tripmill.functions.times import TimeWindow, timestamp_ntz_literal
from tripmill.operators.checks import ChecksFailed
from tripmill.plans.interval import fetches, sql
from tripmill.plans.interval.job import IntervalJob
from tripmill.sources.datasets import Dataset
from tripmill.sources.tables import Table

WINDOW = TimeWindow(at("2022-01-01"), at("2022-02-15"))


def trip(pickup, **overrides):
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": at(pickup),
        "tpep_dropoff_datetime": at(pickup),
        "pickup_datetime": at(pickup),
        "passenger_count": 1,
        "trip_distance": 1.0,
        "payment_type": 1,
        "total_amount": 10.0,
        "taxi_type": "yellow",
        "extracted_at": at("2022-03-01"),
        "source_month": date(2022, 1, 1),
    } | overrides


@pytest.fixture
def job(spark, tmp_path):
    return IntervalJob(spark, str(tmp_path))


@pytest.fixture
def data(spark):
    trips = [
        trip("2021-12-31"),
        trip("2022-01-02 08:00", fare_amount=-1.0),
        trip("2022-01-05"),
    ]
    card = {"payment_type_id": 1, "payment_type_name": "card"}
    return {
        "yellow_tripdata": table_frame(spark, "yellow_tripdata", trips),
        "trip_extracts": table_frame(spark, "trip_extracts", trips),
        "payment_lookup": table_frame(spark, "payment_lookup", [card]),
    }


def read_daily_totals(job):
    rows = collect_sorted_rows(job.report.read(), "pickup_date", "total_amount")
    return [(pickup_date.day, total) for pickup_date, total in rows]


def test_rerun_appends_to_raw_log_but_report_is_idempotent(job, data):
    with stopping_at_publish(job.report):
        job.run(data, WINDOW)
    checks = job.run(data, WINDOW)
    assert (job.raw_log.read().count(), read_daily_totals(job)) == (
        6,
        [(2, 10), (5, 10)],
    )
    failed = checks.filter(
        "NOT passed AND table_name = 'staged_trips' AND check_name != 'not_null'"
    )
    assert collect_sorted_rows(failed, "check_name", "column_name") == [
        ("non_negative", "fare_amount")
    ]


def test_full_refresh_drops_other_windows(job, data):
    job.run(data, WINDOW)
    job.run(data, TimeWindow(at("2022-01-04"), at("2022-01-06")), full_refresh=True)
    assert (job.staged.read().count(), read_daily_totals(job)) == (1, [(5, 10)])
    assert job.check_results.read().select("checked_at").distinct().count() == 2


def test_missing_months_are_reported_and_skipped(job, data):
    assert job.ingest(data, date(2022, 1, 31), date(2022, 2, 1)) == [
        ("yellow", date(2022, 2, 1))
    ]
    with pytest.raises(ValueError):
        job.ingest(data, date(2022, 1, 1), date(2022, 2, 1), ["fhv"])


def test_duplicate_lookup_key_aborts_run(job, data):
    duplicated_lookup = data["payment_lookup"].union(data["payment_lookup"])
    with pytest.raises(ChecksFailed):
        job.run(data | {"payment_lookup": duplicated_lookup}, WINDOW)
    assert not job.raw_log.exists()


def test_partial_day_window_reaggregates_full_day(spark, job, data):
    afternoon = TimeWindow(at("2022-01-02 12:00"), at("2022-01-03"))
    new_trips = table_frame(
        spark, "trip_extracts", [trip("2022-01-02 13:00", total_amount=5.0)]
    )
    for raw, window in ((data["trip_extracts"], WINDOW), (new_trips, afternoon)):
        job.stage(raw, data["payment_lookup"], window)
        job.summarize(window)
    assert read_daily_totals(job) == [(2, 15), (5, 10)]


def test_catch_up_backfills_gaps_and_resumes_after_failure(job, data):
    raw = data["trip_extracts"]
    payments = data["payment_lookup"]

    def catch_up(first_day, last_day):
        date_range = (date(2022, 1, first_day), date(2022, 1, last_day))
        windows = job.catch_up(raw, payments, *date_range, days_per_step=2)
        return [(window.first_day.day, window.last_day.day) for window in windows]

    assert catch_up(3, 3) == [(3, 3)]
    with stopping_at_publish(job.completed_days):
        catch_up(1, 6)
    assert catch_up(1, 6) == [(1, 2), (4, 5), (6, 6)]
    assert catch_up(1, 6) == []
    run_log = collect_sorted_rows(
        job.completed_days.read(), "run_date", "invocation", "staged_trips"
    )
    assert [row[1:] for row in run_log] == [
        (2, 0),
        (2, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (2, 0),
    ]


def test_incremental_fetches_match_batch_result(spark, odd_dir, tmp_path):
    extracts = spark.read.parquet(f"{odd_dir}/trip_extracts.parquet")
    table = Table(spark, str(tmp_path), fetches.FETCH_PARTITIONING)
    for fetch_time in FETCH_TIMES:
        fetches.apply_fetches(
            table,
            extracts.filter(col("extracted_at") == timestamp_ntz_literal(fetch_time)),
        )
    fetches.apply_fetches(table, extracts)
    assert table.version() == len(FETCH_TIMES)
    assert_matches_sql(table.read(), sql.ROWS_OF_LAST_FETCH, odd_dir)


def test_raw_log_read_scans_only_requested_day(spark, sample_dir, tmp_path):
    job = IntervalJob(spark, str(tmp_path))
    day = date(2019, 1, 15)
    for _ in range(2):
        job.ingest(Dataset(spark, sample_dir), day, day)
    day_df = job.raw_log.read_window(TimeWindow.of_days(day, day))
    assert 0 < rows_scanned(day_df) == day_df.count() < job.raw_log.read().count() / 15
