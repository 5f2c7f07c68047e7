import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    collect_sorted_rows,
    count_shuffled_rows,
    stopping_at_publish,
    table_frame,
    write_yellow_trips,
)
from tripmill.operators.incremental import COMPACTION_MIN_FOLDERS
from tripmill.plans.interval.report import daily_report
from tripmill.plans.interval.staging import stage_trips
from tripmill.plans.warehouse.staging import staged_trips
from tripmill.plans.warehouse.trips import derive_fact
from tripmill.sources.datasets import Dataset
from tripmill.sources.tables import Table
from tripmill.streaming import monitors, trips
from tripmill.streaming.arrivals import Arrivals, StreamJob

METERED_TABLES = ["green_tripdata", "yellow_tripdata"]
STREAMED_TABLES = {
    trips.raw_append: METERED_TABLES,
    trips.fact_upsert: METERED_TABLES,
    trips.daily_report: ["trip_extracts"],
    monitors.zone_demand: ["fhvhv_tripdata"],
    monitors.base_sessions: ["fhvhv_tripdata"],
    monitors.quality_monitor: ["trip_extracts"],
}


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture
def inbox(spark, tmp_path):
    return Arrivals(spark, str(tmp_path / "inbox"), files_per_batch=1)


def append_input_files(inbox, table_name, df, files=1):
    df.repartition(files).write.mode("append").parquet(inbox.path(table_name))


def normalize_floats(df):
    """Collect sorted rows, rounding doubles to ignore differences caused by summation order."""
    return collect_sorted_rows(
        df,
        *(F.round(name, 5) if dtype == "double" else name for name, dtype in df.dtypes),
    )


def crash_before_commit(job):
    """Wrap the job so it fails after publishing a batch but before Spark commits that batch."""

    def apply_then_fail(batch_df, metadata):
        job.apply(batch_df, metadata)
        raise InterruptedError("stopped by the test")

    return StreamJob(job.rows, job.table, apply_then_fail)


@pytest.mark.parametrize("define", STREAMED_TABLES)
def test_result_is_unaffected_by_batching_ordering_and_crash_recovery(
    spark, data, inbox, tmp_path, define
):
    for name in STREAMED_TABLES[define]:
        append_input_files(inbox, name, data[name], files=3)
    single_batch_job = define(
        Arrivals(spark, inbox.folder), data, str(tmp_path / "at_once")
    )
    single_batch_job.drain()

    multi_batch_job = define(inbox, data, str(tmp_path / "in_batches"))
    with pytest.raises(Exception, match="stopped by the test"):
        crash_before_commit(multi_batch_job).drain()
    multi_batch_job.drain()

    assert (single_batch_job.table.version(), multi_batch_job.table.version()) == (1, 3)
    ignored_columns = ["extracted_at"] if define is trips.raw_append else []
    results = [
        normalize_floats(job.table.read().drop(*ignored_columns))
        for job in (single_batch_job, multi_batch_job)
    ]
    assert results[0] and results[0] == results[1]


def test_micro_batch_shuffles_each_trip_once(spark, empty_dir, inbox, tmp_path):
    raw_tables = {
        **Dataset(spark, empty_dir),
        "yellow_tripdata": write_yellow_trips(spark, tmp_path, 10_000),
    }
    for name in METERED_TABLES:
        append_input_files(inbox, name, raw_tables[name])
    job = trips.fact_upsert(inbox, raw_tables, str(tmp_path))
    assert (
        10_000
        <= count_shuffled_rows(spark, lambda: job.apply(staged_trips(raw_tables), {}))
        < 11_000
    )
    assert job.table.read().count() == 10_000


def test_streamed_fact_matches_full_build(data, inbox, tmp_path):
    for name in METERED_TABLES:
        append_input_files(inbox, name, data[name], files=2)
    job = trips.fact_upsert(inbox, data, str(tmp_path))
    job.drain()
    assert collect_sorted_rows(job.table.read()) == collect_sorted_rows(
        derive_fact(data)
    )


def test_daily_report_recovers_from_failure_between_table_commits(
    data, inbox, tmp_path
):
    append_input_files(inbox, "trip_extracts", data["trip_extracts"], files=2)
    job = trips.daily_report(inbox, data, str(tmp_path))
    with stopping_at_publish(job.table):
        job.drain()
    job.drain()
    non_null_pickups_df = data["trip_extracts"].filter("pickup_datetime IS NOT NULL")
    expected_df = daily_report(stage_trips(non_null_pickups_df, data["payment_lookup"]))
    assert normalize_floats(job.table.read()) == normalize_floats(expected_df)


def test_late_dispatch_merges_two_sessions_across_months(spark, data, inbox, tmp_path):
    def ingest_dispatches(*timestamps):
        rows = [
            {"dispatching_base_num": " b1", "pickup_datetime": at(ts)}
            for ts in timestamps
        ]
        append_input_files(
            inbox, "fhvhv_tripdata", table_frame(spark, "fhvhv_tripdata", rows)
        )
        job = monitors.base_sessions(inbox, data, str(tmp_path))
        job.drain()
        return collect_sorted_rows(job.table.read())

    assert (
        len(ingest_dispatches("2020-12-31 23:40", "2021-01-01 00:40", "2041-01-01"))
        == 3
    )
    assert ingest_dispatches("2021-01-01 00:10") == [
        ("B1", at("2020-12-31 23:40"), at("2021-01-01 00:40"), 3),
        ("B1", at("2041-01-01"), at("2041-01-01"), 1),
    ]


def test_old_outlier_dispatch_does_not_rewrite_later_sessions(
    spark, data, inbox, tmp_path
):
    append_input_files(inbox, "fhvhv_tripdata", data["fhvhv_tripdata"])
    job = monitors.base_sessions(inbox, data, str(tmp_path))
    job.drain()
    files_before = set(job.table.read().inputFiles())
    outlier = {"dispatching_base_num": "B00007", "pickup_datetime": at("2002-01-01")}
    append_input_files(
        inbox, "fhvhv_tripdata", table_frame(spark, "fhvhv_tripdata", [outlier])
    )
    job.drain()
    (added_file,) = files_before ^ set(job.table.read().inputFiles())
    assert "month=2002-01-01" in added_file


def test_quality_monitor_alerts_when_valid_ratio_equals_threshold(
    spark, data, inbox, tmp_path
):
    noon = at("2022-01-01 12:00")
    valid_row = {
        **dict.fromkeys(
            ["tpep_pickup_datetime", "tpep_dropoff_datetime", "extracted_at"], noon
        ),
        **dict.fromkeys(["vendorid", "payment_type", "pulocationid"], 1),
        **dict.fromkeys(["passenger_count", "trip_distance", "total_amount"], 1.0),
    }
    invalid_row = valid_row | {
        "vendorid": None,
        "fare_amount": -1.0,
        "payment_type": 9,
        "dolocationid": 99,
    }
    rows = [
        row | {"taxi_type": taxi_type}
        for taxi_type, valid_count in (("green", 23), ("yellow", 24))
        for row in [valid_row] * valid_count + [invalid_row] * 2
    ]
    append_input_files(
        inbox, "trip_extracts", table_frame(spark, "trip_extracts", rows), files=2
    )
    job = monitors.quality_monitor(inbox, data, str(tmp_path))
    job.drain()
    assert collect_sorted_rows(job.table.read()) == [
        (noon, "green", 25, 23, 2, 2, 2, True),
        (noon, "yellow", 26, 24, 2, 2, 2, False),
    ]


def test_pickup_is_counted_in_four_sliding_windows(spark, data, inbox, tmp_path):
    pickup = {
        "pickup_datetime": at("2019-03-10 02:30"),
        "pulocationid": 999,
        "sr_flag": 0,
    }
    append_input_files(
        inbox, "fhvhv_tripdata", table_frame(spark, "fhvhv_tripdata", [pickup])
    )
    job = monitors.zone_demand(inbox, data, str(tmp_path))
    job.drain()
    assert collect_sorted_rows(
        job.table.read(), "window_start", "pickup_zone", "shared_pickups"
    ) == [
        (at(f"2019-03-10 {start}"), "Unknown Zone", 1)
        for start in ("01:45", "02:00", "02:15", "02:30")
    ]


def test_many_small_batches_trigger_compaction(spark, data, inbox, tmp_path):
    append_input_files(
        inbox,
        "fhvhv_tripdata",
        data["fhvhv_tripdata"],
        files=COMPACTION_MIN_FOLDERS + 1,
    )
    table = Table(spark, str(tmp_path / "copy"))
    StreamJob(inbox["fhvhv_tripdata"], table, table.append).drain()
    assert len(table.contents().folders) == 2
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        data["fhvhv_tripdata"]
    )
