from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import (
    at,
    collect_sorted_rows,
    count_shuffled_rows,
    stopping_at_publish,
)
from tripmill.functions.times import TimeWindow, truncate_to_month
from tripmill.operators import incremental, joins
from tripmill.session import session_setting
from tripmill.sources.datasets import create_literal_df
from tripmill.sources.tables import Partitioning, Table

JANUARY = at("2020-01-31 08:00")
FEBRUARY = at("2020-02-10 08:00")
MARCH = at("2020-03-01")
NOON = at("2020-02-10 12:00")
WINDOW = TimeWindow(NOON, MARCH)
EXISTING_ROWS = [(1, JANUARY, 10), (2, FEBRUARY, 20), (3, NOON, 30), (4, None, 40)]


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(
        spark, rows, "id int, time timestamp_ntz, value int"
    )


@pytest.fixture
def table(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path / "table"), Partitioning("month", "time"))
    table.replace(frame(*EXISTING_ROWS))
    return table


def keep_greatest(rows):
    return rows.groupBy("id", "time").agg(F.max("value").alias("value"))


def test_upsert_updates_inserts_and_adds_columns(table, frame):
    updates_df = frame((2, FEBRUARY, None), (4, None, 41), (5, MARCH, 50)).withColumn(
        "new", lit(1)
    )
    for _ in range(2):
        incremental.upsert(table, updates_df, ["id"])
        assert collect_sorted_rows(table.read(), "id", "value", "new") == [
            (1, 10, None),
            (2, None, 1),
            (3, 30, None),
            (4, 41, 1),
            (5, 50, 1),
        ]


def test_upsert_rewrites_only_partitions_with_matching_keys(table, frame):
    before = table.contents()
    incremental.upsert(table, frame((9, JANUARY, 90), (2, FEBRUARY, 21)), ["id"])
    assert (before - table.contents()).partitions == {date(2020, 2, 1)}


def test_delete_insert_allows_duplicate_keys_and_never_matches_null_keys(table, frame):
    batch_df = frame((2, FEBRUARY, 1), (2, FEBRUARY, 1), (4, None, 2))
    for _ in range(2):
        incremental.delete_insert(table, batch_df, ["id", "time"])
    assert [row[0] for row in collect_sorted_rows(table.read(), "value")] == [
        1,
        1,
        2,
        2,
        10,
        30,
        40,
    ]


def test_merge_keeps_existing_row_when_it_takes_precedence(table, frame):
    updates_df = frame((1, JANUARY, 5), (2, FEBRUARY, 25), (5, MARCH, 50))
    incremental.merge(table, updates_df, ["id"], keep_greatest)
    assert [row[0] for row in collect_sorted_rows(table.read(), "value")] == [
        10,
        25,
        30,
        40,
        50,
    ]


@pytest.fixture
def three_files(spark, tmp_path, frame):
    """Return a table with one partition directory and two rows per file."""
    table = Table(
        spark, str(tmp_path / "files"), Partitioning("month", "time"), sort_by=["id"]
    )
    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", "2"):
        table.replace(frame(*((row_id, NOON, 10) for row_id in range(6))))
    return table


def test_unchanged_or_superseded_rows_trigger_no_rewrite(three_files, frame):
    before = three_files.contents()
    incremental.upsert(three_files, frame((0, NOON, 10)), ["id"])
    incremental.merge(
        three_files, frame((2, NOON, 10), (4, NOON, 9)), ["id"], keep_greatest
    )
    assert three_files.contents().to_json() == before.to_json()


def test_update_rewrites_only_affected_files(three_files, frame):
    original_files = set(three_files.read().inputFiles())
    updates_df = frame((0, NOON, 9), (2, NOON, 11), (6, NOON, 1))
    incremental.merge(three_files, updates_df, ["id"], keep_greatest)
    replaced_files = original_files - set(three_files.read().inputFiles())
    assert len(replaced_files) == len(three_files.unused_files()) == 1
    assert [row[2] for row in collect_sorted_rows(three_files.read())] == [
        10,
        10,
        11,
        10,
        10,
        10,
        1,
    ]

    incremental.upsert(three_files, frame((0, NOON, 0), (5, NOON, 5)), ["id"])
    assert (
        original_files.isdisjoint(three_files.read().inputFiles())
        and not three_files.unused_files()
    )
    assert [row[2] for row in collect_sorted_rows(three_files.read())] == [
        0,
        10,
        11,
        10,
        10,
        5,
        1,
    ]


@pytest.mark.parametrize("few", [True, False], ids=["broadcast", "too many keys"])
def test_merge_avoids_shuffling_unmatched_rows_when_keys_are_broadcast(
    spark, table, frame, monkeypatch, few
):
    time_expr = f"TIMESTAMP_NTZ '{NOON}' AS time"
    table.replace(spark.range(5_000).selectExpr("int(id)", time_expr, "1 AS value"))
    if not few:
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    updates_df = frame((7, NOON, 3), (8, NOON, 0), (-1, NOON, 5))
    shuffled_count = count_shuffled_rows(
        spark, lambda: incremental.merge(table, updates_df, ["id"], keep_greatest)
    )
    assert (shuffled_count < 100) == few and table.read().count() == 5_001
    assert collect_sorted_rows(table.read().filter("value != 1"), "id", "value") == [
        (-1, 5),
        (7, 3),
    ]


def test_compaction_excludes_replaced_files(three_files, frame):
    incremental.upsert(three_files, frame((0, NOON, 0)), ["id"])
    incremental.compact(three_files, crowd=2)
    assert len(three_files.contents().folders) == 1
    assert [row[2] for row in collect_sorted_rows(three_files.read())] == [
        0,
        10,
        10,
        10,
        10,
        10,
    ]


def test_replace_window_preserves_partition_rows_outside_window(table, frame):
    incremental.replace_window(
        table, frame((7, NOON, 70), (8, MARCH, 80)), "time", WINDOW
    )
    assert collect_sorted_rows(table.read(), "id") == [(1,), (2,), (4,), (7,)]
    incremental.replace_window(table, frame(), "time", WINDOW)
    assert collect_sorted_rows(table.read(), "id") == [(1,), (2,), (4,)]


def test_replace_window_does_not_read_fully_overwritten_partitions(
    tmp_path, table, frame
):
    # Deliberately corrupt the file so that any attempt to read it fails.
    (february_file,) = tmp_path.glob("table/*/month=2020-02-01/*.parquet")
    february_file.write_text("not Parquet")
    window = TimeWindow(JANUARY, MARCH)
    incremental.replace_window(table, frame((7, NOON, 70)), "time", window)
    assert collect_sorted_rows(table.read(), "id") == [(4,), (7,)]


@pytest.mark.parametrize(
    "change",
    [
        lambda table, rows: incremental.upsert(table, rows, ["id"]),
        lambda table, rows: incremental.delete_insert(table, rows, ["id"]),
        lambda table, rows: incremental.merge(table, rows, ["id"], keep_greatest),
        lambda table, rows: incremental.replace_window(table, rows, "time", WINDOW),
    ],
    ids=["upsert", "delete_insert", "merge", "replace_window"],
)
def test_interrupted_write_leaves_table_unchanged_and_can_be_retried(
    table, frame, change
):
    with stopping_at_publish(table):
        change(table, frame((3, NOON, 31)))
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS
    change(table, frame((3, NOON, 31)))
    assert [row[0] for row in collect_sorted_rows(table.read(), "value")] == [
        10,
        20,
        31,
        40,
    ]


def test_compaction_merges_only_small_folders_in_fragmented_partitions(
    spark, table, frame, monkeypatch
):
    monkeypatch.setattr(incremental, "SMALL_FOLDER_BYTES", 10_000)
    large_df = spark.range(20_000).selectExpr(
        "int(id)", "TIMESTAMP_NTZ '2020-02-02' AS time"
    )
    large_contents = table.write(large_df)
    table.publish(table.contents() + large_contents, {"step": 1})
    for value in range(2):
        table.append(frame((5, NOON, value), *[(6, JANUARY, 0)] * value))
    before = table.contents()
    rows = collect_sorted_rows(table.read())

    for _ in range(2):
        incremental.compact(table, crowd=3)
    after = table.contents()
    assert (collect_sorted_rows(table.read()), table.notes()) == (rows, {"step": 1})
    assert (before - after).partitions == {
        date(2020, 2, 1)
    } and large_contents.folders < after.folders
    assert (len(after.folders), after.based_on) == (
        len(before.folders) - 2,
        before.based_on + 1,
    )


def test_compaction_merges_small_unpartitioned_table_into_one_file(
    spark, tmp_path, frame
):
    table = Table(spark, str(tmp_path))
    for row in EXISTING_ROWS:
        table.append(frame(row))
    incremental.compact(table, crowd=4)
    assert (collect_sorted_rows(table.read()), len(table.read().inputFiles())) == (
        EXISTING_ROWS,
        1,
    )


def test_high_water_mark(table, frame):
    assert incremental.high_water_mark(table) == NOON
    table.replace(frame((4, None, 40)))
    assert incremental.high_water_mark(table) is None


def test_refresh_derived_recomputes_partitions_changed_since_last_refresh(
    spark, tmp_path, table, frame
):
    def sum_by_month(rows):
        return rows.groupBy(truncate_to_month("time").alias("first_day")).agg(
            F.sum("value").alias("total")
        )

    derived_table = Table(
        spark, str(tmp_path / "derived"), Partitioning("month", "first_day")
    )
    incremental.refresh_derived(derived_table, table, sum_by_month)
    table.replace_partitions(frame(), {date(2020, 1, 1)})
    table.append(frame((6, None, 2)))
    assert incremental.refresh_derived(derived_table, table, sum_by_month) == {
        None,
        date(2020, 1, 1),
    }
    assert collect_sorted_rows(derived_table.read()) == [
        (None, 42),
        (date(2020, 2, 1), 50),
    ]
    assert incremental.refresh_derived(derived_table, table, sum_by_month) == set()
