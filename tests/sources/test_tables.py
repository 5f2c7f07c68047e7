from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from tests.support import at, collect_sorted_rows
from tripmill.functions.times import TimeWindow
from tripmill.operators import sizing
from tripmill.session import session_setting
from tripmill.sources import files, scratch
from tripmill.sources.datasets import create_literal_df
from tripmill.sources.tables import ConcurrentWriteError, Partitioning, Table, TableSet


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def test_table_is_readable_only_after_publish(spark, table):
    staged_contents = table.write(spark.range(2))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(staged_contents, {"step": 1})
    table.append(spark.range(1))
    assert (collect_sorted_rows(table.read()), table.notes()) == (
        [(0,), (0,), (1,)],
        {"step": 1},
    )


def test_failed_replace_preserves_previous_contents(spark, table):
    table.replace(spark.range(2))
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 90).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_replace_from_same_table_keeps_old_snapshot_readable(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    old_folders = table.locations(table.contents())
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )
    assert table.unused_folders() == old_folders


def test_stale_publish_raises_concurrent_write_error(spark, table):
    stale_contents = table.contents() + table.write(spark.range(1))
    table.append(spark.range(5, 6))
    with pytest.raises(ConcurrentWriteError):
        table.publish(stale_contents)
    assert collect_sorted_rows(table.read()) == [(5,)]


def test_append_rejects_column_type_change(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(TypeError):
        table.append(spark.range(1).selectExpr("string(id) AS id"))
    assert table.version() == 1


def test_read_window_prunes_partitions(spark, tmp_path):
    timestamps = [
        None,
        *map(at, ["2020-01-01 23:59", "2020-01-02", "2020-01-02 13:00", "2020-01-03"]),
    ]
    table = Table(spark, str(tmp_path), Partitioning("day", "time"))
    table.replace(create_literal_df(spark, zip(timestamps), "time timestamp_ntz"))
    window_df = table.read_window(TimeWindow(at("2020-01-02 12:00"), at("2020-01-03")))
    assert collect_sorted_rows(window_df) == [(at("2020-01-02 13:00"),)]
    assert all("/day=2020-01-02/" in path for path in window_df.inputFiles())
    assert table.contents().partitions == {
        None,
        *(date(2020, 1, day) for day in (1, 2, 3)),
    }


def test_write_splits_only_skewed_partitions_across_tasks(spark, tmp_path):
    day_expr = "date_add(DATE '2020-01-01', int(id < 5)) AS time"
    table = Table(spark, str(tmp_path), Partitioning("day", "time"))
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"
    ):
        table.replace(spark.range(200_000, numPartitions=8).selectExpr("id", day_expr))
    skewed_file_count, small_file_count = (
        len([*tmp_path.glob(f"*/day=2020-01-0{n}/*.parquet")]) for n in (1, 2)
    )
    assert skewed_file_count >= 4 and small_file_count == 1


def test_identical_rows_are_split_by_max_rows_per_file(spark, table, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_FILE", 100)
    table.replace(spark.range(350, numPartitions=1).selectExpr("1 AS copy"))
    assert (table.read().count(), len(table.read().inputFiles())) == (350, 4)
    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", "200"):
        table.replace(table.read().coalesce(1))
    assert (table.read().count(), len(table.read().inputFiles())) == (350, 2)


def test_table_set_replace_drops_tables_from_previous_load(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.replace({"a": spark.range(1), "../b": spark.range(2)})
    tables.replace({"../b": spark.range(3)})
    assert (tables.names(), tables.read("../b").count()) == (["../b"], 3)


def test_write_new_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "folder" / "note.txt")
    files.write_new_text(spark, path, "première")
    with pytest.raises(FileExistsError):
        files.write_new_text(spark, path, "second")
    assert files.read_text(spark, path) == "première"


def test_shared_folder_must_be_configured_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///x"})
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_cluster_session({}))
