import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.support import get_physical_plan, collect_sorted_rows
from tripmill.plans.layouts import export, queries
from tripmill.plans.layouts.export import ExportMismatchError, export_months
from tripmill.plans.layouts.scan_cost import measure_scan_cost
from tripmill.plans.layouts.tables import Layouts, read_active_vendors
from tripmill.sources.datasets import Dataset


@pytest.fixture
def trips(spark, odd_dir):
    return Dataset(spark, odd_dir)["yellow_tripdata"]


def test_export_resumes_and_writes_plain_parquet(spark, trips, tmp_path):
    export_months(
        trips.filter("source_month < '2020-01-01'"), "yellow", tmp_path.as_uri()
    )
    for _ in range(2):
        export_months(trips, "yellow", tmp_path.as_uri())
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rides/yellow_tripdata_*")
    ) == collect_sorted_rows(trips)


def test_export_rewrites_only_months_with_updated_or_new_rows(spark, trips, tmp_path):
    def read_export():
        return spark.read.parquet(f"{tmp_path}/rides/*")

    initial_trips = trips.filter(
        "source_month != '2019-01-01' OR vendorid = 1"
    ).withColumn("extra", expr("if(source_month = '2020-06-01', 9.5D, extra)"))
    export_months(initial_trips, "yellow", str(tmp_path))
    initial_files = set(read_export().inputFiles())
    export_months(trips, "yellow", str(tmp_path))
    rewritten = {
        path.split("/")[-2] for path in initial_files - set(read_export().inputFiles())
    }
    assert rewritten == {"yellow_tripdata_2019_01", "yellow_tripdata_2020_06"}
    assert collect_sorted_rows(read_export()) == collect_sorted_rows(trips)


def test_failed_validation_preserves_previous_export(
    spark, trips, tmp_path, monkeypatch
):
    initial_trips = trips.filter("vendorid = 1")
    export_months(initial_trips, "yellow", str(tmp_path))
    monkeypatch.setattr(
        export, "even_writer", lambda df: df.filter("vendorid = 2").write
    )
    with pytest.raises(ExportMismatchError, match="2019-01"):
        export_months(trips, "yellow", str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rides/*")
    ) == collect_sorted_rows(initial_trips)


def test_clustered_table_is_complete_sorted_and_partition_pruned(
    spark, trips, tmp_path
):
    table = Layouts(spark, str(tmp_path)).clustered
    table.replace(trips)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(trips)
    for path in tmp_path.rglob("*.parquet"):
        vendors = pq.ParquetFile(path).read()["vendorid"].fill_null(-1).to_pylist()
        assert vendors == sorted(vendors)
    partitions_read = {
        path.split("/")[-2]
        for path in read_active_vendors(table, queries.SCAN_WINDOW).inputFiles()
    }
    assert partitions_read == {"day=2020-03-01", "day=2020-03-15"}


def test_scan_cost_grows_with_columns(spark, tmp_path):
    columns = (f"xxhash64(id, '{name}') AS {name}" for name in "abc")
    spark.range(250_000, numPartitions=1).selectExpr(*columns).write.parquet(
        f"{tmp_path}/table"
    )
    df = spark.read.parquet(f"{tmp_path}/table")
    scans = df.groupBy().count(), df.select("a"), df.select("a", "b")
    assert [measure_scan_cost(query).bytes_read for query in scans] == pytest.approx(
        [0, 2e6, 4e6], abs=2e5
    )


def test_only_partitioned_layout_prunes_by_date_range(spark, odd_dir, trips):
    costs = {row[:2]: row for row in queries.layout_scan_cost(spark, odd_dir).collect()}
    range_costs = {
        layout: row for (layout, name), row in costs.items() if name == "date_range"
    }
    assert (
        0 < range_costs["partitioned"].bytes_read < range_costs["external"].bytes_read
    )
    assert {layout: row.rows_scanned for layout, row in range_costs.items()} == {
        "external": trips.count(),
        "stored": trips.count(),
        "partitioned": trips.filter(
            queries.SCAN_WINDOW.holds("tpep_pickup_datetime")
        ).count(),
    }


def test_empty_table_scans_no_rows(spark, empty_dir):
    assert (
        queries.layout_scan_cost(spark, empty_dir).filter("rows_scanned > 0").isEmpty()
    )


def test_column_pruning_reads_only_selected_columns(spark, sample_dir):
    plan = get_physical_plan(queries.trip_location_columns(spark, sample_dir))
    assert "ReadSchema: struct<pulocationid:bigint,dolocationid:bigint>" in plan
