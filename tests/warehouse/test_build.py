from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, rand

from tests.support import (
    at,
    collect_sorted_rows,
    count_shuffled_rows,
    stopping_at_publish,
    table_frame,
    write_yellow_trips,
)
from tripmill.functions.times import TimeWindow
from tripmill.operators.checks import ChecksFailed
from tripmill.operators.schema_rules import SchemaMismatchError
from tripmill.plans.warehouse.build import FACT_GRAIN_SETTING, Warehouse
from tripmill.plans.warehouse.quality import check_source_freshness
from tripmill.plans.warehouse.trips import FACT_COLUMNS, derive_fact
from tripmill.session import session_setting
from tripmill.sources.datasets import Dataset

MART = "fct_monthly_zone_revenue"


@pytest.fixture
def warehouse_of(spark, empty_dir, tmp_path):
    """Return a factory that creates a Warehouse from raw yellow trips given as (pickup, total).

    All warehouses from the factory share the same storage path.
    """

    def make_warehouse(*trips, **options):
        records = [
            {
                "vendorid": 1,
                "tpep_pickup_datetime": pickup and at(pickup),
                "total_amount": total,
            }
            for pickup, total in trips
        ]
        raw_tables = {"yellow_tripdata": table_frame(spark, "yellow_tripdata", records)}
        return Warehouse(
            spark, {**Dataset(spark, empty_dir), **raw_tables}, str(tmp_path), **options
        )

    return make_warehouse


@pytest.fixture
def large(spark, empty_dir, tmp_path):
    """Return an unbuilt warehouse with 10,000 distinct raw trips as input."""
    raw_tables = {"yellow_tripdata": write_yellow_trips(spark, tmp_path, 10_000)}
    return Warehouse(spark, {**Dataset(spark, empty_dir), **raw_tables}, str(tmp_path))


def read_total_amounts(warehouse):
    return [
        row[0]
        for row in collect_sorted_rows(warehouse.read("fct_trips"), "total_amount")
    ]


def test_fact_is_unaffected_by_duplicate_or_reordered_raw_rows(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    duplicated_tables = {
        name: data[name].union(data[name]).repartition(5, rand(1))
        for name in ("green_tripdata", "yellow_tripdata")
    }
    fact_df = derive_fact(data)
    assert fact_df.dtypes == list(FACT_COLUMNS.items())
    assert collect_sorted_rows(
        derive_fact({**data, **duplicated_tables})
    ) == collect_sorted_rows(fact_df)


@pytest.mark.parametrize(
    "column", ["trip_duration_minutes", "dropoff_zone", "fare_amount"]
)
def test_fact_projection_matches_full_fact(spark, odd_dir, column):
    data = Dataset(spark, odd_dir)
    assert collect_sorted_rows(
        derive_fact(data, ["trip_id", column])
    ) == collect_sorted_rows(derive_fact(data), "trip_id", column)


def test_update_loads_only_trips_after_watermark_unless_full_refresh(warehouse_of):
    initial_trips = [("2020-01-01", 1.0), ("2020-02-01 10:00:00", 2.0)]
    skipped_trips = [
        ("2020-01-01", 3.0),
        ("2020-01-15", 4.0),
        (None, 5.0),
        ("2020-02-01 10:00:00", 6.0),
    ]
    warehouse_of(*initial_trips).update()
    warehouse = warehouse_of(
        *initial_trips, *skipped_trips, ("2020-02-01 10:00:01", 7.0)
    )
    for _ in range(2):
        warehouse.update()
        assert read_total_amounts(warehouse) == [1, 2, 7]
    warehouse.update(full_refresh=True)
    assert read_total_amounts(warehouse) == [3, 4, 5, 6, 7]
    assert collect_sorted_rows(
        warehouse.read(MART), "revenue_month", "revenue_monthly_total_amount"
    ) == [
        (None, 5),
        (date(2020, 1, 1), 7),
        (date(2020, 2, 1), 13),
    ]


def test_update_by_file_loads_late_trips_and_only_higher_priority_corrections(
    spark, empty_dir, tmp_path
):
    def run_update(*trips, **options):
        columns = ("source_month", "tpep_pickup_datetime", "total_amount", "vendorid")
        records = [
            dict(zip(columns, (date(2020, month, 1), *rest, 1)))
            for month, *rest in trips
        ]
        raw_tables = {"yellow_tripdata": table_frame(spark, "yellow_tripdata", records)}
        warehouse = Warehouse(
            spark, {**Dataset(spark, empty_dir), **raw_tables}, str(tmp_path)
        )
        warehouse.update(by_file=True, **options)
        return read_total_amounts(warehouse), warehouse.table("fct_trips").version()

    january = [
        (1, at("2020-01-05"), 2.0),
        (1, at("2020-01-06"), 3.0),
        (1, at("2041-01-01"), 4.0),
    ]
    february = [(2, at("2020-01-05"), 1.0), (2, at("2020-01-06"), 5.0), (2, None, 6.0)]
    assert run_update(*january) == ([2, 3, 4], 1)
    for _ in range(2):
        assert run_update(*january, *february) == ([2, 4, 5, 6], 2)
    assert run_update(*january, (1, at("2020-01-07"), 7.0), *february) == (
        [2, 4, 5, 6, 7],
        3,
    )
    assert run_update(*february, full_refresh=True) == ([1, 5, 6], 4)


def test_update_keeps_models_complete_and_skips_files_below_watermark(
    spark, empty_dir, tmp_path
):
    def run_update(*trips, fail_condition="false"):
        columns = ("source_month", "tpep_pickup_datetime", "total_amount", "vendorid")
        records = [
            dict(zip(columns, (date(2020, month, 1), at(pickup), total, 1)))
            for month, pickup, total in trips
        ]
        path = f"{tmp_path}/raw-{len(trips)}"
        table_frame(spark, "yellow_tripdata", records).write.parquet(path)
        guarded_pickup = expr(
            f"if({fail_condition}, raise_error('decoded'), tpep_pickup_datetime)"
        )
        raw_tables = {
            "yellow_tripdata": spark.read.parquet(path).withColumn(
                columns[1], guarded_pickup
            )
        }
        warehouse = Warehouse(
            spark, {**Dataset(spark, empty_dir), **raw_tables}, str(tmp_path)
        )
        warehouse.update()
        models = ("int_trips_unioned", "int_trips", "fct_trips")
        return [
            [
                total
                for (total,) in collect_sorted_rows(
                    warehouse.read(name), "total_amount"
                )
            ]
            for name in models
        ]

    initial_trips = [(1, "2020-03-09 10:00", 1.0), (2, "2020-02-05", 2.0)]
    new_trips = [
        (3, "2020-03-09 10:00:00.5", 0.5),
        (3, "2020-02-05", 3.0),
        (3, "2020-03-10", 4.0),
    ]
    assert run_update(*initial_trips) == [[1, 2]] * 3
    model_amounts = run_update(
        *initial_trips, *new_trips, fail_condition="source_month = '2020-02-01'"
    )
    assert model_amounts == [[0.5, 1, 2, 3, 4], [1, 3, 4], [1, 2, 4]]
    model_amounts = run_update(*initial_trips, *new_trips, (2, "2020-04-01", 5.0))
    assert model_amounts == [[0.5, 1, 2, 3, 4, 5], [1, 3, 4, 5], [1, 2, 4, 5]]


def test_update_shuffles_each_trip_once(spark, large):
    assert 10_000 <= count_shuffled_rows(spark, large.update) < 11_000
    assert large.read("int_trips").count() == large.read("fct_trips").count() == 10_000


def test_load_new_files_range_partitions_by_pickup_in_one_shuffle(spark, large):
    assert 10_000 <= count_shuffled_rows(spark, large.load_new_files) < 11_000
    by_file = (
        large.table("fct_trips").with_file(large.read("fct_trips")).groupBy("_file")
    )
    min_max_exprs = F.min("pickup_datetime").alias("first"), F.max(
        "pickup_datetime"
    ).alias("last")
    timestamps = [
        ts
        for bounds in collect_sorted_rows(by_file.agg(*min_max_exprs), "first", "last")
        for ts in bounds
    ]
    assert (
        timestamps == sorted(timestamps) and large.read("fct_trips").count() == 10_000
    )


def test_clustered_fact_is_upserted_without_extra_shuffle(spark, large):
    fact_df = derive_fact(large.data, clustered=True)
    assert (
        count_shuffled_rows(spark, lambda: large.merge_trips(fact_df, rebalance=False))
        == 10_000
    )
    assert collect_sorted_rows(large.read("fct_trips")) == collect_sorted_rows(
        derive_fact(large.data)
    )


def test_update_preserves_zone_seed_and_supports_data_tests(spark, odd_dir, tmp_path):
    (tmp_path / "zones.csv").write_text(
        "locationid,borough,zone,service_zone\n1,North,Seeded,Core"
    )
    warehouse = Warehouse(spark, Dataset(spark, odd_dir), str(tmp_path / "warehouse"))
    warehouse.load_zone_seed(str(tmp_path / "zones.csv"))
    warehouse.update()
    assert collect_sorted_rows(warehouse.read("dim_zones"), "zone") == [("Seeded",)]
    assert set(collect_sorted_rows(warehouse.read("fct_trips"), "pickup_zone")) == {
        (None,),
        ("Seeded",),
    }
    pickup_checks_df = warehouse.test().filter(
        "column_name = 'pickup_datetime' AND model LIKE '%trips'"
    )
    trip_failures, fact_failures = collect_sorted_rows(pickup_checks_df, "failures")
    assert trip_failures == fact_failures > (0,)


def test_only_candidate_matching_declared_schema_replaces_fact(warehouse_of):
    warehouse = warehouse_of(("2020-01-01", 1.0), ("2020-01-02", 2.0))
    fact_df = derive_fact(warehouse.data)
    candidates = {
        "a": fact_df.withColumnRenamed("extra", "Bonus"),
        "b": fact_df.withColumnRenamed("extra", "EXTRA"),
        "c": fact_df.limit(1).withColumn("trip_type", lit("1")),
    }
    assert collect_sorted_rows(warehouse.offer_facts(candidates)) == [
        ("a", False, "extra", "bonus", "", 0),
        ("b", True, "", "", "", 2),
        ("c", False, "", "", "trip_type", 2),
    ]


def test_next_update_recovers_from_failure_before_mart_publish(warehouse_of):
    warehouse_of(("2020-01-01", 1.0)).update()
    warehouse = warehouse_of(("2020-01-01", 1.0), ("2020-02-01", 2.5))
    january_folders = warehouse.table(MART).contents().folders
    with stopping_at_publish(warehouse.table(MART)):
        warehouse.update()
    warehouse.update()
    assert collect_sorted_rows(
        warehouse.read(MART), "revenue_monthly_total_amount"
    ) == [(1,), (2.5,)]
    assert january_folders < warehouse.table(MART).contents().folders


def test_day_partitioned_fact_feeds_monthly_mart_and_rejects_grain_change(
    spark, warehouse_of
):
    trips = [("2020-01-01", 1.0), ("2020-01-02", 2.0), ("2020-01-03", 4.0)]
    with session_setting(spark, FACT_GRAIN_SETTING, "day"):
        warehouse_of(*trips[:1]).update()
        warehouse_of(*trips[:2]).update()
    warehouse = warehouse_of(*trips)
    assert len(warehouse.table("fct_trips").contents().partitions) == 2
    assert collect_sorted_rows(
        warehouse.read(MART), "revenue_monthly_total_amount"
    ) == [(3,)]
    with pytest.raises(ValueError, match="isn't partitioned by month"):
        warehouse.update()


def test_rejected_fact_or_mart_write_leaves_table_unchanged(warehouse_of):
    warehouse = warehouse_of(("2020-01-01", 1.0))
    warehouse.update()
    fact_df = warehouse.read("fct_trips")
    mart_df = warehouse.read(MART)
    with pytest.raises(SchemaMismatchError):
        warehouse.merge_trips(fact_df.drop("trip_type"))
    with pytest.raises(ChecksFailed):
        warehouse.store(MART, mart_df.union(mart_df))
    assert warehouse.table("fct_trips").unused_folders() == []
    assert (read_total_amounts(warehouse), warehouse.read(MART).count()) == ([1], 1)


def test_targets_are_isolated_and_models_can_be_selected(spark, warehouse_of):
    trips = [("2019-01-31", 1.0), ("2019-02-01", 2.0), (None, 3.0)]
    production = warehouse_of(*trips)
    development = warehouse_of(
        *trips, target="dev", window=TimeWindow.of_month(date(2019, 1, 1))
    )
    production.build()
    development.build()
    production.build(["fct_trips"])
    assert (read_total_amounts(production), read_total_amounts(development)) == (
        [1, 2, 3],
        [1],
    )
    assert [
        production.table(name).version() for name in ("int_trips", "fct_trips")
    ] == [1, 2]
    assert spark.table("dev_stg_yellow_tripdata").count() == 1
    null_pickups_df = production.failing_rows(
        "fct_trips", "not_null", "pickup_datetime"
    )
    assert collect_sorted_rows(null_pickups_df, "total_amount") == [(3,)]
    with pytest.raises(ValueError, match="unknown models"):
        production.build(["fct_trip"])


@pytest.mark.parametrize(
    "now, status",
    [
        ("2020-01-02", "pass"),
        ("2020-01-03", "warn"),
        ("2020-01-03 00:00:00.000001", "error"),
    ],
)
def test_future_dated_pickup_does_not_mask_stale_source(warehouse_of, now, status):
    data = warehouse_of(("2020-01-01", 1.0), ("2041-01-01", 1.0)).data
    assert collect_sorted_rows(
        check_source_freshness(data, at(now)), "source_table", "status", "past_status"
    ) == [
        ("fhv_tripdata", "error", "error"),
        ("green_tripdata", "error", "error"),
        ("yellow_tripdata", "pass", status),
    ]
