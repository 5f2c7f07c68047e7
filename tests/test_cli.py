import json
import shlex
from itertools import count

import pytest

from tests.support import collect_sorted_rows
from tripmill import cli
from tripmill.sources.database import get_default_database


@pytest.fixture
def run(spark, odd_dir, tmp_path, monkeypatch):
    """Provide a helper that runs a CLI command in the test session and returns its full output."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    output_paths = (f"{tmp_path}/output-{index}" for index in count())

    def run_command(command):
        output_path = next(output_paths)
        placeholders = {
            "data": f"--data {odd_dir}",
            "root": f"--root {tmp_path}/root",
            "tmp": tmp_path,
        }
        cli.main(
            [*shlex.split(command.format(**placeholders)), "--output", output_path]
        )
        return spark.read.parquet(output_path)

    return run_command


def test_list_shows_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys()
        == cli.discover_queries().keys()
        >= {"warehouse_build", "fare_model"}
    )


def test_query_runs_by_name(run, capsys):
    assert collect_sorted_rows(run("query dim_vendors {data}"), "vendor_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]
    with pytest.raises(SystemExit):
        run("query nothing {data}")
    assert "no query is called nothing" in capsys.readouterr().err


def test_warehouse_commands(run):
    build_counts = dict(
        collect_sorted_rows(run("warehouse-build {data} {root} --target dev"))
    )
    update_counts = dict(
        collect_sorted_rows(
            run("warehouse-update {data} {root} --target dev --dev-end 2019-04-01")
        )
    )
    assert 0 < build_counts["fct_trips"] < update_counts["fct_trips"]
    test_command = "warehouse-test {data} {root} --target dev"
    assert run(f"{test_command} --select dim_zones").count() == 2
    unmatched_df = run(
        f"{test_command} --failing fct_trips relationships pickup_location_id"
    )
    assert set(collect_sorted_rows(unmatched_df, "pickup_location_id")) == {(999,)}
    assert (
        run("source-freshness {data} --now 2021-01-01")
        .filter("status = 'pass'")
        .count()
        == 3
    )


def test_interval_commands(run):
    window_args = "--start 2020-03-01 --end 2020-12-02 --taxi-types yellow green"
    assert run(f"interval-run {{data}} {{root}} {window_args}").count() == 24 + 25
    daily_runs_df = run(
        "interval-catch-up {data} {root} --first-day 2020-12-02 --last-day 2020-12-03"
    )
    assert [
        row[1] > 0 for row in collect_sorted_rows(daily_runs_df, "run_date", "raw_rows")
    ] == [False, True]


def test_sql_command_can_query_input_tables_models_and_interval_tables(run):
    trip_count = dict(
        collect_sorted_rows(run("warehouse-update {data} {root} --by-file"))
    )["fct_trips"]
    run(
        "interval-catch-up {data} --root {tmp}/daily --first-day 2022-01-01 --last-day 2022-01-02"
    )
    statement = """SELECT (SELECT sum(total_monthly_trips) FROM FCT_MONTHLY_ZONE_REVENUE) AS trips,
                          (SELECT count(*) FROM taxi_zone_lookup JOIN dim_zones
                           ON locationid = location_id) AS zones,
                          (SELECT count(*) FROM completed_days) AS days"""
    root_args = "--warehouse {tmp}/root --interval {tmp}/daily"
    assert collect_sorted_rows(run(f"sql '{statement}' {{data}} {root_args}")) == [
        (trip_count, 7, 2)
    ]


def test_strict_mode_exits_with_code_1_only_on_check_failure(run, capsys):
    assert run("source-freshness {data} --now 2021-01-01 --strict").count() == 3
    with pytest.raises(SystemExit) as exc_info:
        run("source-freshness {data} --now 2021-02-01 --strict")
    assert (exc_info.value.code, capsys.readouterr().err) == (
        1,
        "tripmill: failed checks: 3\n",
    )


def test_month_commands(run, tmp_path):
    dataset_config = {"taxi_types": ["fhv"], "years": [2019], "months": [1, 2]}
    (tmp_path / "months.json").write_text(json.dumps({"datasets": [dataset_config]}))
    (tmp_path / "fhv/2019/02").mkdir(parents=True)
    (tmp_path / "fhv/2019/02/trips.csv").write_text("dispatching_base_num\nB1\n")

    def run_and_get_statuses(command):
        return [
            row[2]
            for row in collect_sorted_rows(run(command + " --config {tmp}/months.json"))
        ]

    assert run_and_get_statuses("load-months {root} --landing {tmp} --month 2") == [
        "loaded"
    ]
    assert run_and_get_statuses("load-months {root} --landing {tmp} --dry-run") == [
        "missing",
        "skipped",
    ]
    convert_command = (
        "convert-months --root {tmp}/pinned --landing {tmp} --sample-month 2019-02-01"
    )
    assert run_and_get_statuses(convert_command) == ["missing", "new"]
    assert run_and_get_statuses("backfill-months {data} --root {tmp}/copy") == [
        "new",
        "missing",
    ]


def test_warehouse_reads_monthly_csv_loads(run, tmp_path):
    config = "datasets: [{taxi_types: [yellow, fhv], years: [2019], months: [1]}]"
    files = {
        "months.yaml": config,
        "yellow/2019/01/a.csv": "VendorID,passenger_count\n9,1.0\n",
        "fhv/2019/01/a.csv": "dispatching_base_num,SR_Flag\nB1,1\n",
        "zones.csv": "locationid,borough,zone,service_zone\n1,NA,NA,N/A\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    run("load-months --landing {tmp} --root {tmp}/raw --config {tmp}/months.yaml")

    def get_null_pickup_rows(model):
        failing_args = f"--failing {model} not_null pickup_datetime"
        return run("warehouse-test {data} {root} --raw {tmp}/raw " + failing_args)

    assert collect_sorted_rows(
        get_null_pickup_rows("stg_yellow_tripdata"), "vendor_id", "passenger_count"
    ) == [(9, 1)]
    assert collect_sorted_rows(get_null_pickup_rows("stg_fhv_tripdata"), "sr_flag") == [
        ("1",)
    ]
    assert collect_sorted_rows(run("load-zones --csv {tmp}/zones.csv {root}")) == [
        (1, "NA", "NA", "N/A")
    ]


def test_export_database_and_feed_commands(spark, run):
    assert run("cluster {data} {root}").first().distinct_pickup_locations == 7
    assert run("export green {data} {root}").count() == 4
    load_summary_df = run(
        f"database {{data}} --url {get_default_database(spark).url} --trip-table rides"
    )
    assert collect_sorted_rows(
        load_summary_df.filter("counts_match"), "target_table"
    ) == [("rides",), ("zone_lookup",)]
    assert collect_sorted_rows(run("load-feed trips {data} {root}"), "table_name") == [
        ("pulls",),
        ("trips",),
    ]


def test_stream_command(spark, run, odd_dir, tmp_path):
    extracts_df = spark.read.parquet(f"{odd_dir}/trip_extracts.parquet")
    extracts_df.write.parquet(f"{tmp_path}/trip_extracts.parquet")
    metrics_df = run("stream quality-monitor --inbox {tmp} {data} {root}")
    assert metrics_df.groupBy().sum("row_count").first()[0] == extracts_df.count()
