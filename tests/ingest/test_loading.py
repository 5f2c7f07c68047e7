import gzip
import json
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import at, collect_sorted_rows, stopping_at_publish
from tripmill.plans.ingest.months import (
    MonthGroup,
    MonthStore,
    backfill,
    groups_from_config,
    select_months,
)
from tripmill.plans.ingest.pinned import convert_months
from tripmill.plans.ingest.raw_tables import RawTables
from tripmill.sources.database import Database, get_default_database
from tripmill.sources.datasets import Dataset
from tripmill.sources.schemas import FHV_SCHEMA

JANUARY, FEBRUARY, MARCH = (date(2019, month, 1) for month in (1, 2, 3))
FHV_Q1_MONTHS = select_months([MonthGroup(["fhv"], [2019], [1, 2, 3])])


@pytest.fixture
def land(tmp_path):
    def write_landing_file(month, lines):
        month_dir = tmp_path / "landing" / "fhv" / f"{month:%Y}" / f"{month:%m}"
        month_dir.mkdir(parents=True, exist_ok=True)
        (month_dir / "trips.csv.gz").write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
        return str(tmp_path / "landing")

    return write_landing_file


def test_select_months_deduplicates_overlapping_groups():
    groups = [
        MonthGroup(["green", "fhv"], [2019], [1, 2]),
        MonthGroup(["green"], [2019], [2, 3]),
    ]
    selected = select_months(groups, only=MonthGroup(["green"]))
    assert selected == [("green", month) for month in (JANUARY, FEBRUARY, MARCH)]


@pytest.mark.parametrize(
    "change",
    [
        {"taxi_types": ["pink"]},
        {"taxi_types": "fhv"},
        {"years": [2008]},
        {"years": [2031]},
        {"years": []},
        {"months": [0]},
        {"months": [13]},
        {"days": [1]},
    ],
)
def test_invalid_group_is_rejected(change):
    valid_group = {"taxi_types": ["fhv"], "years": [2009, 2030], "months": [1, 12]}
    assert len(select_months(groups_from_config({"datasets": [valid_group]}))) == 4
    with pytest.raises(ValueError):
        groups_from_config({"datasets": [valid_group | change]})


@pytest.mark.parametrize(
    "config", [None, {}, {"datasets": []}, {"datasets": [{"years": [2019]}]}]
)
def test_config_with_missing_or_incomplete_groups_is_rejected(config):
    with pytest.raises(ValueError):
        groups_from_config(config)


def test_load_resumes_quarantines_bad_lines_and_overwrites_when_forced(
    spark, tmp_path, land
):
    raw = RawTables(spark, str(tmp_path / "raw"))
    # The malformed lines are synthetic test data.
    lines = ["PUlocationID,pickup_datetime", "1,2019-01-05 10:00:00", "", "x,", "2"]
    landing_dir = land(JANUARY, lines)
    land(FEBRUARY, ["SR_Flag"])
    with stopping_at_publish(raw.months.table("fhv")):
        raw.load(landing_dir, FHV_Q1_MONTHS)
    assert raw.months.finished("fhv") == set()

    expected = [
        (
            "fhv",
            JANUARY,
            "loaded",
            1,
            2,
            at("2019-01-05 10:00"),
            at("2019-01-05 10:00"),
        ),
        ("fhv", FEBRUARY, "loaded", 0, 0, None, None),
        ("fhv", MARCH, "missing", 0, 0, None, None),
    ]
    assert collect_sorted_rows(raw.load(landing_dir, FHV_Q1_MONTHS)) == expected
    file_uri = f"file:{landing_dir}/fhv/2019/01/trips.csv.gz"
    assert collect_sorted_rows(raw.bad_lines("fhv").read()) == [
        (JANUARY, file_uri, 3, "unreadable pulocationid", "x,"),
        (JANUARY, file_uri, 4, "wrong number of fields", "2"),
    ]

    land(JANUARY, ["pulocationid", "7", "8"])
    assert collect_sorted_rows(raw.load(landing_dir, FHV_Q1_MONTHS)) == expected
    reload_summary = raw.load(landing_dir, FHV_Q1_MONTHS[:1], force=True)
    assert collect_sorted_rows(reload_summary, "loaded_rows", "bad_lines") == [(2, 0)]


def test_convert_months_writes_evenly_sized_files_with_pinned_schema(
    spark, tmp_path, land
):
    store = MonthStore(spark, str(tmp_path / "parquet"))
    # The invalid location is synthetic test data.
    landing_dir = land(JANUARY, [",".join(FHV_SCHEMA), *["B1,,,5"] * 99, "B1,,,junk"])
    plan = convert_months(landing_dir, store, FHV_Q1_MONTHS, JANUARY)
    assert list(plan.values()) == ["new", "missing", "missing"]
    output_files = (tmp_path / "parquet").glob("fhv/*/month=2019-01-01/*.parquet")
    assert [pq.read_metadata(path).num_rows for path in output_files] == [10] * 10
    location_field = json.loads((tmp_path / "parquet/schemas/fhv.json").read_text())[
        "fields"
    ][3]
    assert (location_field["type"], location_field["metadata"]["inferred"]) == (
        "long",
        "string",
    )


def test_forced_backfill_overwrites_only_selected_months(spark, odd_dir, tmp_path):
    data = Dataset(spark, odd_dir)
    store = MonthStore(spark, str(tmp_path))
    backfill(data, store, select_months([MonthGroup(["fhv"])]))
    before = store.table("fhv").contents()
    backfill(data, store, FHV_Q1_MONTHS, force=True)
    assert (before - store.table("fhv").contents()).partitions == {JANUARY}
    assert collect_sorted_rows(store.table("fhv").read()) == collect_sorted_rows(
        data["fhv_tripdata"]
    )


def test_backfill_restores_deleted_partition(spark, odd_dir, tmp_path):
    data = Dataset(spark, odd_dir)
    store = MonthStore(spark, str(tmp_path))
    backfill(data, store, select_months([MonthGroup(["fhv"])]))
    shutil.rmtree(*tmp_path.glob("fhv/*/month=2019-01-01"))
    assert [action for _, action, _ in backfill(data, store, FHV_Q1_MONTHS)] == [
        "new",
        *["missing"] * 2,
    ]
    assert collect_sorted_rows(store.table("fhv").read()) == collect_sorted_rows(
        data["fhv_tripdata"]
    )


def test_row_count_mismatch_is_reported_without_raising(spark, monkeypatch):
    monkeypatch.setattr(Database, "count", lambda database, table: 4)
    assert get_default_database(spark).replace_table("t", spark.range(3)) == (
        "t",
        3,
        4,
        False,
    )
