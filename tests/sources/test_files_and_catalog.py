import gzip
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import at, collect_sorted_rows
from tripmill.operators.checks import ChecksFailed
from tripmill.plans.ingest.queries import published_files_load
from tripmill.session import session_setting
from tripmill.sources import catalog, csv_files
from tripmill.sources.published import PublishedFiles


def test_read_lines_preserves_line_numbers_across_splits_and_compression(
    spark, tmp_path
):
    lines = [f"line {number}" if number % 9 else "" for number in range(3000)]
    (tmp_path / "plain.csv").write_text("\n".join(lines))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\r\n".join(lines).encode()))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        lines_df = csv_files.read_lines(spark, [str(tmp_path)])
    assert collect_sorted_rows(lines_df, "line_no", "line_text") == sorted(
        [*enumerate(lines)] * 2
    )


def test_read_fields_maps_by_position_and_treats_quotes_as_literals(spark, tmp_path):
    (tmp_path / "trips.csv").write_text('A,B\n"x,y"\n\n#1\nA,B\n1,2,3\n')
    fields_df = csv_files.read_fields(spark, [str(tmp_path)], ["a", "b"])
    assert collect_sorted_rows(fields_df, "a", "b") == [
        ('"x', 'y"'),
        ("#1", None),
        ("1", "2"),
        ("A", "B"),
    ]


@pytest.mark.parametrize(
    "name, pack", [("trips.csv.gz", gzip.compress), ("trips.csv", bytes)]
)
def test_malformed_lines_do_not_affect_other_lines(spark, tmp_path, name, pack):
    # The NUL bytes and the oversized line are synthetic test data.
    lines = ["A,B", "\0x,\0", " ", "1," * 50_000, "\\,2"]
    (tmp_path / name).write_bytes(pack("\n".join(lines).encode()))
    fields_df = csv_files.read_fields(spark, [str(tmp_path)], ["a", "b"])
    assert collect_sorted_rows(fields_df, "a", "b") == [
        ("\0x", "\0"),
        (" ", None),
        ("1", "1"),
        ("\\", "2"),
    ]
    assert csv_files.infer_schema(spark, str(tmp_path)).names == ["A", "B"]


def test_seed_strings_are_loaded_verbatim(spark, tmp_path):
    text = 'LocationID,Borough,Zone,service_zone\n1,NA,"The ""Loop"", Côte",N/A\n2,,"", x \n'
    (tmp_path / "taxi_zone_lookup.csv").write_text(text)
    zones_df = PublishedFiles(spark, tmp_path)["taxi_zone_lookup"]
    assert collect_sorted_rows(zones_df) == [
        (1, "NA", 'The "Loop", Côte', "N/A"),
        (2, None, "", " x "),
    ]


def test_seed_with_duplicate_key_is_rejected(spark, tmp_path):
    (tmp_path / "payment_type_lookup.csv").write_text(
        "payment_type,description\n1,a\n1,b\n"
    )
    with pytest.raises(ChecksFailed, match="unique"):
        PublishedFiles(spark, tmp_path)["payment_type_lookup"]


def test_published_files_tolerate_schema_drift_across_months(spark, tmp_path):
    columns_by_month = {
        "2023-12": {"VendorID": pa.array([1], pa.int32()), "passenger_count": [1.5]},
        "2024-01": {"passenger_count": [3], "vendorid": [2], "Airport_fee": [1.75]},
    }
    for month, columns in columns_by_month.items():
        pq.write_table(pa.table(columns), tmp_path / f"yellow_tripdata_{month}.parquet")
    trips_df = PublishedFiles(spark, tmp_path)["yellow_tripdata"]
    assert collect_sorted_rows(
        trips_df, "source_month", "vendorid", "passenger_count", "airport_fee"
    ) == [
        (date(2023, 12, 1), 1, 2, None),
        (date(2024, 1, 1), 2, 3, 1.75),
    ]
    assert len(trips_df.filter("source_month = '2024-01-01'").inputFiles()) == 1
    assert PublishedFiles(spark, tmp_path)["green_tripdata"].isEmpty()


def test_published_files_load_casts_malformed_strings_to_null(spark, tmp_path):
    # The malformed values are synthetic test data.
    timestamps = ["2024-05-01 10:00:00", "2024", "2024-02-30 10:00:00"]
    may_columns = {"TPEP_pickup_datetime": timestamps, "RatecodeID": ["1.0", "1e3", ""]}
    may_columns["airport_fee"] = [0.5] * 3
    pq.write_table(pa.table(may_columns), tmp_path / "published_2024_05.parquet")
    pq.write_table(
        pa.table({"Airport_Fee": [2]}), tmp_path / "published_2024_02.parquet"
    )
    trips_df = published_files_load(spark, str(tmp_path))
    assert collect_sorted_rows(
        trips_df, "source_month", "tpep_pickup_datetime", "ratecodeid", "airport_fee"
    ) == [
        (date(2024, 2, 1), None, None, 2.0),
        *[(date(2024, 5, 1), None, None, 0.5)] * 2,
        (date(2024, 5, 1), at(timestamps[0]), 1, 0.5),
    ]


def test_register_external_replaces_only_external_tables(spark, tmp_path):
    for num_rows in (1, 2):
        spark.range(num_rows).write.parquet(f"{tmp_path}/{num_rows}")
    with catalog.temporary_dataset(spark, "test") as dataset:
        for num_rows in (1, 2):
            catalog.register_external(
                spark, f"{dataset}.outside", f"{tmp_path}/{num_rows}"
            )
        assert collect_sorted_rows(catalog.describe_tables(spark, dataset)) == [
            ("outside", "id", 1, "bigint", 2)
        ]
        spark.range(1).write.saveAsTable(f"{dataset}.managed")
        with pytest.raises(ValueError, match="not an external table"):
            catalog.register_external(spark, f"{dataset}.managed", f"{tmp_path}/1")
    assert spark.read.parquet(f"{tmp_path}/1", f"{tmp_path}/2").count() == 3
