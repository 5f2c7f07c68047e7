"""Helpers for building small inputs and comparing results."""

import math
import os
import uuid
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import DataFrame

from tripmill.session import run_concurrently
from tripmill.sources.datasets import create_literal_df
from tripmill.sources.schemas import TABLE_SCHEMAS, to_ddl
from tripmill.sources.tables import Table

at = datetime.fromisoformat


def table_frame(spark, table_name, records) -> DataFrame:
    """Create a DataFrame from dicts using an input table's schema. Missing columns are null."""
    schema = TABLE_SCHEMAS[table_name]
    rows = [[record.get(column) for column in schema] for record in records]
    return create_literal_df(spark, rows, to_ddl(schema))


def values(spark, schema: str, *rows) -> DataFrame:
    """Create a DataFrame from rows and a schema of `name type` pairs separated by "; ".

    Each non-null value is converted to a string, then cast to its column type.
    """
    dtypes = dict(column.split() for column in schema.split("; "))
    string_rows = (
        [None if value is None else str(value) for value in row] for row in rows
    )
    df = create_literal_df(spark, string_rows, to_ddl(dict.fromkeys(dtypes, "string")))
    return df.selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in dtypes.items())
    )


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_nulls_first_key)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows_scanned(df: DataFrame) -> int:
    """Run a query and return the number of rows its file scans output. It must not shuffle."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_shuffled_rows(spark, action) -> int:
    """Run an action and return the number of shuffle records written by its jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Spark quickly evicts skipped stages from its status store.
    retained_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in retained_ids
    )


def write_yellow_trips(spark, output_dir, num_trips: int) -> DataFrame:
    """Write synthetic raw yellow trips to Parquet and read them back.

    Pickups alternate between January and February 2020, advancing one second per trip.
    """
    month_expr = "make_date(2020, 1 + int(id % 2), 1)"
    column_exprs = {
        "vendorid": "1",
        "source_month": month_expr,
        "tpep_pickup_datetime": f"to_timestamp_ntz({month_expr}) + make_dt_interval(0, 0, 0, id)",
    }
    columns = TABLE_SCHEMAS["yellow_tripdata"].items()
    cast_exprs = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in columns
    )
    spark.range(num_trips).selectExpr(*cast_exprs).write.parquet(
        f"{output_dir}/yellow_tripdata.parquet"
    )
    return spark.read.parquet(f"{output_dir}/yellow_tripdata.parquet")


@contextmanager
def stopping_at_publish(table: Table):
    """Inject a failure just before a change to `table` is published and assert it is raised."""
    original_publish = Table.publish

    def failing_publish(self, *args):
        if self.path == table.path:
            raise InterruptedError("stopped by the test")
        original_publish(self, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "publish", failing_publish)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def run_sql(sql: str, data_dir: str):
    """Run DuckDB SQL against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(pattern).to_view(name)
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run DuckDB SQL and return rows in the same format as `collect_sorted_rows`."""
    result = run_sql(sql, data_dir)
    return _sorted_rows(result, result.column_names)


def assert_query_matches_sql(spark, query, sql: str, data_dirs: list[str]) -> None:
    """Assert the query matches the SQL on every dataset, running concurrently to save time."""

    def compare(data_dir):
        try:
            assert_matches_sql(query(spark, data_dir), sql, data_dir)
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(spark, compare, data_dirs)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert the DataFrame's columns, types and rows match the SQL result, ignoring order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    # Sort by double columns last so floating-point error can't change which rows are paired.
    columns = sorted(
        actual.column_names,
        key=lambda name: (_column_types(actual)[name] == "double", name),
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        if actual_row != expected_row:
            mismatches = {
                n: (a, b)
                for n, a, b in zip(columns, actual_row, expected_row)
                if not _values_equal(a, b)
            }
            assert not mismatches, f"{mismatches} in {dict(zip(columns, actual_row))}"


def _column_types(table) -> dict[str, str]:
    return {column.name: str(column.type) for column in table.schema}


def _sorted_rows(table, columns) -> list[tuple]:
    return sorted(
        zip(*(table[name].to_pylist() for name in columns)), key=_nulls_first_key
    )


def _nulls_first_key(row) -> list:
    return [(value is not None, value) for value in row]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
