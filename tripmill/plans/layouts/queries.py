"""Storage layout jobs. Each reads a directory of input tables and writes new scratch tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.times import TimeWindow
from tripmill.operators.unions import tagged_union
from tripmill.plans.layouts.export import export_months, land_fetches
from tripmill.plans.layouts.scan_cost import measure_scan_cost
from tripmill.plans.layouts.tables import (
    Layouts,
    active_vendors,
    basic_counts,
    daily_vendor_totals,
    read_active_vendors,
)
from tripmill.session import run_concurrently
from tripmill.sources.catalog import temporary_dataset
from tripmill.sources.datasets import Dataset, create_literal_df
from tripmill.sources.scratch import create_scratch_folder

SCAN_WINDOW = TimeWindow.of_days(date(2020, 3, 1), date(2020, 3, 15))

_SCAN_COST_SCHEMA = "layout string, query string, files_read int, rows_scanned bigint, bytes_read bigint"


def monthly_tables_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export each month of yellow trips as a separate Parquet table and return per-table statistics."""
    return export_months(
        _read_yellow_trips(spark, data_dir),
        "yellow",
        root or create_scratch_folder(spark, "export"),
    )


def external_and_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an external table over the monthly files, copy it, and compute the same counts on both."""
    layouts = _create_scratch_layouts(spark)
    with temporary_dataset(spark, "layouts") as dataset:
        external_df = layouts.create_external(
            f"{dataset}.yellow_external", _read_yellow_trips(spark, data_dir)
        )
        stored_df = layouts.create_stored(f"{dataset}.yellow_stored", external_df)
    counts = {"external": basic_counts(external_df), "stored": basic_counts(stored_df)}
    return tagged_union("table_kind", counts)


def clustered_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yellow trips partitioned by pickup date and sorted by vendor, then aggregate that table."""
    table = _create_scratch_layouts(spark).clustered
    table.replace(_read_yellow_trips(spark, data_dir))
    return daily_vendor_totals(table.read())


def vendors_between_dates(
    spark: SparkSession, data_dir: str, window: TimeWindow = SCAN_WINDOW
) -> DataFrame:
    """List the vendors active in a date range from both the unpartitioned and partitioned tables."""
    layouts = _create_scratch_layouts(spark)
    trips = _read_yellow_trips(spark, data_dir)
    tables = {"plain": layouts.stored, "partitioned": layouts.clustered}
    run_concurrently(spark, lambda table: table.replace(trips), tables.values())
    return tagged_union(
        "layout", {name: read_active_vendors(tables[name], window) for name in tables}
    )


def layout_scan_cost(
    spark: SparkSession, data_dir: str, window: TimeWindow = SCAN_WINDOW
) -> DataFrame:
    """Run four typical queries on each of the three layouts and compare their scan costs."""
    layouts = _create_scratch_layouts(spark)
    trips = _read_yellow_trips(spark, data_dir)
    tables = {"stored": layouts.stored, "partitioned": layouts.clustered}
    run_concurrently(spark, lambda table: table.replace(trips), tables.values())
    layout_dfs = {name: table.read() for name, table in tables.items()}
    range_queries = {
        name: read_active_vendors(table, window) for name, table in tables.items()
    }
    with temporary_dataset(spark, "layouts") as dataset:
        layout_dfs["external"] = layouts.create_external(
            f"{dataset}.yellow_external", trips
        )
    range_queries["external"] = active_vendors(layout_dfs["external"], window)

    costs = []
    for layout, df in layout_dfs.items():
        queries = {
            "one_column": df.select("pulocationid"),
            "two_columns": df.select("pulocationid", "dolocationid"),
            "row_count": df.groupBy().count(),
            "date_range": range_queries[layout],
        }
        costs += [
            (layout, name, *measure_scan_cost(query)) for name, query in queries.items()
        ]
    return create_literal_df(spark, costs, _SCAN_COST_SCHEMA)


def republished_months_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each fetched monthly file over its previous version; report table statistics per load."""
    data = Dataset(spark, data_dir)
    root = create_scratch_folder(spark, "landed")
    with temporary_dataset(spark, "landed") as dataset:
        return land_fetches(
            data["trip_extracts"], data["trip_fetches"], root, f"{dataset}.rides"
        )


def trip_location_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the pickup and dropoff locations of all yellow trips, pruning all other columns."""
    return _read_yellow_trips(spark, data_dir).select("pulocationid", "dolocationid")


def _read_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["yellow_tripdata"]


def _create_scratch_layouts(spark: SparkSession) -> Layouts:
    return Layouts(spark, create_scratch_folder(spark, "layouts"))
