"""Warehouse jobs that read a directory of input tables and write to a new scratch warehouse."""

import logging
from collections import ChainMap
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from tripmill.functions.times import TimeWindow
from tripmill.operators.unions import union_by_name
from tripmill.plans.warehouse import marts
from tripmill.plans.warehouse.build import DEV_WINDOW, LOOKUP_TABLES, MODELS, Warehouse
from tripmill.plans.warehouse.quality import check_source_freshness, get_model_tests
from tripmill.plans.warehouse.staging import staged_trips
from tripmill.plans.warehouse.trips import deduplicate, derive_fact
from tripmill.sources.datasets import Dataset, Inputs
from tripmill.sources.schemas import METERED_SERVICES, trip_table
from tripmill.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

# Cutoff for two-batch jobs: files before this month form the initial load.
SECOND_LOAD_START = date(2020, 1, 1)
FRESHNESS_AS_OF = datetime(2021, 1, 2, 12)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the star schema from raw green and yellow trips; return the fact table."""
    warehouse = _create_warehouse(spark, data_dir)
    models = [model for model in MODELS if model != "stg_fhv_tripdata"]
    warehouse.build(models)
    warehouse.test(models)
    return warehouse.read("fct_trips")


def warehouse_dev_build(
    spark: SparkSession, data_dir: str, window: TimeWindow = DEV_WINDOW
) -> DataFrame:
    """Build every model in the dev target for pickups within `window`; return row counts."""
    root = create_scratch_folder(spark, "warehouse")
    warehouse = Warehouse(spark, Dataset(spark, data_dir), root, "dev", window)
    warehouse.build()
    return warehouse.row_counts(
        [model for model in MODELS if model not in LOOKUP_TABLES]
    )


def warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, run all data quality tests and return the failure count per test."""
    warehouse = _create_warehouse(spark, data_dir)
    warehouse.build()
    return warehouse.test()


def fact_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and return the trips that fail a not-null or zone foreign key test."""
    warehouse = _create_warehouse(spark, data_dir)
    warehouse.build(["taxi_zone_lookup", "dim_zones"])
    warehouse.load_new_trips()
    return union_by_name(
        warehouse.failing_rows("fct_trips", test.name, test.column).select(
            lit(test.name).alias("test"),
            lit(test.column).alias("column_name"),
            col(test.column).cast("string").alias("value"),
            "trip_id",
            "service_type",
        )
        for test in get_model_tests("fct_trips", warehouse.read)
        if test.name in ("not_null", "relationships")
    )


def stage_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of green trips with a non-null vendor."""
    return _published_view(_create_warehouse(spark, data_dir), "stg_green_tripdata")


def stage_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of yellow trips with a non-null vendor."""
    return _published_view(_create_warehouse(spark, data_dir), "stg_yellow_tripdata")


def stage_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of for-hire trips with a non-null dispatching base."""
    return _published_view(_create_warehouse(spark, data_dir), "stg_fhv_tripdata")


def trips_unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage green and yellow trips and write their union without deduplicating."""
    warehouse = _create_warehouse(spark, data_dir)
    warehouse.build(["stg_green_tripdata", "stg_yellow_tripdata", "int_trips_unioned"])
    return warehouse.read("int_trips_unioned")


def trips_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated trips with a deterministic surrogate key and a payment description."""
    warehouse = _create_warehouse(spark, data_dir)
    data = warehouse.data
    trips = deduplicate(staged_trips(data), data["payment_type_lookup"], clustered=True)
    warehouse.store("int_trips", trips, rebalance=False)
    return warehouse.read("int_trips")


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the revenue mart: fare totals, trip counts and averages by zone, month and service."""
    warehouse = _create_warehouse(spark, data_dir)
    fact = derive_fact(warehouse.data, marts.REVENUE_INPUT_COLUMNS)
    warehouse.store("fct_monthly_zone_revenue", marts.monthly_zone_revenue(fact))
    return warehouse.read("fct_monthly_zone_revenue")


def dim_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vendor dimension.

    The vendor is part of the trip key, so the staged rows have the same vendors as the fact table
    and do not need to be deduplicated first.
    """
    warehouse = _create_warehouse(spark, data_dir)
    warehouse.store("dim_vendors", marts.vendor_dimension(staged_trips(warehouse.data)))
    return warehouse.read("dim_vendors")


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = FRESHNESS_AS_OF
) -> DataFrame:
    """Return each raw source's freshness status (pass, warn or error) as of `now`."""
    return check_source_freshness(Dataset(spark, data_dir), now)


def warehouse_incremental_run(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_LOAD_START
) -> DataFrame:
    """Load the fact table from earlier files, then incrementally add newer trips from all files."""
    warehouse = _create_warehouse(spark, data_dir)
    initial_batch, _ = split_files(warehouse.data, second_load_from)
    Warehouse(spark, initial_batch, warehouse.root).load_new_trips()
    warehouse.load_new_trips()
    return warehouse.read("fct_trips")


def warehouse_file_merge(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_LOAD_START
) -> DataFrame:
    """Load the fact table from earlier files, then merge the rest, including late arrivals."""
    warehouse = _create_warehouse(spark, data_dir)
    initial_batch, _ = split_files(warehouse.data, second_load_from)
    Warehouse(spark, initial_batch, warehouse.root).load_new_files()
    warehouse.load_new_files()
    return warehouse.read("fct_trips")


def monthly_revenue_refresh(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_LOAD_START
) -> DataFrame:
    """Merge the later files into the fact table and refresh only the affected mart months."""
    warehouse = _create_warehouse(spark, data_dir)
    for batch in split_files(warehouse.data, second_load_from):
        warehouse.merge_trips(derive_fact(batch, clustered=True), rebalance=False)
        refreshed_months = warehouse.refresh_revenue()
    is_refreshed = when(isnull("revenue_month"), None in refreshed_months).otherwise(
        col("revenue_month").isin(sorted(refreshed_months - {None}))
    )
    return warehouse.read("fct_monthly_zone_revenue").withColumn(
        "refreshed", is_refreshed
    )


def split_files(data: Inputs, cutoff_month: date) -> tuple[Inputs, Inputs]:
    """Split the green and yellow inputs into files before `cutoff_month` and from it onward."""

    def filter_inputs(condition: Column) -> Inputs:
        tables = map(trip_table, METERED_SERVICES)
        return ChainMap({name: data[name].filter(condition) for name in tables}, data)

    is_before_cutoff = col("source_month") < lit(cutoff_month)
    return filter_inputs(is_before_cutoff), filter_inputs(~is_before_cutoff)


def _create_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(
        spark, Dataset(spark, data_dir), create_scratch_folder(spark, "warehouse")
    )


def _published_view(warehouse: Warehouse, model: str) -> DataFrame:
    warehouse.build([model])
    view = warehouse.read(model)
    log.info("%s has %d rows", model, view.count())
    return view
