"""End-to-end pipeline from monthly CSV files in the landing directory to a tested warehouse."""

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import replace

from tripmill.plans.ingest.months import Month, log_missing_months
from tripmill.plans.ingest.raw_tables import RawTables
from tripmill.plans.warehouse.build import Warehouse
from tripmill.plans.warehouse.quality import SOURCE_TABLES
from tripmill.sources.datasets import create_literal_df
from tripmill.sources.schemas import TABLE_SCHEMAS, to_ddl


def build_from_csv(
    warehouse: Warehouse, landing_dir: str, months: Sequence[Month], force: bool = False
) -> Warehouse:
    """Load the given months into raw tables under `<root>/raw`, then build and test the warehouse.

    The warehouse's original input supplies only the lookup tables. Already converted months are
    skipped unless `force` is set, missing months are logged, and a service with no data gets an
    empty table. Returns a copy of the warehouse with the loaded tables as its input.
    """
    spark = warehouse.spark
    raw_tables = RawTables(spark, f"{warehouse.root}/raw")
    log_missing_months(raw_tables.convert(landing_dir, months, force))
    raw_tables.combine({month.taxi_type for month in months})

    empty_tables = {
        name: create_literal_df(spark, [], to_ddl(TABLE_SCHEMAS[name]))
        for name in SOURCE_TABLES
    }
    loaded_warehouse = replace(
        warehouse, data=ChainMap(raw_tables.as_inputs(), empty_tables, warehouse.data)
    )
    loaded_warehouse.build()
    loaded_warehouse.test()
    return loaded_warehouse
