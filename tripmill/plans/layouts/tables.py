"""Three storage layouts for yellow trips, and the small queries run against each.

The external table reads the monthly files in place. The stored table is an unpartitioned copy. The
clustered table is partitioned by pickup date and sorted by vendor, so date filters prune
partitions and vendor filters skip row groups.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from tripmill.functions.money import sum_cents
from tripmill.functions.times import TimeWindow, truncate_to_date
from tripmill.plans.layouts.export import export_folder, export_months
from tripmill.sources.catalog import register_external
from tripmill.sources.tables import Partitioning, Table

PICKUP_COLUMN = "tpep_pickup_datetime"


@dataclass(frozen=True)
class Layouts:
    """Table layouts under one root. The clustered table is partitioned by the date of column `day_of`."""

    spark: SparkSession
    root: str
    day_of: str = PICKUP_COLUMN

    @property
    def stored(self) -> Table:
        return Table(self.spark, f"{self.root}/stored")

    @property
    def clustered(self) -> Table:
        partitioning = Partitioning("day", self.day_of)
        return Table(
            self.spark, f"{self.root}/clustered", partitioning, sort_by=["vendorid"]
        )

    def create_external(self, name: str, trips: DataFrame) -> DataFrame:
        """Export and verify the monthly files, then create or replace a catalog table over them."""
        export_months(trips, "yellow", self.root)
        folder = export_folder(self.root)
        return register_external(
            self.spark, name, folder, trips.schema, recursiveFileLookup="true"
        )

    def create_stored(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the stored table with `df`, then create or replace a catalog table over it."""
        self.stored.replace(df)
        (location,) = self.stored.locations(self.stored.contents())
        return register_external(self.spark, name, location, df.schema)


def basic_counts(trips: DataFrame) -> DataFrame:
    """Count rows, distinct pickup locations and zero-fare trips."""
    return trips.agg(
        count("*").alias("row_count"),
        count_distinct("pulocationid").alias("distinct_pickup_locations"),
        count_if(col("fare_amount") == 0).alias("zero_fare_trips"),
    )


def active_vendors(
    trips: DataFrame, window: TimeWindow, timestamp_col: str = PICKUP_COLUMN
) -> DataFrame:
    """Return the distinct vendors with a trip in the time window."""
    return trips.filter(window.holds(timestamp_col)).select("vendorid").distinct()


def read_active_vendors(
    table: Table, window: TimeWindow, timestamp_col: str = PICKUP_COLUMN
) -> DataFrame:
    """Read the active vendors from a table, pruning partitions outside the time window."""
    return active_vendors(table.read(table.overlapping(window)), window, timestamp_col)


def daily_vendor_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by pickup date and vendor."""
    return trips.groupBy(
        truncate_to_date(PICKUP_COLUMN).alias("pickup_date"), "vendorid"
    ).agg(
        count("*").alias("trip_count"), sum_cents("total_amount").alias("total_amount")
    )
