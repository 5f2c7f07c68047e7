"""Change detection for monthly source files, to select the ones an incremental load must read.

A file is considered unchanged if its row count is the same. Counting decodes no trip columns.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tripmill.functions.times import format_timestamp
from tripmill.sources.datasets import Inputs, raw_trips
from tripmill.sources.schemas import METERED_SERVICES, trip_table


@dataclass(frozen=True)
class SourceFiles:
    """An input's green and yellow source files, identified by names like `green 2019-01-01`."""

    data: Inputs

    @cached_property
    def sizes(self) -> dict[str, int]:
        return {
            name: row_count
            for name, (row_count,) in _aggregate_per_file(self.data, count("*")).items()
        }

    def only(self, file_names: Collection[str]) -> dict[str, DataFrame]:
        """Filter the raw tables to the given files. The scan prunes the rest by `source_month`."""

        def filter_table(taxi_type: str) -> DataFrame:
            months = [
                month
                for service, month in map(str.split, file_names)
                if service == taxi_type
            ]
            predicates = (
                f"source_month <=> try_cast('{month}' AS date)" for month in months
            )
            return self.data[trip_table(taxi_type)].filter(
                " OR ".join(predicates) or "false"
            )

        return {
            trip_table(taxi_type): filter_table(taxi_type)
            for taxi_type in METERED_SERVICES
        }

    def reach(self, previous_stats: Mapping[str, list]) -> dict[str, list]:
        """Return each file's row count and latest pickup time, to the second.

        Unchanged files reuse their entry in `previous_stats` instead of being rescanned.
        """
        unchanged_stats = {
            name: stats
            for name, stats in previous_stats.items()
            if self.sizes.get(name) == stats[0]
        }
        changed_data = (
            self.only(self.sizes.keys() - unchanged_stats.keys())
            if unchanged_stats
            else self.data
        )
        latest_pickup = coalesce(format_timestamp(F.max("pickup_datetime")), lit(""))
        return unchanged_stats | _aggregate_per_file(
            changed_data, count("*"), latest_pickup
        )


def _aggregate_per_file(data: Inputs, *aggregates: Column) -> dict[str, list]:
    rows = (
        raw_trips(data).groupBy("taxi_type", "source_month").agg(*aggregates).collect()
    )
    return {f"{taxi_type} {month}": values for taxi_type, month, *values in rows}
