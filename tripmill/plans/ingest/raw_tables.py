"""Resumable load of monthly CSV files from the landing zone into one raw table per service."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tripmill.operators.schema_rules import cast_columns
from tripmill.operators.unions import union_by_name
from tripmill.plans.ingest.by_header import (
    file_columns,
    extract_headers,
    parse_lines,
    write_months,
)
from tripmill.plans.ingest.landing import list_landed_months, month_from_path
from tripmill.plans.ingest.months import (
    BY_SOURCE_MONTH,
    Month,
    MonthStore,
    Plan,
    months_to_write,
)
from tripmill.session import run_concurrently
from tripmill.sources.csv_files import read_lines
from tripmill.sources.datasets import create_literal_df, strip_time_prefix
from tripmill.sources.schemas import SERVICE_SCHEMAS, TABLE_SCHEMAS, trip_table
from tripmill.sources.scratch import stash
from tripmill.sources.tables import Table

_LINE_OUTCOME_SCHEMA = (
    "taxi_type string, source_month date, sound boolean, pickup_datetime timestamp_ntz"
)


@dataclass(frozen=True)
class RawTables:
    """The monthly, bad-line and combined tables of each service, stored under one root path."""

    spark: SparkSession
    root: str

    @property
    def months(self) -> MonthStore:
        return MonthStore(self.spark, f"{self.root}/months")

    def bad_lines(self, taxi_type: str) -> Table:
        return Table(self.spark, f"{self.root}/bad_lines/{taxi_type}", BY_SOURCE_MONTH)

    def combined(self, taxi_type: str) -> Table:
        return Table(self.spark, f"{self.root}/{trip_table(taxi_type)}")

    def as_inputs(self) -> dict[str, DataFrame]:
        """Return the loaded tables by name, cast to their declared schemas for downstream jobs."""
        inputs = {}
        for taxi_type in filter(self.months.finished, SERVICE_SCHEMAS):
            table_name = trip_table(taxi_type)
            df = self.combined(taxi_type).read()
            if "sr_flag" in df.columns:
                # Cast to int first so that schemas declaring it as a string get `1`, not `1.0`.
                df = df.withColumn("sr_flag", col("sr_flag").try_cast("int"))
            inputs[table_name] = cast_columns(df, TABLE_SCHEMAS[table_name])
        return inputs

    def load(
        self, landing_dir: str, selected: Sequence[Month], force: bool = False
    ) -> DataFrame:
        """Convert the selected months, rebuild their services' tables and return monthly status."""
        self.convert(landing_dir, selected, force)
        self.combine({month.taxi_type for month in selected})
        return self.status(selected)

    def convert(
        self, landing_dir: str, selected: Sequence[Month], force: bool = False
    ) -> Plan:
        """Convert the selected months, skipping finished ones unless `force` is set."""
        month_dirs = list_landed_months(self.spark, landing_dir)
        plan = self.months.plan(selected, month_dirs, force)
        pending = months_to_write(plan)

        def convert_service(taxi_type: str) -> None:
            lines_df = read_lines(
                self.spark,
                [month_dirs[taxi_type, month] for month in pending[taxi_type]],
            )
            source_columns = {
                "taxi_type": lit(taxi_type),
                "source_month": month_from_path("file_id"),
            }
            self.convert_lines(
                taxi_type, lines_df.withColumns(source_columns), pending[taxi_type]
            )

        run_concurrently(self.spark, convert_service, pending)
        return plan

    def convert_lines(
        self, taxi_type: str, lines_df: DataFrame, pending_months: Collection[date] = ()
    ) -> None:
        """Overwrite the partitions for all months in `lines_df` or `pending_months`.

        Bad lines are quarantined with their file, line number and error before a month is marked
        as finished.
        """
        lines_df = lines_df.filter(col("taxi_type") == taxi_type)
        headers = extract_headers(lines_df)
        parsed_df = stash(parse_lines(lines_df, headers, file_columns(taxi_type)))
        found_months, written = write_months(self.months, taxi_type, parsed_df, headers)
        months = {*found_months, *pending_months}
        bad_lines_df = parsed_df.filter("problem IS NOT NULL")
        self.bad_lines(taxi_type).replace_partitions(
            bad_lines_df.select(
                "source_month", "file_id", "line_no", "problem", "line_text"
            ),
            months,
        )
        self.months.publish(taxi_type, months, written)

    def combine(self, taxi_types: Iterable[str]) -> None:
        """Overwrite each service's table with all its converted months, unioned by column name."""

        def combine_service(taxi_type: str) -> None:
            if self.months.table(taxi_type).exists():
                self.combined(taxi_type).replace(self.months.table(taxi_type).read())

        run_concurrently(self.spark, combine_service, taxi_types)

    def status(self, selected: Sequence[Month]) -> DataFrame:
        """Return each month's load status, row count, bad line count and pickup time range."""
        finished = {
            taxi_type: self.months.finished(taxi_type)
            for taxi_type in {m.taxi_type for m in selected}
        }
        status_df = create_literal_df(
            self.spark,
            [
                (
                    taxi_type,
                    month,
                    "loaded" if month in finished[taxi_type] else "missing",
                )
                for taxi_type, month in selected
            ],
            "taxi_type string, source_month date, status string",
        )
        empty_df = create_literal_df(self.spark, [], _LINE_OUTCOME_SCHEMA)
        metrics_df = (
            union_by_name(
                [
                    empty_df,
                    *(
                        self._outcomes(taxi_type)
                        for taxi_type in finished
                        if finished[taxi_type]
                    ),
                ]
            )
            .groupBy(*Month._fields)
            .agg(
                count_if("sound").alias("loaded_rows"),
                count_if(~col("sound")).alias("bad_lines"),
                F.min("pickup_datetime").alias("first_pickup"),
                F.max("pickup_datetime").alias("last_pickup"),
            )
        )
        return status_df.join(metrics_df, list(Month._fields), "left").fillna(0)

    def _outcomes(self, taxi_type: str) -> DataFrame:
        loaded_df = strip_time_prefix(self.combined(taxi_type).read())
        return union_by_name(
            [
                loaded_df.selectExpr(
                    "source_month", "true AS sound", "pickup_datetime"
                ),
                self.bad_lines(taxi_type)
                .read()
                .selectExpr("source_month", "false AS sound"),
            ]
        ).withColumn("taxi_type", lit(taxi_type))
