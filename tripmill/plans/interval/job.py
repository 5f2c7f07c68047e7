"""Orchestration of the interval job's steps and tables."""

import logging
import posixpath
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tripmill.functions.money import sum_or_zero
from tripmill.functions.times import (
    TimeWindow,
    truncate_to_date,
    explode_date_range,
    month_range,
    utc_now,
    timestamp_ntz_literal,
)
from tripmill.operators.checks import log_failures, enforce_checks, run_checks
from tripmill.operators.incremental import compact, replace_window
from tripmill.operators.unions import tagged_union, union_by_name
from tripmill.plans.interval.report import (
    LOOKUP_CHECKS,
    REPORT_CHECKS,
    STAGING_CHECKS,
    daily_report,
)
from tripmill.plans.interval.staging import (
    to_log_schema,
    stage_window,
    with_extracted_at,
)
from tripmill.sources.datasets import Inputs, count_rows_by_source_month
from tripmill.sources.schemas import METERED_SERVICES, trip_table
from tripmill.sources.tables import Partitioning, Table

log = logging.getLogger(__name__)

DEFAULT_TAXI_TYPES = ("yellow",)
DAYS_PER_BATCH = 92


class IntervalJob:
    """The job's tables, stored under one root path, and the steps that populate them.

    The raw log is append-only. Every other step overwrites a window, so any step is safe to rerun.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        # Every run re-appends whole months. Daily partitions let staging scan only its window.
        daily_partitioning = Partitioning("day", "pickup_datetime")
        self.raw_log = Table(spark, f"{root}/raw_log", daily_partitioning)
        self.payment_lookup = Table(spark, f"{root}/payment_lookup")
        self.staged = Table(spark, f"{root}/staged_trips", daily_partitioning)
        self.report = Table(spark, f"{root}/daily_report")
        self.check_results = Table(spark, f"{root}/check_results")
        self.completed_days = Table(spark, f"{root}/completed_days")

    def tables(self) -> dict[str, Table]:
        """Return the job's tables, keyed by directory name."""
        tables = (value for value in vars(self).values() if isinstance(value, Table))
        return {posixpath.basename(table.path): table for table in tables}

    def run(
        self,
        inputs: Inputs,
        window: TimeWindow,
        taxi_types: Sequence[str] = DEFAULT_TAXI_TYPES,
        full_refresh: bool = False,
        now: datetime | None = None,
    ) -> DataFrame:
        """Ingest, stage, aggregate and validate one window, and return the check results.

        A full refresh also drops the staged trips and report rows outside the window.
        """
        now = now or utc_now()
        self.load_payment_lookup(inputs["payment_lookup"])
        self.ingest(inputs, window.start.date(), window.end.date(), taxi_types, now)
        raw_df = self.raw_log.read_window(window)
        self.stage(raw_df, self.payment_lookup.read(), window, full_refresh)
        self.summarize(window, full_refresh)
        results_df = self.check(window, now)
        for table in (self.raw_log, self.report, self.check_results):
            compact(table)
        return results_df

    def load_payment_lookup(self, payment_lookup_df: DataFrame) -> None:
        enforce_checks(payment_lookup_df, LOOKUP_CHECKS)
        self.payment_lookup.replace(payment_lookup_df)

    def ingest(
        self,
        inputs: Inputs,
        start: date,
        end: date,
        taxi_types: Sequence[str] = DEFAULT_TAXI_TYPES,
        now: datetime | None = None,
    ) -> list[tuple[str, date]]:
        """Append the full file for each month from `start` to `end`, inclusive, to the raw log.

        Returns the (taxi type, month) pairs that have no file.
        """
        months, taxi_types = month_range(start, end), list(dict.fromkeys(taxi_types))
        if not months or not taxi_types or set(taxi_types) - set(METERED_SERVICES):
            raise ValueError(f"can't ingest {taxi_types} from {start} to {end}")
        in_range = col("source_month").between(months[0], months[-1])
        trips_by_type = {
            name: inputs[trip_table(name)].filter(in_range) for name in taxi_types
        }

        row_counts = count_rows_by_source_month(trips_by_type)
        missing = [
            (name, m)
            for name in taxi_types
            for m in months
            if (name, m) not in row_counts
        ]
        if missing:
            missing_summary = ", ".join(
                f"{name} {month:%Y-%m}" for name, month in missing
            )
            log.warning("skipping %d missing files: %s", len(missing), missing_summary)

        raw_df = union_by_name(
            to_log_schema(trips_df, name) for name, trips_df in trips_by_type.items()
        )
        self.raw_log.append(with_extracted_at(raw_df, now or utc_now()))
        return missing

    def stage(
        self,
        raw_df: DataFrame,
        payment_lookup_df: DataFrame,
        window: TimeWindow,
        full_refresh: bool = False,
    ) -> None:
        """Overwrite the window in the staged table with valid, deduplicated trips from `raw_df`."""
        staged_df = stage_window(raw_df, payment_lookup_df, window)
        _store(self.staged, staged_df, "pickup_datetime", window, full_refresh)

    def summarize(self, window: TimeWindow, full_refresh: bool = False) -> None:
        """Rebuild the report from the staged table for every day that overlaps the window."""
        day_window = window.whole_days()
        report_df = daily_report(self.staged.read_window(day_window))
        _store(self.report, report_df, "pickup_date", day_window, full_refresh)

    def check(self, window: TimeWindow, now: datetime | None = None) -> DataFrame:
        """Validate the window's staged trips and report rows, save the results and log failures."""
        report_df = self.report.read().filter(window.whole_days().holds("pickup_date"))
        results_by_table = {
            "staged_trips": run_checks(self.staged.read_window(window), STAGING_CHECKS),
            "daily_report": run_checks(report_df, REPORT_CHECKS),
        }
        audit_columns = {
            "window_start": timestamp_ntz_literal(window.start),
            "window_end": timestamp_ntz_literal(window.end),
            "checked_at": timestamp_ntz_literal(now or utc_now()),
        }
        written = self.check_results.write(
            tagged_union("table_name", results_by_table).withColumns(audit_columns)
        )
        self.check_results.publish(self.check_results.contents() + written)
        results_df = self.check_results.read(written)
        log_failures(results_df.drop(*audit_columns))
        return results_df

    def catch_up(
        self,
        raw_df: DataFrame,
        payment_lookup_df: DataFrame,
        first_day: date,
        last_day: date,
        days_per_step: int = DAYS_PER_BATCH,
    ) -> list[TimeWindow]:
        """Backfill the pending days of a daily schedule and return the windows processed.

        Days are independent, so consecutive days are batched. A day is marked complete only after
        its trips and report rows are written, so a restart reprocesses at most one batch.
        """
        completed_rows = (
            self.completed_days.read().collect() if self.completed_days.exists() else []
        )
        invocation = max((row.invocation for row in completed_rows), default=0) + 1
        scheduled_days = {
            first_day + timedelta(n) for n in range((last_day - first_day).days + 1)
        }
        windows = _group_days_into_windows(
            scheduled_days - {row.run_date for row in completed_rows}, days_per_step
        )
        for window in windows:
            staged_df = stage_window(
                raw_df, payment_lookup_df, window, truncate_to_date("pickup_datetime")
            )
            replace_window(self.staged, staged_df, "pickup_datetime", window)
            self.summarize(window)
            self.completed_days.append(self._day_totals(raw_df, window, invocation))
        for table in (self.report, self.completed_days):
            compact(table)
        return windows

    def _day_totals(
        self, raw_df: DataFrame, window: TimeWindow, invocation: int
    ) -> DataFrame:
        date_spine_df = self.spark.range(1).select(
            explode_date_range(window.first_day, window.last_day).alias("run_date")
        )
        in_window_df = raw_df.filter(window.holds("pickup_datetime"))
        raw_dates_df = in_window_df.select(
            truncate_to_date("pickup_datetime").alias("run_date"), lit(1).alias("raw")
        )
        report_df = self.report.read().filter(window.holds("pickup_date"))
        report_df = report_df.selectExpr(
            "pickup_date AS run_date", "trip_count", "total_amount"
        )
        return (
            union_by_name([date_spine_df, raw_dates_df, report_df])
            .groupBy("run_date")
            .agg(
                lit(invocation).alias("invocation"),
                count("raw").alias("raw_rows"),
                sum_or_zero("trip_count").alias("staged_trips"),
                count("trip_count").alias("report_rows"),
                sum_or_zero("total_amount").alias("total_amount"),
            )
        )


def _store(
    table: Table,
    df: DataFrame,
    time_column: str,
    window: TimeWindow,
    full_refresh: bool,
) -> None:
    if full_refresh:
        table.replace(df)
    else:
        replace_window(table, df, time_column, window)


def _group_days_into_windows(days: set[date], max_days: int) -> list[TimeWindow]:
    """Split `days` into windows of consecutive days, each at most `max_days` long."""
    consecutive_groups = groupby(
        enumerate(sorted(days)), lambda pair: pair[1].toordinal() - pair[0]
    )
    batches = (
        batch
        for _, group in consecutive_groups
        for batch in batched((day for _, day in group), max_days)
    )
    return [TimeWindow.of_days(batch[0], batch[-1]) for batch in batches]
