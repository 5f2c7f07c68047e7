"""Select monthly files to load and track which months are complete."""

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from enum import StrEnum
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmill.operators.unions import tagged_union
from tripmill.session import run_concurrently
from tripmill.sources.datasets import (
    Inputs,
    count_rows_by_source_month,
    strip_time_prefix,
)
from tripmill.sources.schemas import SERVICE_SCHEMAS, trip_table
from tripmill.sources.tables import Contents, Partitioning, Table

log = logging.getLogger(__name__)

YEARS = range(2009, 2031)
ALL_MONTHS = range(1, 13)
BY_SOURCE_MONTH = Partitioning("month", "source_month")


class Month(NamedTuple):
    """Key identifying one service's source files for one month."""

    taxi_type: str
    source_month: date


class Action(StrEnum):
    """The load action for a selected month."""

    MISSING = "missing"
    NEW = "new"
    FORCED = "forced"
    SKIPPED = "skipped"

    @property
    def writes(self) -> bool:
        return self in (Action.NEW, Action.FORCED)


Plan = Mapping[Month, Action]


@dataclass(frozen=True)
class MonthGroup:
    """Cartesian product of taxi types, years and months. Omitted fields default to all values."""

    taxi_types: Sequence[str] = tuple(SERVICE_SCHEMAS)
    years: Sequence[int] = YEARS
    months: Sequence[int] = ALL_MONTHS

    def __post_init__(self) -> None:
        errors = []
        for name, allowed in (
            ("taxi_types", SERVICE_SCHEMAS),
            ("years", YEARS),
            ("months", ALL_MONTHS),
        ):
            values = getattr(self, name)
            if not isinstance(values, list | tuple | range) or not values:
                errors.append(f"{name} must be a list with at least one entry")
            elif invalid := [value for value in values if value not in allowed]:
                errors.append(f"{name} {invalid} are not among {list(allowed)}")
        if errors:
            raise ValueError("; ".join(errors))

    def members(self) -> set[Month]:
        combinations = product(self.taxi_types, self.years, self.months)
        return {Month(name, date(year, month, 1)) for name, year, month in combinations}


def groups_from_config(config: Mapping) -> list[MonthGroup]:
    """Parse month groups from a config like `{"datasets": [{"taxi_types": [...], ...}]}`."""
    entries = config.get("datasets") if isinstance(config, Mapping) else None
    if not isinstance(entries, list) or not entries:
        raise ValueError(
            "the configuration needs a list 'datasets' with at least one entry"
        )
    required_keys = {"taxi_types", "years", "months"}
    for entry in entries:
        if not isinstance(entry, Mapping) or set(entry) != required_keys:
            raise ValueError(
                f"{entry!r} must have exactly the keys {sorted(required_keys)}"
            )
    return [MonthGroup(**entry) for entry in entries]


def select_months(
    groups: Iterable[MonthGroup], only: MonthGroup = MonthGroup()
) -> list[Month]:
    """Return the sorted, distinct months that are in any group and also in `only`."""
    return sorted(set().union(*(group.members() for group in groups)) & only.members())


def months_to_write(plan: Plan) -> dict[str, list[date]]:
    """Return the months that a plan writes, grouped by taxi type."""
    pending: dict[str, list[date]] = {}
    for month, action in plan.items():
        if action.writes:
            pending.setdefault(month.taxi_type, []).append(month.source_month)
    return pending


def log_missing_months(plan: Plan) -> None:
    missing = [
        f"{name} {month:%Y-%m}"
        for (name, month), action in plan.items()
        if action is Action.MISSING
    ]
    if missing:
        log.warning("skipping %d missing months: %s", len(missing), ", ".join(missing))


@dataclass(frozen=True)
class MonthStore:
    """Parquet storage partitioned by service and month.

    A month is complete once it is published, even if it has no rows. Months that were partially
    written by an interrupted run, or whose files are missing, are incomplete and get rewritten.
    """

    spark: SparkSession
    root: str

    def table(self, taxi_type: str) -> Table:
        return Table(self.spark, f"{self.root}/{taxi_type}", BY_SOURCE_MONTH)

    def read(self, taxi_types: Iterable[str]) -> DataFrame:
        """Union the services' tables, with normalized timestamp names and source columns first."""
        tables = {
            name: strip_time_prefix(self.table(name).read()) for name in taxi_types
        }
        trips = tagged_union("taxi_type", tables)
        return trips.select(*dict.fromkeys([*Month._fields, *trips.columns]))

    def finished(self, taxi_type: str) -> set[date]:
        table = self.table(taxi_type)
        published = set(map(date.fromisoformat, table.notes().get("months", [])))
        return published - table.lost().partitions

    def plan(
        self,
        selected: Sequence[Month],
        available: Collection[Month],
        force: bool = False,
    ) -> Plan:
        """Determine the action for each selected month, given those available in the source."""
        completed = {
            name: self.finished(name)
            for name in {month.taxi_type for month in selected}
        }

        def resolve_action(month: Month) -> Action:
            if month not in available:
                return Action.MISSING
            if month.source_month not in completed[month.taxi_type]:
                return Action.NEW
            return Action.FORCED if force else Action.SKIPPED

        return {month: resolve_action(month) for month in selected}

    def publish(
        self, taxi_type: str, months: Collection[date], staged: Contents
    ) -> None:
        """Replace the months' partitions with the staged folders and mark the months complete."""
        table = self.table(taxi_type)
        existing = table.contents()
        completed = sorted(
            month.isoformat() for month in self.finished(taxi_type) | set(months)
        )
        table.publish(existing - existing.only(months) + staged, {"months": completed})


def backfill(
    inputs: Inputs, store: MonthStore, selected: Sequence[Month], force: bool = False
) -> list[tuple[Month, Action, int]]:
    """Copy the selected months from the raw trip tables, skipping completed ones unless forced.

    Each service is written in one job. Returns every month with its action and rows written.
    """
    if not selected:
        return []

    def read_source(taxi_type: str, months: Sequence[date]) -> DataFrame:
        return inputs[trip_table(taxi_type)].filter(col("source_month").isin(months))

    def backfill_service(taxi_type: str) -> None:
        staged = store.table(taxi_type).write(
            read_source(taxi_type, pending[taxi_type])
        )
        store.publish(taxi_type, pending[taxi_type], staged)

    requested = months_to_write(dict.fromkeys(selected, Action.NEW))
    row_counts = count_rows_by_source_month(
        {name: read_source(name, months) for name, months in requested.items()}
    )
    plan = store.plan(selected, row_counts, force)
    pending = months_to_write(plan)
    run_concurrently(store.spark, backfill_service, pending)
    return [
        (month, action, row_counts[month] if action.writes else 0)
        for month, action in plan.items()
    ]
