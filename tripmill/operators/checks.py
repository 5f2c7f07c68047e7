"""Declarative data quality checks that count and list failures without dropping rows.

All row-level checks on a table run in a single scan. Checks that compare rows with each other, or
with another table, read only the columns they need and aggregate before the shuffle.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode,
    xxhash64,
)

from tripmill.operators.joins import is_broadcastable, lookup_join
from tripmill.operators.unions import union_by_name
from tripmill.sources.scratch import stash

log = logging.getLogger(__name__)

MULTI_COLUMN_MARKER = "*"


class ChecksFailed(ValueError):
    """Raised when data fails checks that must pass before it is written."""


@dataclass(frozen=True)
class RowCheck:
    """A row-level check that flags each row matching the SQL predicate `fails`.

    If `sound_share` is set, the check passes when the input is non-empty and the fraction of
    valid rows exceeds that threshold.
    """

    name: str
    column: str
    fails: str
    sound_share: float | None = None

    def failing(self, df: DataFrame) -> DataFrame:
        return df.filter(self.fails)

    def outcome(self) -> str:
        """Return a SQL aggregate expression for the failure count and pass status."""
        failures = f"count_if({self.fails})"
        passed = f"{failures} = 0"
        if self.sound_share is not None:
            passed = f"count(*) - {failures} > {self.sound_share} * count(*)"
        return f"struct({failures} AS failures, {passed} AS passed)"


@dataclass(frozen=True)
class TableCheck:
    """A table-level check whose violations are the rows returned by `failing`.

    `weight` is a SQL expression for the number of failures each of those rows represents.
    """

    name: str
    column: str
    failing: Callable[[DataFrame], DataFrame]
    weight: str = "1"


Check = RowCheck | TableCheck


def not_null(*columns: str) -> list[Check]:
    return [RowCheck("not_null", column, f"{column} IS NULL") for column in columns]


def positive(*columns: str) -> list[Check]:
    """Check that values are greater than 0. Nulls pass."""
    return [RowCheck("positive", column, f"{column} <= 0") for column in columns]


def non_negative(*columns: str) -> list[Check]:
    """Check that values are at least 0. Nulls pass."""
    return [RowCheck("non_negative", column, f"{column} < 0") for column in columns]


def min_completeness(name: str, column: str, threshold: float) -> Check:
    """Check that the fraction of non-null values exceeds `threshold`."""
    return RowCheck(name, column, f"{column} IS NULL", sound_share=threshold)


def unique(column: str, by_hash: bool = False) -> Check:
    """Check that non-null values are unique, counting one failure per duplicated value.

    Use `by_hash` for long IDs in a large stored table. It shuffles an 8-byte hash per value, then
    rescans the column and compares only values with a duplicate hash. The result is the same.
    """

    def find_violations(df: DataFrame) -> DataFrame:
        non_null_df = df.filter(isnotnull(column))
        return _find_duplicate_keys(
            _find_duplicate_candidates(non_null_df, column) if by_hash else non_null_df,
            [column],
        )

    return TableCheck("unique", column, find_violations)


def primary_key(column: str, by_hash: bool = False) -> list[Check]:
    return [unique(column, by_hash), *not_null(column)]


def unique_combination(*columns: str) -> Check:
    """Check that a composite key is unique, counting one failure per duplicated key.

    Nulls compare as equal.
    """
    return TableCheck(
        "unique_combination",
        MULTI_COLUMN_MARKER,
        lambda df: _find_duplicate_keys(df, columns),
    )


def no_duplicate_rows(name: str, *columns: str) -> Check:
    """Check for duplicates on `columns`, counting every row after a key's first as a failure."""
    column = columns[0] if len(columns) == 1 else MULTI_COLUMN_MARKER
    return TableCheck(
        name,
        column,
        lambda df: _find_duplicate_keys(df, columns),
        weight="row_count - 1",
    )


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Check a column against `values`, counting each distinct unexpected value once. Nulls pass."""

    def find_violations(df: DataFrame) -> DataFrame:
        return _count_by_key(df.filter(~col(column).isin(*values)), [column])

    return TableCheck("accepted_values", column, find_violations)


def relationships(column: str, parent_df: DataFrame, parent_key: str) -> Check:
    """Check referential integrity, counting rows with no matching parent key. Nulls pass."""

    def find_violations(df: DataFrame) -> DataFrame:
        parent_keys_df = parent_df.select(col(parent_key).alias(column))
        return lookup_join(
            df.filter(isnotnull(column)), parent_keys_df, [column], "left_anti"
        )

    return TableCheck("relationships", column, find_violations)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, even for empty input: check_name, column_name, failures, passed."""
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    results = [
        _run_table_check(df, check) for check in checks if isinstance(check, TableCheck)
    ]
    if row_checks:
        results.insert(0, _run_row_checks(df, row_checks))
    return union_by_name(results)


def enforce_checks(df: DataFrame, checks: Sequence[Check]) -> None:
    """Raise `ChecksFailed` unless every check passes."""
    failed_checks = run_checks(df, checks).filter("NOT passed").collect()
    if failed_checks:
        raise ChecksFailed(
            "; ".join(
                f"{row.check_name}({row.column_name}): {row.failures}"
                for row in failed_checks
            )
        )


def log_failures(results_df: DataFrame) -> None:
    """Log a warning for each failed check."""
    for row in results_df.filter("NOT passed").drop("passed").collect():
        log.warning(
            "check failed: %s", ", ".join(f"{k}={v}" for k, v in row.asDict().items())
        )


def _count_by_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("row_count"))


def _find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _count_by_key(df, columns).filter("row_count > 1")


def _find_duplicate_candidates(df: DataFrame, column: str) -> DataFrame:
    """Return rows with a duplicate `column` hash, or all rows if those hashes can't be broadcast."""
    hashed_df = df.select(column, xxhash64(column).alias("_hash"))
    duplicates_df = stash(_find_duplicate_keys(hashed_df, ["_hash"]).select("_hash"))
    return (
        hashed_df.join(broadcast(duplicates_df), "_hash", "left_semi")
        if is_broadcastable(duplicates_df)
        else df
    )


def _run_row_checks(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    def get_label(labels: list[str]) -> Column:
        return lit(labels)[col("position")]

    outcomes_df = df.selectExpr(
        f"array({', '.join(c.outcome() for c in checks)}) AS outcomes"
    )
    return outcomes_df.select(
        posexplode("outcomes").alias("position", "outcome")
    ).select(
        get_label([check.name for check in checks]).alias("check_name"),
        get_label([check.column for check in checks]).alias("column_name"),
        "outcome.*",
    )


def _run_table_check(df: DataFrame, check: TableCheck) -> DataFrame:
    failures = expr(f"coalesce(sum({check.weight}), 0)")
    return check.failing(df).agg(
        lit(check.name).alias("check_name"),
        lit(check.column).alias("column_name"),
        failures.alias("failures"),
        (failures == 0).alias("passed"),
    )
