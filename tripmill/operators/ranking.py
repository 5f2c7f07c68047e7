"""Ranks, shares and exact percentiles, computed on aggregated data."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide, when

from tripmill.functions import ColumnOrName


def top_n_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_column: str
) -> DataFrame:
    """Return the top `n` rows by `order_by`, ranked from 1. Each task emits at most `n` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_column), "*")


def share_of_total(measure: str, *group_by: ColumnOrName) -> Column:
    """Return `measure` as a fraction of its group's total, or null if that total is 0.

    Each group is processed by a single task, so use this on aggregates with few rows per group
    rather than on trip-level data.
    """
    total = F.sum(measure).over(Window.partitionBy(*group_by))
    return try_divide(col(measure).cast("double"), total.cast("double"))


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's `row_count` and, per quantile, the value at rank ceil(quantile * row_count).

    Ranks come from a histogram that is partially aggregated before the shuffle, so the cost per
    group scales with its distinct values (such as whole minutes) rather than its row count.
    Nulls are ignored.
    """
    group_window = Window.partitionBy(*group_by)
    histogram_df = (
        df.filter(isnotnull(value_column)).groupBy(*group_by, value_column).count()
    )
    cumulative_df = histogram_df.withColumns(
        {
            "last_place": F.sum("count").over(group_window.orderBy(value_column)),
            "row_count": F.sum("count").over(group_window),
        }
    )

    def compute_quantile(quantile: Fraction) -> Column:
        rank_reached = (
            col("last_place") * quantile.denominator
            >= col("row_count") * quantile.numerator
        )
        return F.min(when(rank_reached, col(value_column)))

    return cumulative_df.groupBy(*group_by, "row_count").agg(
        *(
            compute_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )
