"""Exact monetary arithmetic. Decimal sums don't depend on the aggregation order across tasks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, try_divide

from tripmill.functions import ColumnOrName, quoted

AMOUNT_TYPE = "decimal(18,3)"
AMOUNT_SUM_TYPE = "decimal(28,3)"
CENTS_TYPE = "decimal(28,2)"


def to_decimal(column: str, data_type: str) -> Column:
    """Cast a double to a decimal with the same result as `try_cast`, but several times faster.

    Spark's cast formats the double as a string and parses it. Nearly every amount is an exact
    multiple of 1e-6 and can be cast through an interval instead. Intervals are stored as
    microseconds and convert to decimals using integer arithmetic.
    """
    value = quoted(column)
    return expr(f"""CASE WHEN abs({value}) < 1e9 AND rint({value} * 1e6) / 1e6 = {value}
                 THEN try_cast(INTERVAL '1' SECOND * {value} AS {data_type})
                 ELSE try_cast({value} AS {data_type}) END""")


def to_amount(column: str) -> Column:
    """Round a double to three decimal places, half away from zero; null on overflow."""
    return to_decimal(column, AMOUNT_TYPE)


def to_cents(column: str) -> Column:
    """Round a double to two decimal places, half away from zero; null on overflow."""
    return to_decimal(column, CENTS_TYPE)


def sum_cents(column: str) -> Column:
    """Sum doubles after rounding each to cents; null if the group has no non-null values."""
    return F.sum(to_cents(column)).cast(CENTS_TYPE)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if the group has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def exact_mean(value: ColumnOrName) -> Column:
    """Return the mean of decimals as a double, avoiding the fixed-scale rounding of `avg`."""
    return try_divide(F.sum(value).cast("double"), count(value))
