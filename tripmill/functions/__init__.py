"""Column expressions. All use Spark built-in functions and run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote an identifier so SQL treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once however often it is referenced."""
    return transform(array(value), func)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse it instead of recomputing it.

    Spark inlines a projected expression into each filter that references it, but doesn't push
    a filter below the generator that produces its column.
    """
    return explode(array(value))
