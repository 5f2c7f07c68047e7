"""Cast DataFrames to a declared schema, or validate them against it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, rint

from tripmill.functions.money import to_decimal
from tripmill.functions.parsing import safe_cast
from tripmill.sources.schemas import Columns


@dataclass(frozen=True)
class SchemaDifference:
    """Names of the columns that don't match the expected schema, lowercased and sorted."""

    missing: tuple[str, ...] = ()
    extra: tuple[str, ...] = ()
    mistyped: tuple[str, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.missing or self.extra or self.mistyped)


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame doesn't match the expected schema."""

    def __init__(self, difference: SchemaDifference) -> None:
        super().__init__(str(difference))
        self.difference = difference


def cast_columns(df: DataFrame, schema: Columns, strict: bool = False) -> DataFrame:
    """Select and cast the columns in `schema`, matching names case-insensitively.

    Missing columns are filled with nulls. Floats cast to integers are rounded half to even, whereas
    Spark would truncate them. Values that can't be cast become null, or fail the job if `strict`.
    """
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}

    def cast_column(name: str, data_type: str) -> Column | str:
        if actual_types.get(name) == data_type:
            return name
        if (
            actual_types.get(name) == "double"
            and data_type.startswith("decimal")
            and not strict
        ):
            return to_decimal(name, data_type).alias(name)
        value = col(name) if name in actual_types else lit(None)
        if actual_types.get(name) in ("float", "double") and data_type in (
            "int",
            "bigint",
        ):
            value = rint(value)
        return safe_cast(value, data_type, strict).alias(name)

    return df.toDF(*actual_types).select(
        *(cast_column(name, dtype) for name, dtype in schema.items())
    )


def compare_schema(df: DataFrame, schema: Columns) -> SchemaDifference:
    """Return the missing, extra and mistyped columns of `df` relative to `schema`.

    Column order, name case and nullability are ignored. Decimal precision and scale must match.
    """
    actual = [(name.lower(), data_type) for name, data_type in df.dtypes]
    names = [name for name, _ in actual]
    extra = {name for name in names if name not in schema or names.count(name) > 1}
    mistyped = {
        name
        for name, actual_type in actual
        if schema.get(name, actual_type) != actual_type
    }
    return SchemaDifference(
        *(
            tuple(sorted(columns))
            for columns in (schema.keys() - names, extra, mistyped)
        )
    )


def enforce_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Return `df` with the column order and name case of `schema`.

    Raises `SchemaMismatchError` if any column is missing, extra or mistyped.
    """
    difference = compare_schema(df, schema)
    if difference:
        raise SchemaMismatchError(difference)
    original_names = {name.lower(): name for name in df.columns}
    return df.select(*(col(original_names[name]) for name in schema)).toDF(*schema)
