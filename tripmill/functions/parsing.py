"""Parse strings into typed values.

Spark's casts are lenient: they accept `1e3`, `NaN`, ` 7 ` and a bare year as a timestamp. In a
trip file these indicate corrupt data, so strings must match a strict format before being cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

from tripmill.functions import ColumnOrName, as_column

# Accepted string format for each type.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
PATTERNS_BY_TYPE = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    "timestamp_ntz": TIME,
}

# Up to 18 digits, which always fit in a 64-bit integer.
SAFE_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"


def safe_cast(value: ColumnOrName, data_type: str, strict: bool = False) -> Column:
    """Cast to `data_type`. Invalid values become null, or fail the job if `strict` is set."""
    value = as_column(value)
    converted = value.try_cast(data_type)
    if not strict:
        return converted
    error = raise_error(concat(lit(f"not a valid {data_type}: "), value.cast("string")))
    return when(value.isNotNull(), coalesce(converted, error))


def parse_or_null(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string as `data_type`; null if it is empty or doesn't match the type's pattern."""
    text = as_column(text)
    if data_type == "string":
        return when(text != "", text)
    return when(text.rlike(PATTERNS_BY_TYPE[data_type]), text.try_cast(data_type))
