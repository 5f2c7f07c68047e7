"""Strict JSON parsing.

Spark's parsers stop after the first complete value and ignore the rest, so a payload with
trailing garbage would pass as valid. These functions wrap the input in an array, followed by a
sentinel element, and treat it as valid only if the parser reaches the sentinel.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tripmill.functions import ColumnOrName, as_column, let_bind

# Allows `parse_json_as` to parse objects with duplicate keys. The last value is kept.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_END_SENTINEL = "end of the JSON text"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"\A *[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)? *\z"


def parse_json_array(text: ColumnOrName) -> Column:
    """Parse a JSON array into an array of strings; null unless the input is one valid array."""
    wrapped = concat(lit("["), text, lit(f',["{_END_SENTINEL}"]]'))
    return let_bind(
        from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS),
        lambda parsed: when(get(get(parsed, 1), 0) == _END_SENTINEL, get(parsed, 0)),
    )


def parse_json_objects(text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse a JSON array into structs of string fields; null unless the input is one valid array.

    A non-object element fails the whole-array parse, which falls back to per-element parsing.
    """
    schema = f"struct<{', '.join(f'{name}: string' for name in fields)}>"
    wrapped = concat(lit("["), text, lit(f',[{{"{fields[0]}": "{_END_SENTINEL}"}}]]'))
    fallback = transform(parse_json_array(text), lambda item: from_json(item, schema))
    return let_bind(
        from_json(wrapped, f"array<array<{schema}>>", _STRICT_JSON_OPTIONS),
        lambda parsed: when(
            get(get(parsed, 1), 0)[fields[0]] == _END_SENTINEL, get(parsed, 0)
        ).otherwise(fallback),
    )


def parse_json_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse JSON as `data_type`. Mismatched values become null, and invalid JSON returns null."""
    return let_bind(
        try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))),
        lambda parsed: when(
            try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL,
            try_variant_get(parsed, "$[0]", data_type),
        ),
    )


def is_json_string(value: ColumnOrName) -> Column:
    """Return whether the variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_json_number(value: ColumnOrName) -> Column:
    """Return whether the variant is a JSON number."""
    return schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def parse_double(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a double; null for other input, including `NaN`."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_bigint(text: ColumnOrName) -> Column:
    """Parse an integral number, such as `3` or `3.0`, as a bigint; null for other input."""
    text = as_column(text)
    decimal_value = text.try_cast("decimal(38,18)")
    return when(
        text.rlike(_NUMBER_PATTERN) & (decimal_value % 1 == 0),
        decimal_value.try_cast("bigint"),
    )
