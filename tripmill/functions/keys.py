"""Surrogate keys for trips, which have no source id, and fingerprints for DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, md5, translate

from tripmill.functions import ColumnOrName, as_column, quoted
from tripmill.functions.times import format_timestamp

# Separator and null placeholder for surrogate keys. Stored trip ids depend on both.
KEY_SEPARATOR = "-"
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the columns as strings, distinguishing null from empty."""
    strings = [
        coalesce(as_column(col).cast("string"), lit(NULL_KEY_PLACEHOLDER))
        for col in cols
    ]
    return md5(concat_ws(KEY_SEPARATOR, *strings))


def readable_trip_id(
    vendor_id: ColumnOrName, pickup_time: ColumnOrName, passenger_count: ColumnOrName
) -> Column:
    """Build a human-readable trip id, such as `2_20220131235900_1`."""
    return concat_ws(
        "_",
        vendor_id,
        translate(format_timestamp(pickup_time), "- :", ""),
        passenger_count,
    )


def fingerprint(df: DataFrame) -> Column:
    """Return an aggregate checksum over all columns that is independent of row order."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, df.columns))
    return expr(
        f"concat_ws(' ', count(*), sum(CAST(xxhash64({hash_args}) AS decimal(19))))"
    )
