"""Helpers for collision-free temporary column names and seeded random numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def unused_column_name(df: DataFrame, label: str) -> str:
    """Return a column name that is not already in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{label}"
    while name in existing_names:
        name += "_"
    return name


def uniform(label: str, seed: int, *keys: Column | str) -> Column:
    """Hash the arguments to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(label), lit(seed), *keys), 11) / float(
        1 << 53
    )
