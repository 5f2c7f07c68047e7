"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tripmill.functions import ColumnOrName

# A key with roughly this many rows would overload its task. A small sample is enough to detect it.
HOT_KEY_MIN_ROWS = 20_000
SAMPLE_FRACTION = 0.001


def keep_best(
    rows: DataFrame, key: Sequence[ColumnOrName], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row according to `order`. Null keys compare as equal.

    Spark plans the `row_number = 1` filter as a window group limit on both sides of the shuffle,
    so each task shuffles one row per key regardless of how many duplicates it read.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_best_in_ranges(
    rows: DataFrame, key: Sequence[ColumnOrName], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate like `keep_best`, with the output range-partitioned by key for writing.

    A single shuffle handles both steps, but sends all rows for a key to one task. If sampling
    detects a hot key, the input is deduplicated before repartitioning. `rows` is scanned several
    times and should be cheap to read.
    """
    sample_df = rows.select(xxhash64(*key).alias("key")).sample(SAMPLE_FRACTION, seed=0)
    key_counts_df = sample_df.groupBy("key").count()
    if not key_counts_df.filter(
        col("count") >= HOT_KEY_MIN_ROWS * SAMPLE_FRACTION
    ).isEmpty():
        rows = keep_best(rows, key, order)
    return keep_best(rows.repartitionByRange(*key), key, order)
