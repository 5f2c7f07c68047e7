"""Skew-resistant many-to-one joins."""

from collections.abc import Sequence
from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tripmill.functions import quoted
from tripmill.operators.sizing import estimate_size_bytes, estimate_in_memory_bytes
from tripmill.sources.scratch import stash

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Repetitive data can decompress to hundreds of times its on-disk size, so broadcasts are limited by
# both on-disk and in-memory size. Tiny lookups skip the in-memory estimate, which costs a Spark job.
BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024
BROADCAST_MEMORY_LIMIT_BYTES = 64 * 1024 * 1024
ALWAYS_BROADCAST_BYTES = 64 * 1024

HOT_KEY_SHARE = 0.01

# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
SALTS_PER_TASK = 8


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: JoinType = "left"
) -> DataFrame:
    """Join to a lookup table with unique keys, broadcasting it if small and salting otherwise."""
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(on), how)
    return salted_join(rows, lookup_df, on, how)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast."""
    size_bytes = estimate_size_bytes(df)
    if size_bytes > BROADCAST_LIMIT_BYTES:
        return False
    return (
        size_bytes <= ALWAYS_BROADCAST_BYTES
        or estimate_in_memory_bytes(df) <= BROADCAST_MEMORY_LIMIT_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized DataFrame is known to be small, else a sort-merge join."""
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def join_aggregates(rows: DataFrame, aggregates_df: DataFrame, on: str) -> DataFrame:
    """Join `rows` to aggregates computed from them on the same key.

    Adaptive query execution splits skewed partitions only if both join sides come directly from a
    shuffle. An aggregation doesn't, so the aggregates are materialized first.
    """
    return rows.join(stash(aggregates_df), on)


def salted_join(
    rows: DataFrame, right_df: DataFrame, on: Sequence[str], how: JoinType
) -> DataFrame:
    """Shuffle join with each hot key in `rows` salted in proportion to its frequency.

    Detecting hot keys takes two scans of the join keys, so `rows` should be cheap to reread.
    Only hot-key rows in `right_df` are replicated. The result is the same as an unsalted join.
    """
    num_salts = _salt_count_per_key(rows, on)
    # The partition ID spreads exact duplicates. Unlike a random salt, it is stable across retries.
    salt = pmod(F.hash(spark_partition_id(), *map(quoted, rows.columns)), num_salts)
    salted_df = rows.withColumn("_salt", when(num_salts > 1, salt).otherwise(0))
    # Spark's size estimate ignores the replicated rows, so prevent it from choosing a broadcast.
    replicated_df = right_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).hint("merge")
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _salt_count_per_key(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return each join key's salt count: proportional to frequency for hot keys, otherwise 1."""
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({quoted(name)} AS {dtypes[name]})' for name in on)})"
    keys_df = rows.selectExpr(f"{key_hash} AS key")
    # freqItems finds every hot key but may return false positives, so count the candidates exactly.
    candidates = keys_df.freqItems(["key"], HOT_KEY_SHARE).first()[0]
    candidate_expr = f"if(key IN ({', '.join(['NULL', *(f'{key}L' for key in candidates)])}), key, NULL)"
    counts = dict(keys_df.groupBy(expr(candidate_expr)).count().collect())
    shares = {
        key: count / sum(counts.values())
        for key, count in counts.items()
        if key is not None
    }
    total_salts = SALTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    map_entries = [
        f"{key}L, {ceil(share * total_salts)}"
        for key, share in shares.items()
        if share > HOT_KEY_SHARE
    ]
    return expr(
        f"nvl(try_element_at(map({', '.join(map_entries)}), {key_hash}), 1)"
        if map_entries
        else "1"
    )
