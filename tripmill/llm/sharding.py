"""Shuffle rows uniformly into shards of exact sizes using a hypergeometric communication matrix.

The matrix holds the number of rows that each sender partition transfers to each receiver. It is
sampled from the distribution induced by a uniformly random permutation. Each sender permutes its
rows and splits them according to its matrix row, the rows are exchanged, and each receiver permutes
its input (Gustedt, "Efficient sampling of random permutations", 2008). A shard spans consecutive
receivers, so no task has to hold a whole shard. Each sender derives its own matrix row from the
seed, so the full matrix is never materialized.
"""

from collections.abc import Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    col,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from tripmill.functions import quoted
from tripmill.llm.columns import unused_column_name
from tripmill.operators.sizing import even_writer
from tripmill.sources.scratch import stash

# A sender above this multiple of the mean row count has a hot key, so its rows are redistributed.
SKEW_FACTOR = 4


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Assign each row a random `shard` and a `slot` within it, both zero-based and contiguous.

    Shard sizes differ by at most one row, with the larger shards first. Senders are partitioned by
    a hash of `keys`, so the result is independent of input partitioning and task retries. The
    exception is hot keys, whose rows are redistributed by input position, making the result depend
    on partitioning. Rows with null or equal keys and duplicate rows are placed independently, each
    in its own slot. Existing `shard` and `slot` columns are replaced. Rows are counted before the
    shuffle, so the input must be deterministic.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    sender_col, receiver_col, rank_col = (
        unused_column_name(df, name) for name in ("sender", "receiver", "rank")
    )

    # Partition count and size both scale with the square root of the row count, keeping both small.
    total_rows = df.count()
    num_senders = isqrt(total_rows) // 2 + 1
    receivers_per_shard = -(-num_senders // num_shards)
    with_sender, sender_sizes = assign_senders(df, keys, num_senders, sender_col)
    receiver_sizes = np.concatenate(
        [
            even_sizes(size, receivers_per_shard)
            for size in even_sizes(total_rows, num_shards)
        ]
    )

    @arrow_udf("int")
    def get_receiver_ids(sender_ids: pa.Array, ranks: pa.Array) -> pa.Array:
        sender_ids = sender_ids.to_numpy()
        ranks = ranks.to_numpy()
        receiver_ids = np.empty(len(ranks), np.int32)
        for sender_id in np.unique(sender_ids):
            mask = sender_ids == sender_id
            receiver_ids[mask] = _assign_receivers(
                sender_sizes, receiver_sizes, int(sender_id), seed
            )[ranks[mask]]
        return pa.array(receiver_ids)

    row_hash = xxhash64(
        array(*(col(quoted(name)).cast("string") for name in df.columns))
    )
    sender_window = Window.partitionBy(sender_col).orderBy(
        xxhash64(*map(quoted, keys)), row_hash
    )
    ranked = with_sender.withColumn(rank_col, row_number().over(sender_window) - 1)
    with_receiver = ranked.withColumn(
        receiver_col, get_receiver_ids(sender_col, rank_col)
    )

    row_id_cols = sender_col, rank_col
    receiver_window = Window.partitionBy(receiver_col).orderBy(
        xxhash64(lit(seed), *row_id_cols), *row_id_cols
    )
    shard = floor(col(receiver_col) / receivers_per_shard)
    receiver_index = col(receiver_col) % receivers_per_shard
    shard_size = lit(total_rows // num_shards) + (shard < total_rows % num_shards).cast(
        "long"
    )
    slot = (
        _first_slot(shard_size, receivers_per_shard, receiver_index)
        + row_number().over(receiver_window)
        - 1
    )
    sharded = with_receiver.withColumns({"shard": shard.cast("int"), "slot": slot})
    return sharded.drop(sender_col, receiver_col, rank_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet folder per shard under a new path. Each file is sorted by slot."""
    ordered = sharded.sortWithinPartitions("shard", "slot")
    even_writer(ordered).partitionBy("shard").parquet(path)


def assign_senders(
    df: DataFrame, keys: Sequence[str], num_senders: int, sender_col: str
) -> tuple[DataFrame, np.ndarray]:
    """Return `df` with each row's sender id in `sender_col`, and the row count per sender.

    Hashing cannot separate duplicate rows, so the rows of skewed senders are redistributed by input
    position. They are then materialized so that a retried task sees the assignment that was
    counted.
    """

    def assign_by_hash(rows: DataFrame, *cols: Column | str) -> DataFrame:
        return rows.withColumn(sender_col, pmod(xxhash64(*cols), lit(num_senders)))

    def count_by_sender(rows: DataFrame) -> np.ndarray:
        counts = dict(rows.groupBy(sender_col).count().collect())
        return np.array(
            [counts.get(sender_id, 0) for sender_id in range(num_senders)], np.int64
        )

    with_sender = assign_by_hash(df, *map(quoted, keys))
    sender_sizes = count_by_sender(with_sender)
    is_skewed = sender_sizes > SKEW_FACTOR * sender_sizes.mean()
    if not is_skewed.any():
        return with_sender, sender_sizes
    has_skewed_sender = col(sender_col).isin(np.flatnonzero(is_skewed).tolist())
    rebalanced = stash(
        assign_by_hash(
            with_sender.filter(has_skewed_sender), monotonically_increasing_id()
        )
    )
    return with_sender.filter(~has_skewed_sender).union(rebalanced), np.where(
        is_skewed, 0, sender_sizes
    ) + count_by_sender(rebalanced)


def even_sizes(total: int, num_parts: int) -> np.ndarray:
    """Split `total` into `num_parts` sizes that differ by at most one, largest first."""
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def sample_transfer_counts(
    sender_sizes: np.ndarray, receiver_sizes: np.ndarray, sender_id: int, seed: int
) -> np.ndarray:
    """Sample the number of rows that one sender transfers to each receiver.

    The sender range is repeatedly bisected, and one draw splits the receivers' capacity between the
    halves. Each draw is seeded by the range it splits, so all senders compute the same split.
    """
    low = 0
    high = len(sender_sizes)
    capacity = receiver_sizes
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed % 2**64, low, high])
        left_capacity = draw_hypergeometric(
            rng, capacity, int(sender_sizes[low:middle].sum())
        )
        if sender_id < middle:
            high, capacity = middle, left_capacity
        else:
            low, capacity = middle, capacity - left_capacity
    return capacity


def draw_hypergeometric(
    rng: np.random.Generator, population_counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw per-category counts from a multivariate hypergeometric distribution.

    NumPy's sampler is limited to a population of one billion. This one adds or removes items with
    binomial draws until the sample has the requested size. Each step treats all items alike, so
    every subset is equally likely.
    """
    sample_counts = np.zeros_like(population_counts)
    while deficit := sample_size - int(sample_counts.sum()):
        pool = population_counts - sample_counts if deficit > 0 else sample_counts
        sample_counts = sample_counts + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sample_counts


def _assign_receivers(
    sender_sizes: np.ndarray, receiver_sizes: np.ndarray, sender_id: int, seed: int
) -> np.ndarray:
    """Randomly assign each of a sender's rows to a receiver, according to its transfer counts."""
    receiver_ids = np.repeat(
        np.arange(len(receiver_sizes)),
        sample_transfer_counts(sender_sizes, receiver_sizes, sender_id, seed),
    )
    # A single-sender range is never split, so this seed is not reused by any matrix draw.
    return np.random.default_rng(
        [seed % 2**64, sender_id, sender_id + 1]
    ).permutation(receiver_ids)


def _first_slot(
    shard_size: Column, receivers_per_shard: int, receiver_index: Column
) -> Column:
    base_size = call_function("div", shard_size, lit(receivers_per_shard))
    return receiver_index * base_size + least(
        receiver_index, shard_size % receivers_per_shard
    )
