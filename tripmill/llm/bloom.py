"""A blocked Bloom filter, built and probed using only SQL expressions.

All bits of a key lie in one 64-bit block, so a probe is one array access and one comparison (Putze,
Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tripmill.sources.scratch import stash

# These settings give a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 3
BITS_PER_KEY = 7

# Cap the filter at 32 MB, since it is sent to every task. Overfilling it raises false positives.
MAX_BLOCKS = 1 << 22


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored in `blocks`, one materialized row with an array of `size` blocks."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloomFilter":
        """Build a filter over the `key` column. `df` is scanned twice, so materialize it first."""
        size = min(df.count() // KEYS_PER_BLOCK + 1, max_blocks)
        key_masks = df.select(
            _block_index(col(key), size).alias("id"), _bit_mask(col(key)).alias("bits")
        )
        empty_blocks = df.sparkSession.range(size).withColumn(
            "bits", lit(0).cast("long")
        )
        blocks = (
            key_masks.union(empty_blocks)
            .groupBy("id")
            .agg(bit_or("bits").alias("bits"))
        )
        sorted_blocks = sort_array(collect_list(struct("id", "bits")))["bits"]
        return cls(stash(blocks.agg(sorted_blocks.alias("blocks"))), size)

    def might_contain(self, key: Column) -> Column:
        """Test membership, with rare false positives and no false negatives. Never returns null."""
        block = self.blocks.scalar()[_block_index(key, self.size)]
        return _bit_mask(key).bitwiseAND(bitwise_not(block)).eqNullSafe(0)


def _block_index(key: Column, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks)).cast("int")


def _bit_mask(key: Column) -> Column:
    key_hash = xxhash64(lit(1), key)
    one = lit(1).cast("long")
    positions = (
        shiftright(key_hash, 6 * index).bitwiseAND(63) for index in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
