"""Count keys such as words across a corpus, and score texts by the counts of their keys.

Each text has hundreds of keys, too many to shuffle individually, and the count table grows with the
corpus, so it can't be broadcast. Instead, the table is sharded, and each block of texts exchanges
one message of deduplicated keys with each shard. A shard's messages are salted with a `lane`
column so that no task receives more than a few blocks' worth of keys.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tripmill.llm.arrays import Ragged, distinct, run_starts, sum_by_key
from tripmill.llm.words import chunk_text_batches
from tripmill.operators.unions import union_by_name

BLOCK_BYTES = 24 << 20
MIN_SHARDS = 31

# A counting task flushes its buffer once it exceeds this many keys.
_MAX_BUFFERED_KEYS = 1 << 21


@dataclass(frozen=True)
class KeyExtractor:
    """Extracts signed 64-bit keys from each row of a batch with a `text` column.

    Keys that differ only in their lowest `free_bits` bits belong to the same shard.
    """

    of: Callable[[pa.RecordBatch], Ragged]
    free_bits: int = 0

    def by_shard(
        self, keys: np.ndarray, num_shards: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the ID of each non-empty shard and the indices of its keys."""
        shard_ids = (keys >> self.free_bits) % num_shards
        order = np.argsort(shard_ids, kind="stable")
        for indices in np.split(order, np.flatnonzero(run_starts(shard_ids[order])))[
            1:
        ]:
            yield int(shard_ids[indices[0]]), indices


@dataclass(frozen=True)
class Lookup:
    """A materialized `count_keys` result and a function mapping it to values to sum per text.

    `answer(keys, counts, requested_keys)` receives one shard, sorted by key, and the keys to look
    up, which may be missing from the shard. It returns one array of values for each of `columns`.
    """

    keys: KeyExtractor
    counts: DataFrame
    answer: Callable[[np.ndarray, np.ndarray, np.ndarray], Sequence[np.ndarray]]
    columns: Sequence[str]


def estimate_num_blocks(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Estimate the number of blocks needed to hold the texts. Triggers a full scan."""
    total_bytes = texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[
        0
    ]
    return (total_bytes or 0) // block_bytes + 1


def choose_num_shards(num_blocks: int) -> int:
    """Choose at least one shard per block. The count is odd so every key bit affects the shard."""
    return max(num_blocks, MIN_SHARDS) | 1


def count_keys(texts: DataFrame, keys: KeyExtractor, num_blocks: int) -> DataFrame:
    """Return the `count` of each `key` in the texts, given their approximate number of blocks."""
    num_shards = choose_num_shards(num_blocks)

    def flush(buffer: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        unique_keys, counts = sum_by_key(*map(np.concatenate, zip(*buffer)))
        buffer.clear()
        for shard, indices in keys.by_shard(unique_keys, num_shards):
            yield _pack_record_batch(
                shard=shard, keys=unique_keys[indices], counts=counts[indices]
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunk_text_batches(batches):
            value_counts = pc.value_counts(keys.of(chunk).values).flatten()
            buffer.append([column.to_numpy() for column in value_counts])
            if sum(len(chunk_keys) for chunk_keys, _ in buffer) > _MAX_BUFFERED_KEYS:
                yield from flush(buffer)
        if buffer:
            yield from flush(buffer)

    def merge_counts(messages: pa.Table) -> pa.Table:
        merged = sum_by_key(_unpack(messages["keys"]), _unpack(messages["counts"]))
        return pa.table(list(merged), ["key", "count"])

    partial_counts = texts.mapInArrow(
        count_partition, "shard long, keys binary, counts binary"
    )
    # A retried task may batch its messages differently, but the totals per lane are the same.
    salted = partial_counts.withColumn(
        "lane", spark_partition_id() % _lanes(num_blocks)
    )
    merged = salted.groupBy("shard", "lane").applyInArrow(
        merge_counts, "key long, count long"
    )
    return merged.groupBy("key").agg(F.sum("count").alias("count"))


def with_shard(counts: DataFrame, keys: KeyExtractor, num_shards: int) -> DataFrame:
    """Add each key's `shard` to a count table."""
    return counts.withColumn(
        "shard", pmod(shiftright("key", keys.free_bits), lit(num_shards))
    )


def sum_over_texts(
    texts: DataFrame, lookups: Sequence[Lookup], num_blocks: int, num_shards: int
) -> DataFrame:
    """Return each row's `doc_id` with every lookup's values summed over the keys of its `text`."""
    extractors = [lookup.keys.of for lookup in lookups]
    widths = [len(lookup.columns) for lookup in lookups]
    column_names = [name for lookup in lookups for name in lookup.columns]

    def sum_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        columns = [block["doc_id"]]
        for lookup_id, (extract_keys, width) in enumerate(zip(extractors, widths)):
            lookup_responses = responses.filter(
                pc.equal(responses["lookup"], lookup_id)
            )
            index = pd.Index(_unpack(lookup_responses["keys"]))
            values = _unpack(lookup_responses["values"], np.float64).reshape(-1, width)
            chunks = chunk_text_batches(block.to_batches())
            sums = np.concatenate(
                [
                    _sum_values_by_row(extract_keys(chunk), index, values)
                    for chunk in chunks
                ]
            )
            columns.extend(sums.T.copy())
        return pa.table(columns, ["doc_id", *column_names])

    bucketed = texts.withColumn("block", pmod(xxhash64("doc_id"), lit(num_blocks)))
    responses = union_by_name(
        _lookup_values(
            bucketed.groupBy("block"), lookup, num_blocks, num_shards
        ).withColumn("lookup", lit(lookup_id))
        for lookup_id, lookup in enumerate(lookups)
    )
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in column_names)])
    return (
        bucketed.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(sum_block, schema)
    )


def _lookup_values(
    by_block: GroupedData, lookup: Lookup, num_blocks: int, num_shards: int
) -> DataFrame:
    """Look up the `values` of each block's distinct `keys`, with one row per block and shard."""
    extractor = lookup.keys
    compute_values = lookup.answer
    num_lanes = _lanes(num_blocks)
    request_schema = pa.schema(
        {"block": pa.int64(), "shard": pa.int64(), "keys": pa.binary()}
    )
    response_schema = pa.schema(
        {"block": pa.int64(), "keys": pa.binary(), "values": pa.binary()}
    )

    def build_requests(block: pa.Table) -> pa.Table:
        chunks = chunk_text_batches(block.to_batches())
        block_id = block["block"][0].as_py()
        requested_keys = distinct(
            np.concatenate([pd.unique(extractor.of(chunk).values) for chunk in chunks])
        )
        messages = (
            _pack_record_batch(
                block=block_id, shard=shard, keys=requested_keys[indices]
            )
            for shard, indices in extractor.by_shard(requested_keys, num_shards)
        )
        return pa.Table.from_batches(messages, request_schema)

    def build_responses(requests: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(requests):
            return response_schema.empty_table()
        requested_keys = distinct(_unpack(requests["keys"]))
        shard = shard.sort_by("key")
        columns = compute_values(
            shard["key"].to_numpy(), shard["count"].to_numpy(), requested_keys
        )
        values = np.column_stack(columns).astype(np.float64)
        keys_per_block = (
            np.frombuffer(packed_keys, np.int64)
            for packed_keys in requests["keys"].to_pylist()
        )
        packed_values = [
            values[np.searchsorted(requested_keys, block_keys)].tobytes()
            for block_keys in keys_per_block
        ]
        return pa.table(
            [requests["block"], requests["keys"], packed_values], schema=response_schema
        )

    requests = by_block.applyInArrow(
        build_requests, "block long, shard long, keys binary"
    )
    requests = requests.withColumn("lane", (col("block") % num_lanes).cast("int"))
    all_lanes = explode(sequence(lit(0), lit(num_lanes - 1)))
    replicated_counts = with_shard(lookup.counts, extractor, num_shards).withColumn(
        "lane", all_lanes
    )
    cogrouped = requests.groupBy("shard", "lane").cogroup(
        replicated_counts.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(
        build_responses, "block long, keys binary, values binary"
    )


def _lanes(num_blocks: int) -> int:
    """Return the number of lanes (salt values) per shard, about one per thousand blocks."""
    return num_blocks // 1024 + 1


def _pack_record_batch(**fields: int | np.ndarray) -> pa.RecordBatch:
    packed = (
        field if isinstance(field, int) else field.tobytes()
        for field in fields.values()
    )
    return pa.record_batch([[field] for field in packed], list(fields))


def _unpack(column: pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _sum_values_by_row(keys: Ragged, index: pd.Index, values: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(keys.sizes()), values.shape[1]))
    has_keys = keys.sizes() > 0
    key_values = values.take(index.get_indexer(keys.values), axis=0)
    sums[has_keys] = np.add.reduceat(key_values, keys.bounds[:-1][has_keys])
    return sums
