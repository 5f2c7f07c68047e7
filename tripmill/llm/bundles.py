"""Bit-packing of co-occurring shingles, so that one row can represent many of them.

An edit or phrase shared between documents is a run of shingles that occur in the same documents.
Such shingles get IDs that differ only in their lowest bits. Any set of them can then be encoded as
a bundle ID and a bit mask, and two sets intersect if and only if their masks overlap in a bundle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    count,
    expr,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tripmill.llm.arrays import find_in_sorted, run_starts
from tripmill.operators.joins import join_aggregates

# A bundle's mask is a long, with one bit per shingle.
SHINGLES_PER_BUNDLE = 64
ALL_BITS = -1

BUNDLES_TYPE = "array<struct<bundle: long, bits: long>>"

_SIGN_BIT = np.iinfo(np.int64).min


def explode_shingles(segments: DataFrame) -> DataFrame:
    """Explode `hashes` into rows of hash (`key`), position (`place`) and segment start (`first`)."""
    shingles = segments.select(
        "doc_id", "first", posexplode("hashes").alias("step", "key")
    )
    return shingles.selectExpr("key", "doc_id", "first", "first + step AS place")


def with_shingle_ids(segments: DataFrame) -> DataFrame:
    """Replace `hashes` with shingle IDs. Shingles unique to one document get negative IDs."""

    @arrow_udf("array<long>")
    def map_hashes_to_ids(hashes: pa.Array, keys: pa.Array, ids: pa.Array) -> pa.Array:
        def map_segment(
            values: np.ndarray, shared_keys: np.ndarray, shared_ids: np.ndarray
        ) -> np.ndarray:
            result = values | _SIGN_BIT
            if shared_keys is not None:
                found, indices = find_in_sorted(shared_keys, values)
                result[found] = shared_ids[indices]
            return result

        arrays = (
            column.to_numpy(zero_copy_only=False) for column in (hashes, keys, ids)
        )
        return pa.array(list(map(map_segment, *arrays)), pa.list_(pa.int64()))

    shingles = explode_shingles(segments)
    doc_hash = xxhash64("doc_id")
    # Shingles in the same documents take their addresses from one of those, so they can't collide.
    stats = shingles.groupBy("key").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        xxhash64(count("*"), bit_xor(doc_hash)).alias("holders"),
        F.min(shiftrightunsigned(doc_hash, 2) + col("place")).alias("address"),
    )
    bundle = xxhash64("holders", expr(f"address div {SHINGLES_PER_BUNDLE}"))
    shingle_id = (
        shiftrightunsigned(bundle, 7) * SHINGLES_PER_BUNDLE
        + col("address") % SHINGLES_PER_BUNDLE
    )
    with_ids = join_aggregates(
        shingles, stats.filter("shared").select("key", shingle_id.alias("name")), "key"
    )
    id_lookup = sort_array(collect_list(struct("key", "name"))).alias("known")
    by_segment = (
        with_ids.repartition("doc_id", "first")
        .groupBy("doc_id", "first")
        .agg(id_lookup)
    )
    joined = segments.join(by_segment.hint("merge"), ["doc_id", "first"], "left")
    shingle_ids = map_hashes_to_ids("hashes", "known.key", "known.name")
    return joined.withColumn("hashes", shingle_ids).select(segments.columns)


def bundled(names: pa.Array) -> pa.Array:
    """Pack shingle ID lists as `BUNDLES_TYPE`, dropping unshared shingles and preserving nulls."""
    rows = np.repeat(
        np.arange(len(names)), names.value_lengths().fill_null(0).to_numpy()
    )
    ids = names.flatten().to_numpy()
    rows, ids = rows[ids >= 0], ids[ids >= 0]
    bundles, bit_positions = np.divmod(
        ids[np.lexsort((ids, rows))], SHINGLES_PER_BUNDLE
    )
    starts = np.flatnonzero(run_starts(rows) | run_starts(bundles))
    masks = np.bitwise_or.reduceat(1 << bit_positions, starts)
    packed = pa.StructArray.from_arrays([bundles[starts], masks], ["bundle", "bits"])
    offsets = np.searchsorted(rows[starts], np.arange(len(names) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, packed, mask=names.is_null())
