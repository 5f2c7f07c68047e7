"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

The first permutation shuffles a document's shingles. The second, circularly shifted by one position
per coordinate, generates the full signature (Li and Li, "C-MinHash: improving minwise hashing with
circulant permutation", 2022). All hash values for a shingle are therefore one slice of one table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256
from math import ceil, log

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from tripmill.functions import quoted
from tripmill.llm import candidates
from tripmill.llm.arrays import GOLDEN_GAMMA, Ragged, distinct, find_in_sorted, mix64
from tripmill.llm.candidates import (
    all_block_ids,
    local_component_roots,
    pairwise_intersection_sizes,
    assign_block,
)
from tripmill.llm.tallies import (
    KeyExtractor,
    Lookup,
    estimate_num_blocks,
    choose_num_shards,
    sum_over_texts,
    count_keys,
)
from tripmill.llm.words import select_texts_with_id, shingles, chunk_text_batches
from tripmill.operators.joins import broadcast_if_small, join_aggregates
from tripmill.sources.scratch import stash

# Number of shingle hash bits used by the permutations. Verification uses all 64.
UNIVERSE_BITS = 21

# Approximate block size limits in documents and shingles; whichever is reached first applies.
DOCUMENTS_PER_BLOCK = 512
BLOCK_SHINGLES = 1 << 19

_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets have Jaccard similarity >= `threshold`.

    The number of bands is chosen so that a pair exactly at the threshold shares no bucket with
    probability at most `miss_rate`. The false negative rate is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_rows
        return ceil(log(self.miss_rate) / log(band_miss_prob)) if band_miss_prob else 1

    def reached(self, intersection, union):
        """Check the threshold using integer arithmetic, so a pair exactly at the threshold matches."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * ratio.denominator >= union * ratio.numerator


class CirculantMinHash:
    """Compute MinHash signatures of `length` coordinates from two permutations."""

    def __init__(self, length: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.scatter, ranks = (
            rng.permutation(1 << UNIVERSE_BITS).astype("i4") for _ in "12"
        )
        self.shifts = sliding_window_view(
            np.concatenate([ranks, ranks[: length - 1]]), length
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        indices = self.scatter[hashes >> (64 - UNIVERSE_BITS)]
        min_ranks = np.full(self.shifts.shape[1], 1 << UNIVERSE_BITS, np.int32)
        for start in range(0, len(indices), _SHINGLES_PER_BATCH):
            ranks = self.shifts[indices[start : start + _SHINGLES_PER_BATCH]]
            np.minimum(min_ranks, ranks.min(axis=0), out=min_ranks)
        return min_ranks


def near_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per document.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A text shorter than the shingle
    length forms a single shingle. A null or blank text has no shingles and matches nothing.
    `component_id` is the smallest ID in the connected component, and that document is kept. Every
    match is verified on the full shingle sets. Duplicate rows are preserved, rows with a null ID
    are dropped, and other columns are ignored. `block_documents` limits task size and does not
    affect the result.
    """
    texts = select_texts_with_id(docs)
    sketches = stash(_compute_sketches(texts, similarity))
    # Compare identical shingle sets only once, using the smallest document ID as the representative.
    representatives = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"))
    )
    representatives = stash(representatives)
    # Skip sets so small that one extra shingle fails the threshold; they only match exact duplicates.
    comparable = sketches.filter(
        similarity.reached(col("n_shingles"), col("n_shingles") + 1)
    )
    distinct_sets = comparable.withColumnRenamed("doc_id", "id").join(
        representatives, "id", "left_semi"
    )
    bucket_entries = distinct_sets.selectExpr(
        "id", "explode(buckets) AS bucket", "true AS home"
    )
    members = stash(candidates.candidate_groups(bucket_entries))
    edges = _verify_candidates(texts, members, similarity, block_documents)

    clusters = representatives.join(candidates.resolve_components(edges), "id", "left")
    component_id = coalesce("smallest", "id", "doc_id")
    return sketches.join(clusters, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster from `near_duplicate_clusters`, with its columns unchanged.

    Rows that share an ID are deduplicated. All rows with a null ID are kept.
    """
    grouped_by_id = near_duplicate_clusters(docs, similarity).groupBy("doc_id")
    doc_stats = grouped_by_id.agg(F.max("kept").alias("kept"), count("*").alias("rows"))
    duplicates = stash(doc_stats.filter("NOT kept OR rows > 1"))
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_docs = docs.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(repeated_docs.dropDuplicates(["doc_id"]))
    return deduplicated.select(*map(quoted, docs.columns))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle set size, set digest and LSH bucket for each band."""
    bands = similarity.bands
    band_rows = similarity.band_rows

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = None
        for chunk in chunk_text_batches(batches):
            hasher = hasher or CirculantMinHash(bands * band_rows, similarity.seed)
            sets = _shingle_sets(chunk, similarity)
            signatures = np.array(
                [hasher.signature(shingle_set) for shingle_set in sets], np.uint64
            )
            buckets = np.arange(bands, dtype=np.uint64)
            for coordinates in np.split(signatures, band_rows, axis=1):
                buckets = mix64(buckets * GOLDEN_GAMMA + coordinates)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(shingle_set) for shingle_set in sets],
                    "digest": [
                        sha256(shingle_set).digest()[:16] for shingle_set in sets
                    ],
                    "buckets": list(buckets.view(np.int64)),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _shingle_sets(
    chunk: pa.RecordBatch, similarity: SimilarityConfig
) -> list[np.ndarray]:
    return [
        distinct(row)
        for row in shingles(chunk["text"], similarity.shingle_words).rows()
    ]


def _verify_candidates(
    texts: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
) -> DataFrame:
    """Return (`id`, `root`) edges that connect all matching documents within each candidate group.

    The first pass compares documents within each block and against the group leader, which resolves
    large groups of near-duplicates in linear time. Documents not yet connected to the leader are
    then compared with all other blocks, unless they have too many unique shingles to match anything
    (for example, pages that only share a template).
    """

    def serialize_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            sets = _shingle_sets(chunk, similarity)
            serialized = [row.tobytes() for row in sets]
            sizes = [len(row) for row in sets]
            yield pa.record_batch(
                {"id": chunk["doc_id"], "shingles": serialized, "size": sizes}
            )

    candidate_ids = stash(members.select(col("id").alias("doc_id")).distinct())
    candidate_texts = texts.join(
        broadcast_if_small(candidate_ids), "doc_id", "left_semi"
    )
    sets = stash(
        candidate_texts.mapInArrow(
            serialize_shingle_sets, "id long, shingles binary, size long"
        )
    )
    block_fraction = greatest(col("size") / BLOCK_SHINGLES, lit(1 / block_documents))
    block_counts = stash(
        candidates.block_counts(
            members.join(sets.drop("shingles"), "id"), block_fraction
        )
    )
    members = members.join(block_counts, "group")

    is_leader = col("id") == col("group")
    tile_ids = when(is_leader, all_block_ids("blocks")).otherwise(
        array(assign_block("blocks"))
    )
    edges = _link_tiles(members.withColumn("tile", explode(tile_ids)), sets, similarity)

    unmatched = stash(
        edges.filter("root != group").join(block_counts.filter("blocks > 1"), "group")
    )
    if unmatched.isEmpty():
        return edges
    pending_members = members.join(stash(unmatched.select("group").distinct()), "group")
    pending_ids = broadcast_if_small(stash(pending_members.select("id").distinct()))
    sets = stash(sets.join(pending_ids, "id", "left_semi"))
    members = _prune_by_upper_bound(pending_members, sets, similarity)
    unmatched = unmatched.join(members, ["group", "id"], "left_semi")
    unmatched_block_counts = stash(
        candidates.block_counts(unmatched, block_fraction, "parties")
    )
    replicated_unmatched = unmatched.join(unmatched_block_counts, "group").select(
        "group", "id", explode(all_block_ids("blocks")), assign_block("parties")
    )
    replicated_members = members.join(unmatched_block_counts, "group").select(
        "group", "id", assign_block("blocks"), explode(all_block_ids("parties"))
    )
    tile_assignments = replicated_unmatched.union(replicated_members).toDF(
        "group", "id", "block", "party"
    )
    tiled = tile_assignments.withColumn(
        "tile", expr("shiftleft(bigint(block), 32) + party")
    )
    return edges.union(_link_tiles(tiled, sets, similarity))


def _prune_by_upper_bound(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that could reach the threshold if one document shared all their non-unique shingles."""

    def deserialize_shingle_sets(chunk: pa.RecordBatch) -> Ragged:
        serialized = chunk["text"].to_pylist()
        offsets = np.cumsum([0, *map(len, serialized)]) // 8
        return Ragged(np.frombuffer(b"".join(serialized), np.int64), offsets)

    def flag_shared(
        keys: np.ndarray, counts: np.ndarray, query_keys: np.ndarray
    ) -> list[np.ndarray]:
        return [find_in_sorted(keys, query_keys)[0], np.ones(len(query_keys))]

    serialized = sets.selectExpr("id AS doc_id", "shingles AS text")
    num_blocks = estimate_num_blocks(serialized)
    shared_shingles = stash(
        count_keys(
            serialized, KeyExtractor(deserialize_shingle_sets), num_blocks
        ).filter("count > 1")
    )
    lookup = Lookup(
        KeyExtractor(deserialize_shingle_sets),
        shared_shingles,
        flag_shared,
        ["shared", "size"],
    )
    doc_totals = sum_over_texts(
        serialized, [lookup], num_blocks, choose_num_shards(num_blocks)
    ).toDF("id", "shared", "size")
    shared, size = col("shared"), col("size")
    eligible = stash(
        members.join(doc_totals.filter(similarity.reached(shared, size)), "id")
    )
    # Any match is at least as large as the group's smallest eligible set, which raises the union's lower bound.
    min_sizes = eligible.groupBy("group").agg(F.min(size).alias("smallest"))
    min_union = size + greatest("smallest", shared) - shared
    return join_aggregates(eligible, min_sizes, "group").filter(
        similarity.reached(shared, min_union)
    )


def _link_tiles(
    placed: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find each member's component root per tile: the group leader if connected, else the smallest ID."""

    def find_tile_roots(tile: pa.Table) -> pa.Table:
        leader_id = tile["group"][0].as_py()
        shingles_by_id = dict(zip(tile["id"].to_pylist(), tile["shingles"].to_pylist()))
        ids = np.array(
            sorted(shingles_by_id, key=lambda doc_id: (doc_id != leader_id, doc_id))
        )
        intersections = pairwise_intersection_sizes(
            [np.frombuffer(shingles_by_id[doc_id], np.uint64) for doc_id in ids]
        )
        sizes = intersections.diagonal().copy()
        roots = ids[
            local_component_roots(
                similarity.reached(
                    intersections, sizes[:, None] + sizes - intersections
                )
            )
        ]
        groups = np.full(len(ids), leader_id)
        return pa.table({"group": groups, "id": ids, "root": roots, "size": sizes})

    # Use a sort-merge join: both sides grow with the corpus, so neither should be broadcast.
    tiles = placed.select("group", "tile", "id").join(
        sets.drop("size").hint("merge"), "id"
    )
    schema = "group long, id long, root long, size long"
    return stash(tiles.groupBy("group", "tile").applyInArrow(find_tile_roots, schema))
