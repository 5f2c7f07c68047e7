"""Near-duplicate vector detection using multiprobe cross-polytope LSH.

A vector is rotated by three rounds of random sign flips and fast Hadamard transforms, then hashed
to the nearest signed axis. Several such hashes form a bucket key. Each vector probes its own bucket
and the next closest ones (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal
LSH for angular distance", 2015). Candidates are verified in double precision.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256
from math import ceil, log, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    posexplode,
    struct,
    when,
)

from tripmill.llm import candidates
from tripmill.llm.arrays import GOLDEN_GAMMA, mix64
from tripmill.llm.candidates import (
    all_block_ids,
    local_component_roots,
    pairwise_intersection_sizes,
    assign_block,
)
from tripmill.operators.joins import join_aggregates
from tripmill.sources.scratch import stash

VECTORS_PER_BLOCK = 512

# With this many buckets per vector in each table, most vectors never collide with an unrelated one.
BUCKETS_PER_VECTOR = 1_024

_MIN_AXES = 64
_TRIAL_PAIRS = 1_000
_CELLS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Cross-polytope LSH with `tables` hash tables and `probes` buckets probed per table.

    A key combines one hash per polytope, and `polytopes` lists the number of axes of each. The last
    may have fewer axes than the others, so that the bucket count can be any power of two.
    """

    dimension: int
    polytopes: tuple[int, ...]
    tables: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        dimension: int,
        num_vectors: int,
        threshold: float,
        miss_rate: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytopeHash":
        """Choose the bucket count for `num_vectors` and the table count for `miss_rate`.

        A pair's collision probability in one table depends only on its angle, and is estimated by
        simulating pairs at the threshold.
        """
        key_bits = ceil(log2(BUCKETS_PER_VECTOR * max(num_vectors, 1)))
        hash_bits = _padded_dimension(dimension).bit_length()
        polytopes = tuple(
            1 << min(remaining, hash_bits) - 1
            for remaining in range(key_bits, 0, -hash_bits)
        )
        hasher = cls(dimension, polytopes, 1, probes, seed)
        shape = 2, _TRIAL_PAIRS, _padded_dimension(dimension)
        left, orthogonal = _l2_normalize(np.random.default_rng(seed).normal(size=shape))
        orthogonal = _l2_normalize(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = threshold * left + sqrt(1 - threshold**2) * orthogonal
        left_keys = hasher.buckets(left)[:, 0]
        right_keys = hasher.buckets(right)[:, 0]
        collided = (
            (left_keys == right_keys[:, :1]) | (right_keys == left_keys[:, :1])
        ).any(axis=1)
        table_miss_rate = 1 - (collided.sum() + 1) / (_TRIAL_PAIRS + 2)
        return replace(hasher, tables=ceil(log(miss_rate) / log(table_miss_rate)))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by vector, table and probe. Probe 0 is the home bucket."""
        columns = np.zeros(
            (_padded_dimension(self.dimension), len(vectors)), np.float32
        )
        columns[: vectors.shape[1]] = vectors.T
        keys_by_table = [self._probe(columns, table) for table in range(self.tables)]
        return np.stack(keys_by_table, axis=1).view(np.int64)

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Find the lowest-cost probe keys by beam search, adding one polytope at a time."""
        rng = np.random.default_rng([self.seed, table])
        num_vectors = columns.shape[1]
        keys = np.full((num_vectors, 1), self.dimension << 32 | table, np.uint64)
        costs = np.zeros((num_vectors, 1), np.float32)
        for num_axes in self.polytopes:
            rotated = columns
            for signs in rng.choice(np.float32([-1, 1]), (3, len(columns), 1)):
                rotated = hadamard_transform(rotated * signs)
            axes = np.argsort(-np.abs(rotated[:num_axes].T), axis=1)[:, : self.probes]
            nearest = np.take_along_axis(rotated.T, axes, axis=1)
            vertices = (2 * axes + (nearest < 0)).astype(np.uint64)
            gaps = (np.abs(nearest[:, :1]) - np.abs(nearest)) ** 2
            keys = (keys[:, :, None] * GOLDEN_GAMMA + vertices[:, None, :]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :]).reshape(num_vectors, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = mix64(np.take_along_axis(keys, best, axis=1))
            costs = np.take_along_axis(costs, best, axis=1)
        return keys


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    length, num_columns = columns.shape
    for level in range(length.bit_length() - 1):
        halves = columns.reshape(-1, 2, num_columns << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(length, num_columns) / sqrt(length)


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    probes: int = 6,
    seed: int = 0,
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Cluster near duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per vector.

    Two `embedding`s are linked if their cosine similarity is at least `threshold`. A pair exactly at
    the threshold is missed with probability `miss_rate`, and pairs below it are never linked. Each
    connected component is identified by its smallest ID, and that vector is kept. Vectors that are
    null, empty or zero, or contain a null or infinite value, are never linked, nor are two vectors
    of different dimensions. Duplicate rows count once, rows with a null ID are dropped, and other
    columns are ignored.

    Exact duplicates and large, dense clusters are counted without pairwise comparison. Other
    candidates are compared in blocks of size `block_vectors`, which does not affect the result.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must be between 0 and 1")
    normalized = stash(_normalize_embeddings(vectors).dropDuplicates(["vec_id"]))
    by_digest = normalized.filter("digest IS NOT NULL").groupBy("digest")
    deduped = stash(
        by_digest.agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    )
    points = stash(
        deduped.drop("digest").join(
            normalized.selectExpr("vec_id AS id", "direction"), "id"
        )
    )
    num_vectors = deduped.count()

    def hash_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = {}
        for ids, matrix in _iter_matrices(batches):
            if (dimension := matrix.shape[1]) not in hashers:
                hashers[dimension] = CrossPolytopeHash.tuned(
                    dimension, num_vectors, threshold, miss_rate, probes, seed
                )
            buckets = hashers[dimension].buckets(matrix).reshape(len(ids), -1)
            yield pa.record_batch({"id": ids, "buckets": list(buckets)})

    hashed = stash(points.mapInArrow(hash_points, "id long, buckets array<long>"))
    entries = hashed.select("id", posexplode("buckets").alias("probe", "bucket"))
    entries = entries.withColumn("home", col("probe") % probes == 0)
    members = stash(candidates.candidate_groups(entries))
    links = stash(_verify_candidates(points, members, threshold, block_vectors))

    neighbour_counts = links.groupBy("id").agg(F.sum("neighbours").alias("neighbours"))
    clusters = deduped.join(neighbour_counts, "id", "left")
    clusters = clusters.join(candidates.resolve_components(links), "id", "left")
    component_id = coalesce("smallest", "id", "vec_id")
    return normalized.join(clusters, "digest", "left").select(
        "vec_id",
        expr("coalesce(copies - 1, 0) + coalesce(neighbours, 0) AS n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _padded_dimension(dimension: int) -> int:
    return max(1 << (dimension - 1).bit_length(), _MIN_AXES)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _normalize_embeddings(vectors: DataFrame) -> DataFrame:
    """Return each L2-normalized vector and its digest, or nulls if it can't be normalized."""

    def pack_unit_vector(embedding: pa.ListScalar) -> bytes | None:
        if not embedding.is_valid:
            return None
        values = embedding.values.to_numpy(zero_copy_only=False)
        max_abs = np.abs(values).max(initial=0)
        return (
            _l2_normalize(values / max_abs).tobytes() if 0 < max_abs < np.inf else None
        )

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = [
                pack_unit_vector(embedding) for embedding in batch["embedding"]
            ]
            digests = [
                packed and sha256(packed).digest()[:16] for packed in unit_vectors
            ]
            columns = (
                pa.array(column, pa.binary()) for column in (unit_vectors, digests)
            )
            yield pa.record_batch(
                [batch["vec_id"], *columns], ["vec_id", "direction", "digest"]
            )

    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    schema = "vec_id long, direction binary, digest binary"
    return typed.filter("vec_id IS NOT NULL").mapInArrow(normalize, schema)


def _iter_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield IDs and their unit vectors as small matrices, grouped by dimension."""
    for batch in batches:
        ids = batch["id"].to_numpy()
        unit_vectors = [
            np.frombuffer(packed) for packed in batch["direction"].to_pylist()
        ]
        dimensions = np.array([len(vector) for vector in unit_vectors])
        for dimension in np.unique(dimensions).tolist():
            indices = np.flatnonzero(dimensions == dimension)
            chunk_size = _CELLS_PER_BATCH // _padded_dimension(dimension) + 1
            for chunk in np.split(indices, range(chunk_size, len(indices), chunk_size)):
                yield ids[chunk], np.array([unit_vectors[index] for index in chunk])


def _assign_balls(
    points: DataFrame, members: DataFrame, threshold: float, size_limit: int
) -> DataFrame:
    """Return vectors within half the threshold angle of their largest oversized group's leader.

    The leader's ID is their `ball`. By the triangle inequality, all pairs in a ball are linked.
    """
    min_cosine = sqrt((1 + threshold) / 2) + 1e-9

    @arrow_udf("boolean")
    def is_in_ball(unit_vectors: pa.Array, centers: pa.Array) -> pa.Array:
        pairs = zip(unit_vectors.to_pylist(), centers.to_pylist())
        cosines = np.array(
            [np.frombuffer(vector) @ np.frombuffer(center) for vector, center in pairs]
        )
        return pa.array(cosines >= min_cosine)

    large_groups = members.groupBy("group").count().filter(col("count") > size_limit)
    largest_group = F.max(struct("count", "group"))["group"].alias("ball")
    assigned = (
        join_aggregates(members, large_groups, "group")
        .groupBy("id")
        .agg(largest_group)
        .join(points, "id")
    )
    with_centers = assigned.join(
        points.selectExpr("id AS ball", "direction AS center"), "ball"
    )
    flagged = with_centers.select(
        "id", "ball", "copies", is_in_ball("direction", "center").alias("close")
    )
    return stash(flagged).filter("close")


def _verify_candidates(
    points: DataFrame, members: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Return each linked `id` with its component `root` and `neighbours` count, per tile.

    A pair within one ball is counted there. Any other pair is counted in one tile of its first
    shared group. Members of the leader's ball go in a group's last blocks, which are never compared
    with each other.
    """
    schema = pa.schema({"id": pa.int64(), "root": pa.int64(), "neighbours": pa.int64()})
    empty_result = schema.empty_table()

    def verify_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        group, low_block, high_block = (part.as_py() for part in key)
        matrix = np.frombuffer(b"".join(tile["direction"].to_pylist())).reshape(
            len(tile), -1
        )
        adjacency = np.triu(matrix @ matrix.T >= threshold, 1)
        if not adjacency.any():
            return empty_result
        ids, blocks, copies = (
            tile[name].to_numpy() for name in ("id", "block", "copies")
        )
        if low_block != high_block:
            adjacency &= blocks[:, None] != blocks
        balls = (
            tile["ball"]
            .combine_chunks()
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
        )
        adjacency &= (balls[:, None] != balls) | (balls < 0)
        adjacency &= (
            pairwise_intersection_sizes(
                [groups[groups < group] for groups in tile["groups"].to_numpy()]
            )
            == 0
        )
        order = np.argsort(ids)
        ids = ids[order]
        adjacency = (adjacency | adjacency.T)[np.ix_(order, order)]
        result = pa.table(
            [ids, ids[local_component_roots(adjacency)], adjacency @ copies[order]],
            schema=schema,
        )
        return result.filter(adjacency.any(axis=1))

    balls = _assign_balls(points, members, threshold, block_vectors)
    totals = balls.groupBy("ball").agg(
        F.min("id").alias("root"), F.sum("copies").alias("total")
    )
    ball_links = join_aggregates(balls, totals, "ball").selectExpr(
        "id", "root", "total - copies"
    )

    flagged_members = stash(
        members.join(balls.select("id", "ball"), "id", "left")
        .join(balls.selectExpr("id AS group", "ball AS own_ball"), "group", "left")
        .selectExpr("group", "id", "ball", "(ball = own_ball) IS TRUE AS core")
    )
    block_counts = flagged_members.groupBy("group").agg(
        expr(f"int(ceil(count_if(NOT core) / {block_vectors})) AS rim_blocks"),
        expr(f"int(ceil(count_if(core) / {block_vectors})) AS core_blocks"),
    )
    is_core = col("core")
    core_block = col("rim_blocks") + assign_block("core_blocks")
    partner_blocks = when(is_core, all_block_ids("rim_blocks")).otherwise(
        all_block_ids("blocks")
    )
    tile_members = (
        join_aggregates(flagged_members, block_counts.filter("rim_blocks > 0"), "group")
        .withColumn("blocks", col("rim_blocks") + col("core_blocks"))
        .withColumn(
            "block", when(is_core, core_block).otherwise(assign_block("rim_blocks"))
        )
        .select(
            "group", "id", "ball", "block", explode(partner_blocks).alias("partner")
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    groups = members.groupBy("id").agg(collect_list("group").alias("groups"))
    tiles = tile_members.join(points.join(groups, "id"), "id").groupBy(
        "group", "low", "high"
    )
    return tiles.applyInArrow(verify_tile, "id long, root long, neighbours long").union(
        ball_links
    )
