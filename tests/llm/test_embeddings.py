import numpy as np

from tests.llm.support import brute_force_components
from tests.support import collect_sorted_rows
from tripmill.llm.embeddings import (
    CrossPolytopeHash,
    hadamard_transform,
    near_duplicate_vectors,
)
from tripmill.sources.datasets import create_literal_df

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.allclose(
        hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)) / np.sqrt(8)
    )


def test_lsh_tuned_for_a_billion_vectors_has_high_recall_and_no_false_positives():
    rng = np.random.default_rng(1)
    hasher = CrossPolytopeHash.tuned(48, 10**9, 0.95, miss_rate=0.01, probes=6, seed=0)
    vectors = l2_normalize(rng.normal(size=(400, 48)))
    buckets = hasher.buckets(vectors)
    neighbor_buckets = hasher.buckets(make_vectors_at_cosine(vectors, 0.95, rng))
    collisions = (buckets == neighbor_buckets[:, :, :1]) | (
        neighbor_buckets == buckets[:, :, :1]
    )
    assert (
        collisions.any(axis=(1, 2)).mean()
        > 0.97
        > collisions[:, :, 0].any(axis=1).mean()
    )
    assert len(np.unique(buckets)) == buckets.size


def test_near_duplicates_match_brute_force_with_small_blocks(spark):
    rng = np.random.default_rng(2)
    centers = l2_normalize(rng.normal(size=(200, 64)))
    dense_cluster = make_vectors_at_cosine(
        centers[[0] * 120], rng.uniform(0.96, 1, (120, 1)), rng
    )
    near, far = (
        make_vectors_at_cosine(centers[:100], cosine, rng)
        for cosine in (0.95001, 0.94999)
    )
    vectors = rng.permutation(
        np.vstack([centers, dense_cluster, near * 30, far, dense_cluster[[3] * 40]])
    )

    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = brute_force_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    vectors_df = create_literal_df(
        spark, enumerate(vectors.tolist()), SCHEMA
    ).selectExpr("*", "1 AS digest")
    assert collect_sorted_rows(
        near_duplicate_vectors(vectors_df, block_vectors=25)
    ) == [
        (vec_id, adjacency[vec_id].sum(), min_id, min_id == vec_id)
        for vec_id, min_id in components.items()
    ]


def test_dense_cluster_is_counted_without_enumerating_pairs(spark):
    embedding_expr = "transform(sequence(1, 16), axis -> axis + xxhash64(id, axis) / 1e20) AS embedding"
    result_df = near_duplicate_vectors(
        spark.range(20_000).selectExpr("id AS vec_id", embedding_expr)
    )
    assert collect_sorted_rows(
        result_df.groupBy("n_links", "component_id").count()
    ) == [(19_999, 0, 20_000)]


def test_degenerate_vectors_have_no_neighbors(spark):
    degenerate_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate([*degenerate_vectors, [1.0, 0.0, 0.0], [-1.0, 0.0]]),
        (None, [1.0, 0.0]),
    ]
    rows += [(-1, [1e300, 0.0]), (-2, [1e-300, 1e-302]), (-2, [1e-300, 1e-302])]
    actual = collect_sorted_rows(
        near_duplicate_vectors(create_literal_df(spark, rows, SCHEMA))
    )
    assert actual == [
        (-2, 1, -2, True),
        (-1, 1, -2, False),
        *((n, 0, n, True) for n in range(14)),
    ]
    assert near_duplicate_vectors(create_literal_df(spark, [], SCHEMA)).isEmpty()
