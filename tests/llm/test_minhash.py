import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_words,
    word_ngrams,
    brute_force_components,
    table_rows,
    text,
    words_of,
)
from tests.support import collect_sorted_rows
from tripmill.llm import candidates, minhash, queries


def brute_force_clusters(rows, threshold_percent):
    words_by_doc = {doc_id: words_of(content) for doc_id, content in rows}
    shingles = {
        doc_id: set(word_ngrams(words, min(len(words), 5))) - {()}
        for doc_id, words in words_by_doc.items()
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    clusters = brute_force_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), clusters[doc_id], clusters[doc_id] == doc_id)
        for doc_id, _ in rows
    )


def test_signature_uses_circular_shifts_and_estimates_jaccard_similarity():
    hasher = minhash.CirculantMinHash(2_000, seed=1)
    hashes = np.random.default_rng(0).integers(2**64, size=1_000, dtype=np.uint64)
    ranks = hasher.shifts[:, 0]
    indices = hasher.scatter[hashes >> 64 - minhash.UNIVERSE_BITS]
    assert hasher.signature(hashes)[1_999] == np.roll(ranks, -1_999)[indices].min()
    matches = hasher.signature(hashes[:850]) == hasher.signature(hashes[150:])
    assert matches.mean() == pytest.approx(0.7, abs=0.04)


def test_intersection_sizes_are_exact_across_chunks(monkeypatch):
    monkeypatch.setattr(candidates, "_MATRIX_CELLS", 30)
    sets = [
        set(random.Random(size).sample(range(60), size)) for size in (0, 1, 20, 35, 60)
    ]
    actual = candidates.pairwise_intersection_sizes(
        [np.array([*members], int) for members in sets]
    )
    assert actual.tolist() == [[len(left & right) for right in sets] for left in sets]


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        table_rows(sample_dir, "documents", "doc_id", "text"), 85
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_documents(spark, sample_dir))
        == expected
    )


def test_dense_clusters_chains_and_edge_cases_match_brute_force_with_small_blocks(
    spark,
):
    base = random_words(1, 120)
    chain = random_words(2, 400)
    long_doc = random_words(3, 120_000)
    rng = random.Random(4)
    texts = [
        *(
            text(replace_words(base, *rng.sample(range(120), rng.randint(0, 3))))
            for _ in range(90)
        ),
        *(
            text(chain[start : start + 104])
            for start in rng.sample(range(0, 280, 8), 35)
        ),
        # The first pair shares 17 of 20 shingles, exactly the threshold; the second falls below it with 16.
        *(
            text(random_words(seed, 24)[:size])
            for seed, size in [(5, 24), (5, 21), (6, 24), (6, 20)]
        ),
        *(
            text(long_doc),
            text(replace_words(long_doc, 7)),
            text(long_doc[:60_000], random_words(7, 60_000)),
        ),
        *(
            "a b",
            "A\tB",
            "b a",
            "É",
            "é",
            "z " * 9,
            "z " * 5,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ),
    ]
    rows = [(50 - i, content) for i, content in enumerate(texts)]
    rows += rows[:2]
    docs = documents(spark, [*rows, (None, text(base))]).selectExpr(
        "*", "1 AS id", "2 AS digest"
    )
    clusters_df = minhash.near_duplicate_clusters(
        docs, minhash.SimilarityConfig(0.85), block_documents=4
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(rows, 85)


def test_pages_sharing_a_template_are_distinguished_in_linear_time(spark, monkeypatch):
    template, row_counts = random_words(1, 100), []
    texts = [
        text(template, [f"page{page}"], random_words(page, 13))
        for page in range(2, 302)
    ]
    original_link_tiles = minhash._link_tiles

    def link_tiles_spy(tiled_df, *args):
        row_counts.append(tiled_df.count())
        return original_link_tiles(tiled_df, *args)

    monkeypatch.setattr(minhash, "_link_tiles", link_tiles_spy)
    clusters_df = minhash.near_duplicate_clusters(
        documents(spark, texts), block_documents=10
    )
    assert (
        clusters_df.filter("kept").count() == 300
        and row_counts[0] > 300
        and row_counts[1] == 0
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    original = text(random_words(1, 100))
    near_duplicate = text(replace_words(random_words(1, 100), 50))
    expected_rows = [(None, original), (1, original), (3, None), (4, None)]
    docs = documents(
        spark, [*expected_rows, (1, original), (2, near_duplicate)]
    ).selectExpr("7 AS kept", "*")
    assert collect_sorted_rows(minhash.drop_near_duplicates(docs)) == [
        (7, *row) for row in expected_rows
    ]
    assert minhash.drop_near_duplicates(docs.limit(0)).isEmpty()
