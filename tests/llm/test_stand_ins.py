import random
from collections import defaultdict

from tests.support import collect_sorted_rows
from tripmill.llm.passages import _tiled_pairs
from tripmill.llm.stand_ins import PruningConfig, prune_groups
from tripmill.sources.datasets import create_literal_df

PRUNING_CONFIG = PruningConfig(
    reach=45, drift=16, safe_gap=5, widest_gap=6, early=8, crowd=40
)


def collect_candidate_partners(spark, shingles):
    """Map each doc_id to {earlier candidate ID: is_representative}. Every document must contain shingle 0."""
    windows_df = spark.createDataFrame(
        [(7, doc_id, hashes.index(0), 0, 0) for doc_id, hashes in enumerate(shingles)],
        "key long, doc_id long, center int, first int, last int",
    )
    spans_df = spark.createDataFrame(
        [
            (doc_id, 0, len(hashes) - 1, hashes)
            for doc_id, hashes in enumerate(shingles)
        ],
        "doc_id long, first int, last int, hashes array<long>",
    )
    probes_df, sources_df = prune_groups(
        windows_df, windows_df, spans_df, PRUNING_CONFIG
    )
    pairs_df = probes_df.join(
        sources_df.selectExpr("group", "doc_id AS source", "stands_in"), "group"
    )
    candidates = defaultdict(dict)
    for doc_id, source_id, is_representative in collect_sorted_rows(
        pairs_df, "doc_id", "source", "stands_in"
    ):
        if source_id < doc_id:
            candidates[doc_id][source_id] = is_representative or candidates[doc_id].get(
                source_id, False
            )
    return candidates


def test_probe_is_paired_with_each_earlier_window_or_a_covering_representative(
    spark, monkeypatch
):
    # Force multiple blocks so that their combined output is pruned again.
    monkeypatch.setattr("tripmill.llm.stand_ins.BLOCK_SHINGLES", 10_000)
    rng, shingles = random.Random(1), []
    for _ in range(600):
        hashes = list(range(46))
        for pos in rng.sample(range(1, 42), rng.choice([1, 2, 2, 3])):
            base_hash = 1_000 * (pos + 50 * rng.randrange(20))
            hashes[pos : pos + 5] = range(base_hash, base_hash + rng.choice([4, 5, 6]))
        shingles.append(hashes if rng.random() > 0.05 else list(range(46)))
    candidates = collect_candidate_partners(spark, shingles)
    shingle_sets = [set(hashes) for hashes in shingles]
    for doc_id, hashes in enumerate(shingle_sets):
        representatives = [
            source_id
            for source_id, is_representative in candidates[doc_id].items()
            if is_representative
        ]
        for pruned_id in set(range(doc_id)) - set(candidates[doc_id]):
            shared = hashes & shingle_sets[pruned_id]
            assert any(
                source_id < pruned_id and shared <= shingle_sets[source_id]
                for source_id in representatives
            )
    assert sum(map(len, candidates.values())) < 60 * len(shingles)


def test_window_with_wider_gap_is_not_a_representative(spark):
    def make_shingles(doc_id, gap):
        return [
            *range(20),
            *range(1_000 * (doc_id + 1), 1_000 * (doc_id + 1) + gap),
            *range(20, 41),
        ]

    candidates = collect_candidate_partners(
        spark, [make_shingles(i, 9 if i < 80 else 5) for i in range(100)]
    )
    assert set(candidates[99]) == {*range(PRUNING_CONFIG.early), 80}


def test_window_emits_one_row_per_shared_phrase_not_per_shingle(spark, monkeypatch):
    monkeypatch.setattr("tripmill.llm.stand_ins.BLOCK_SHINGLES", 10_000)

    def make_phrase(phrase_id, length):
        return list(range(1_000 * phrase_id, 1_000 * phrase_id + length))

    # Each document has a phrase shared with one other, then one shared by all, then a unique one.
    n_docs = 300
    shingles = [
        make_phrase(1 + i // 2, 20) + make_phrase(0, 20) + make_phrase(n_docs + i, 20)
        for i in range(n_docs)
    ]
    spans_df = create_literal_df(
        spark,
        [(doc_id, 0, 59, hashes) for doc_id, hashes in enumerate(shingles)],
        "doc_id long, first int, last int, hashes array<long>",
    )
    windows_df = create_literal_df(
        spark,
        [(7, doc_id, 20, 0, 0) for doc_id in range(n_docs)],
        "key long, doc_id long, center int, first int, last int",
    )
    probes_df, sources_df = prune_groups(
        windows_df, windows_df, spans_df, PRUNING_CONFIG
    )
    assert probes_df.count() <= 3 * n_docs and sources_df.count() <= 2 * n_docs
    pairs = set(
        collect_sorted_rows(_tiled_pairs(probes_df, sources_df), "doc_id", "source_id")
    )
    assert {(doc_id + 1, doc_id) for doc_id in range(0, n_docs, 2)} <= pairs


def test_windows_with_disjoint_bitmasks_are_not_paired(spark):
    windows_df = create_literal_df(
        spark,
        [
            (7, bits, 7, doc_id, 0, 0, 0, False)
            for doc_id, bits in enumerate([0b0011, 0b1100, 0b0110])
        ],
        "group long, bits long, key long, doc_id long, center int, first int, last int, "
        "stands_in boolean",
    )
    assert collect_sorted_rows(
        _tiled_pairs(windows_df, windows_df), "doc_id", "source_id"
    ) == [(2, 0), (2, 1)]
