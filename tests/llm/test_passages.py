import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_words,
    word_ngrams,
    table_rows,
    text,
    words_of,
)
from tests.support import collect_sorted_rows
from tripmill.llm import queries
from tripmill.llm.alignment import similar_spans
from tripmill.llm.arrays import Ragged
from tripmill.llm.compact_windows import compact_windows
from tripmill.llm.passages import (
    BATCH_BYTES,
    _tiled_pairs,
    remove_passages,
    find_duplicate_passages,
)
from tripmill.sources.scratch import stash


def assert_sound_and_complete(passages, rows):
    """Assert that reported Jaccard similarities are correct and every exact 50-word repeat is within a passage."""
    words = {doc_id: words_of(content) for doc_id, content in sorted(rows)}
    spans = defaultdict(list)
    for doc_id, start, end, source_id, source_start, source_end, similarity in passages:
        shingles = set(word_ngrams(words[doc_id][start:end], 5))
        source_shingles = set(word_ngrams(words[source_id][source_start:source_end], 5))
        assert source_id < doc_id and start + 50 <= end <= len(words[doc_id])
        assert (
            0.8
            <= similarity
            == pytest.approx(
                len(shingles & source_shingles) / len(shingles | source_shingles)
            )
        )
        spans[doc_id].append((start, end))
    first_seen = {}
    for doc_id, doc_words in words.items():
        for pos, ngram in enumerate(word_ngrams(doc_words, 50)):
            if first_seen.setdefault(hash(ngram), doc_id) < doc_id:
                assert any(start <= pos <= end - 50 for start, end in spans[doc_id]), (
                    doc_id,
                    pos,
                )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 4), max_size=25), max_size=3), st.integers(1, 5)
)
def test_compact_windows_are_cartesian_tree_nodes_meeting_min_width(rows, width):
    values = sum(rows, [])
    offsets = np.cumsum([0, *map(len, rows)])

    def build_nodes(start, end):
        if end - start < width:
            return []
        center = min(range(start, end), key=values.__getitem__)
        return [
            *build_nodes(start, center),
            (center, start, end - 1),
            *build_nodes(center + 1, end),
        ]

    actual = compact_windows(Ragged(np.array(values, np.uint64) << 32, offsets), width)
    assert sorted(zip(*actual)) == [
        node for span in zip(offsets, offsets[1:]) for node in build_nodes(*span)
    ]


def test_sample_has_no_false_positives_or_missed_passages(spark, sample_dir):
    passages = collect_sorted_rows(queries.shared_passages(spark, sample_dir))
    assert_sound_and_complete(
        passages, table_rows(sample_dir, "documents", "doc_id", "text")
    )


def test_detects_and_removes_injected_passages(spark):
    shared = random_words(1, 150)
    masked = random_words(2, 50)
    long_doc = random_words(3, 100_000)
    texts = [
        text(random_words(4, 30), shared, random_words(5, 30)),
        text(random_words(6, 7), shared[:50], random_words(7, 9))
        .upper()
        .replace("É", "é"),
        text(random_words(8, 7), shared[:49], random_words(9, 9)),
        text(
            replace_words(shared, 35)[:80],
            ["inserted"],
            replace_words(shared, 125)[80:],
        ),
        # Every fragment of the masked passage occurs earlier, so no window pairs the two documents containing it.
        *(
            text(
                random_words(f"a{i}", 40), masked[i : i + 30], random_words(f"b{i}", 40)
            )
            for i in range(21)
        ),
        *(text(random_words(seed, 10), masked) for seed in (10, 11)),
        *(
            text(long_doc),
            text(random_words(12, 3), long_doc[-60:]),
            text(random_words(13, 60) * 3),
        ),
        *("la " * 3_000, "la " * 70, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS),
    ]
    docs = documents(spark, [*texts, (1, texts[1]), (None, texts[0])])
    docs = docs.selectExpr("*", "1 AS _spans")
    passages_df = stash(find_duplicate_passages(docs))
    passages = collect_sorted_rows(passages_df)
    assert_sound_and_complete(passages, enumerate(texts))
    assert [row[:6] for row in passages if row[0] < 30] == [
        (1, 7, 57, 0, 30, 80),
        (3, 0, 151, 0, 30, 180),
        (26, 10, 60, 25, 10, 60),
        (28, 3, 63, 27, 99_940, 100_000),
    ]

    cleaned_df = remove_passages(docs, passages_df)
    cleaned_texts = dict(collect_sorted_rows(cleaned_df, "doc_id", "text"))
    assert words_of(cleaned_texts[1]) == words_of(
        text(random_words(6, 7), random_words(7, 9))
    )
    assert (
        cleaned_texts[3] == cleaned_texts[31] == ""
        and cleaned_df.columns == docs.columns
    )
    assert all(
        cleaned_texts[doc_id] == texts[doc_id]
        for doc_id in {*range(len(texts))} - {1, 3, 26, 28, 31}
    )


@pytest.mark.parametrize("holders", [1, 40], ids=["rare", "common"])
def test_detects_near_duplicate_whose_fragments_occur_earlier(spark, holders):
    masked = random_words(2, 80)
    edited = replace_words(masked, 40)
    # Every MinHash value first occurs in a fragment. Common fragments fill more than one block of a tile.
    texts = [
        text(
            random_words(f"a{i}-{copy}", 40),
            masked[i : i + 30],
            random_words(f"b{i}-{copy}", 40),
        )
        for copy in range(holders)
        for i in range(51)
    ]
    source_id = len(texts)
    texts += [
        text(random_words(10, 10), masked),
        text(random_words(11, 20), edited),
        text(edited),
    ]
    passages = collect_sorted_rows(find_duplicate_passages(documents(spark, texts)))
    assert_sound_and_complete(passages, enumerate(texts))
    assert [row[:6] for row in passages] == [
        (source_id + 1, 20, 100, source_id, 10, 90),
        (source_id + 2, 0, 80, source_id + 1, 20, 100),
    ]


def test_avoids_all_pairs_comparison_for_many_near_duplicates(spark, monkeypatch):
    pairs_per_probe = []

    def tiled_pairs_spy(probes_df, sources_df):
        pairs_df = _tiled_pairs(probes_df, sources_df)
        distinct_probes_df = probes_df.select("key", "doc_id", "center").distinct()
        pairs_per_probe.append(pairs_df.count() / distinct_probes_df.count())
        return pairs_df

    monkeypatch.setattr("tripmill.llm.passages._tiled_pairs", tiled_pairs_spy)
    base = random_words(1, 150)
    sample = random.Random(2).sample
    edit_positions = [sample(range(150), 4) for _ in range(1_000)]
    copies = [
        [f"edit{doc_id}" if pos in positions else word for pos, word in enumerate(base)]
        for doc_id, positions in enumerate(edit_positions)
    ]
    # The original isn't among the earliest documents, and only the last two copies share their edits.
    copies[20] = base
    source_words = replace_words(base, *range(5, 150, 14))
    texts = [
        *map(text, copies),
        text(source_words),
        text(replace_words(source_words, 40, 96)),
    ]
    passages = collect_sorted_rows(find_duplicate_passages(documents(spark, texts)))
    assert_sound_and_complete(passages, enumerate(texts))
    last_doc_matches = {
        (pos, row[3])
        for row in passages
        if row[0] == 1_001
        for pos in range(row[1], row[2])
    }
    assert last_doc_matches == {(pos, 1_000) for pos in range(150)}
    assert max(pairs_per_probe) < len(copies) / 10


def test_long_candidates_are_verified_in_batches_of_bounded_size(spark, monkeypatch):
    def similar_spans_with_size_check(targets, sources, *args):
        if targets.values.nbytes + sources.values.nbytes > 1.5 * BATCH_BYTES:
            raise MemoryError("too large a batch")
        return similar_spans(targets, sources, *args)

    monkeypatch.setattr(
        "tripmill.llm.passages.similar_spans", similar_spans_with_size_check
    )
    docs = documents(spark, [text(random_words(1, 20_000))] * 120)
    original_conf = spark.conf.getAll
    expected = [(doc_id, 0, 20_000, 0, 0, 20_000, 1.0) for doc_id in range(1, 120)]
    assert collect_sorted_rows(find_duplicate_passages(docs)) == expected
    assert spark.conf.getAll == original_conf


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.tuples(*[st.lists(st.integers(0, 6), max_size=20)] * 2), max_size=5))
def test_pairs_in_a_batch_are_aligned_independently(pairs):
    def find_spans(batch):
        sides = [[pair[side] for pair in batch] for side in (0, 1)]
        ragged = (
            Ragged(np.array(sum(s, []), int), np.cumsum([0, *map(len, s)]))
            for s in sides
        )
        return sorted(
            zip(*similar_spans(*ragged, width=4, min_shared=3, threshold=0.6))
        )

    actual = find_spans(pairs)
    assert actual == [
        (i, *span[1:]) for i, pair in enumerate(pairs) for span in find_spans([pair])
    ]
    for i, first, last, source_first, source_last, similarity, _ in actual:
        target = set(pairs[i][0][first : last + 1])
        source = set(pairs[i][1][source_first : source_last + 1])
        assert 0.6 <= similarity == len(target & source) / len(target | source)


def test_span_below_threshold_is_trimmed_to_similar_subspans():
    source = np.arange(55)
    target = np.where(
        np.isin(source, [*range(2, 7), *range(48, 53)]), source + 100, source
    )
    sides = [
        Ragged(np.tile(side, 2), np.array([0, 55, 110])) for side in (target, source)
    ]
    actual = similar_spans(*sides, 46, 41, 0.8, np.array([False, True]))
    assert [span[:5] for span in zip(*actual)] == [(1, 0, 47, 0, 47), (1, 7, 54, 7, 54)]


def test_empty_corpus_has_no_passages(spark):
    assert find_duplicate_passages(documents(spark, [])).isEmpty()
