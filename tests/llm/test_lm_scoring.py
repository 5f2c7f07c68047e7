import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from math import log10, prod

import pytest

from tests.llm.support import documents, table_rows, words_of
from tests.support import collect_sorted_rows
from tripmill.llm import queries, tallies
from tripmill.llm.lm_scoring import score_documents


def bit_decisions(content, depth):
    """Yield (in-byte prefix, preceding bytes reversed, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + (content or "").encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:i], data[pos - depth : pos][::-1], bits[i]) for i in range(8)
        )


def weighted(events):
    """Compute the exact context tree weighting probability of (context, bit) events from its definition."""
    bit_counts = Counter()
    kt_estimate = Fraction(1)
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


def brute_force_log_prob(content, train_texts, depth):
    trees = defaultdict(list)
    for example in train_texts:
        for prefix, *event in bit_decisions(example, depth):
            trees[prefix].append(event)
    return sum(
        log10(weighted([*trees[prefix], event]) / weighted(trees[prefix]))
        for prefix, *event in bit_decisions(content, depth)
    )


@pytest.mark.parametrize("depth, block_bytes, lanes", [(2, 1 << 20, 1), (4, 40, 2)])
def test_scores_match_brute_force(spark, monkeypatch, depth, block_bytes, lanes):
    monkeypatch.setattr(tallies, "_lanes", lambda blocks: lanes)
    train_texts = [
        "abracadabra Abra",
        "cadabra é\0",
        "abab abab",
        "abab abab",
        "",
        None,
    ]
    texts = [*train_texts, "ABRA cabra", "zürich 📚", " \n"]
    docs = documents(spark, [*texts, (0, texts[0]), (None, "x")]).selectExpr(
        "*", "1 AS block"
    )
    scores_df = score_documents(docs, documents(spark, train_texts), depth, block_bytes)
    expected = [
        brute_force_log_prob(content, train_texts, depth)
        for content in [texts[0], *texts]
    ]
    assert [
        row[1] for row in collect_sorted_rows(scores_df, "doc_id", "score")
    ] == pytest.approx(expected)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [None, "ab " * 400_000])
    actual = collect_sorted_rows(score_documents(docs, empty_df).drop("score"))
    assert actual == [
        (0, 1, 0, 0, 0, pytest.approx(8)),
        (1, 400_001, 0, 0, 0, pytest.approx(8)),
    ]
    assert score_documents(empty_df, docs).isEmpty()


def test_sample_token_counts_are_exact_and_held_out_texts_compress(spark, sample_dir):
    docs = table_rows(sample_dir, "documents", "doc_id", "text")
    tokens = {doc_id: [*words_of(content), None] for doc_id, content in docs}
    held_out = {doc_id for doc_id in tokens if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    train_counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    train_size = train_counts.total()

    actual = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(tokens)
    for doc_id, *metrics, _, _ in actual:
        counts = [train_counts[token] for token in tokens[doc_id]]
        log_prob = sum(
            log10((count + 1) / (train_size + len(train_counts) + 1))
            for count in counts
        )
        assert metrics == [
            doc_id in held_out,
            len(counts),
            sum(map(bool, counts)),
            train_size,
            pytest.approx(log_prob),
        ]
    bits_per_byte = sorted(row.bits_per_byte for row in actual if row.held_out)
    assert 1 < bits_per_byte[len(bits_per_byte) // 2] < 3
