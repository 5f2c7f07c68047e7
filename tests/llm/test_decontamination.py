"""The benchmark questions are synthetic test data."""

import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    word_ngrams,
    uses_python_udf,
    table_rows,
    text,
)
from tests.support import collect_sorted_rows
from tripmill.llm import queries
from tripmill.llm.decontamination import drop_contaminated, find_contamination
from tripmill.operators import joins
from tripmill.sources.datasets import create_literal_df

QUESTION_TEMPLATE = (
    "{} walks {} {} to school and {} cycles {} {} to work. "
    "How much farther does {} travel than {} on the way there?"
)
QUESTION = QUESTION_TEMPLATE.format(
    "Ada", "3", "miles", "Ben", "12", "miles", "Ben", "Ada"
)
QUESTION_VARIANT = QUESTION_TEMPLATE.format(
    "Zoé", "two", "km", "Yuri", "1,000.5", "km", "Yuri", "Zoé"
)
NUMBERS = " ".join(map(str, range(100, 115)))
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (9, QUESTION),
    (2, NUMBERS),
    (None, "Why so?"),
    (4, None),
    (5, "?!"),
]


@pytest.fixture
def benchmark(spark):
    return create_literal_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


def test_detects_copies_only_when_slot_substitutions_are_consistent(spark, benchmark):
    expected_by_text = {
        text(random_words(1, 50_000), [QUESTION]): (1, 25, 0),
        f"Exercise:\n{QUESTION_VARIANT}": (1, 25, 8),
        QUESTION.lower(): (1, 25, 0),
        QUESTION.upper().replace(" ", " -\n "): (1, 25, 0),
        " ".join(QUESTION.split()[:13]): (1, 13, 0),
        f"see {NUMBERS}": (2, 15, 0),
        "why, so": (None, 2, 0),
        "tell me why so": (None, 2, 0),
    }
    clean_texts = [
        QUESTION_TEMPLATE.format("Zoé", "2", "km", "Yuri", "5", "yards", "Max", "Lea"),
        QUESTION_TEMPLATE.format("Zoé", "2", "km", "Zoé", "5", "km", "Zoé", "Zoé"),
        " ".join(QUESTION.split()[:12]),
        " ".join(map(str, range(200, 230))),
        "tell me why not so",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(
        spark,
        [
            *expected_by_text,
            *clean_texts,
            (1, f"Exercise:\n{QUESTION_VARIANT}"),
            (None, QUESTION),
        ],
    )
    matches_df = find_contamination(
        docs.selectExpr("*", "1 AS key", "2 AS item_id"), benchmark
    )
    actual = collect_sorted_rows(
        matches_df, "doc_id", "item_id", "matched_tokens", "changed_slots"
    )
    assert actual == [
        (doc_id, *expected) for doc_id, expected in enumerate(expected_by_text.values())
    ]
    assert not uses_python_udf(matches_df)


def test_detects_variants_of_items_with_many_slots(spark):
    race_template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who was faster?"
    )
    scores_template = (
        "add up the points that each of the players has in the list below: {}"
    )
    items = [
        (1, race_template.format("Ada", 3, 20, "Ben", 5, 30)),
        (2, scores_template.format("7 " * 12)),
    ]
    benchmark = create_literal_df(spark, items, "item_id long, text string")
    texts = [
        race_template.format("Zoé", 4, 25, "Yuri", 9, 55),
        scores_template.format("7 7 7 7 1 2 3 4 5 6 8 9"),
        race_template.format("Zoé", 4, 25, "Zoé", 9, 55).replace("km", "miles", 1),
        "list below: " + "3 " * 12,
    ]
    matches_df = find_contamination(documents(spark, texts), benchmark)
    actual = collect_sorted_rows(
        matches_df, "doc_id", "item_id", "matched_tokens", "changed_slots"
    )
    assert actual == [(0, 1, 18, 6), (1, 2, 18, 0)]


def test_detects_short_items_at_any_position_in_longer_documents(spark):
    items = [
        (length, text(random_words(f"item{length}", length))) for length in range(1, 8)
    ]
    filler = text(random_words(1, 20))
    templates = f"{{}} {filler}", f"{filler} {{}} {filler}", f"{filler} {{}}"
    expected_by_text = {
        template.format(item): (length, length, 0)
        for length, item in items
        for template in templates
    }
    expected_by_text[f"{filler}. What is the square of 15? {filler}"] = (8, 6, 1)
    items.append((8, "What is the square of 12?"))
    benchmark = create_literal_df(spark, items, "item_id long, text string")
    docs = documents(
        spark, [*expected_by_text, filler, f"{filler}. What is the square of"]
    )
    matches_df = find_contamination(docs, benchmark)
    actual = collect_sorted_rows(
        matches_df, "doc_id", "item_id", "matched_tokens", "changed_slots"
    )
    assert actual == [
        (doc_id, *expected) for doc_id, expected in enumerate(expected_by_text.values())
    ]


def test_drops_only_contaminated_rows_with_broadcast_disabled(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    clean_rows = [(None, "no id"), (1, None), (2, "twice"), (2, "twice")]
    contaminated_rows = [(doc_id, QUESTION_VARIANT) for doc_id in range(3, 200)] + [
        (200, QUESTION.title())
    ]
    docs = documents(spark, [*clean_rows, *contaminated_rows]).selectExpr(
        "0 AS item_id", "*"
    )
    assert collect_sorted_rows(drop_contaminated(docs, benchmark)) == [
        (0, *row) for row in clean_rows
    ]


def test_empty_inputs_have_no_contamination(spark, benchmark):
    assert find_contamination(
        documents(spark, [QUESTION]), benchmark.limit(0)
    ).isEmpty()
    assert drop_contaminated(documents(spark, []), benchmark).isEmpty()


def test_sample_is_consistent_with_brute_force_ngram_overlap(spark, sample_dir):
    def find_overlapping_docs(ngram_size):
        def extract_ngrams(content):
            return word_ngrams(re.findall(r"[^\W_]+", content.lower()), ngram_size)

        items = table_rows(sample_dir, "benchmark", "text")
        benchmark_ngrams = {
            ngram for (item,) in items for ngram in extract_ngrams(item)
        }
        docs = table_rows(sample_dir, "documents", "doc_id", "text")
        return {
            (doc_id,)
            for doc_id, content in docs
            if not benchmark_ngrams.isdisjoint(extract_ngrams(content))
        }

    actual = set(
        collect_sorted_rows(queries.benchmark_leaks(spark, sample_dir), "doc_id")
    )
    assert set() < find_overlapping_docs(13) <= actual <= find_overlapping_docs(7)
