"""Tests for the toxicity classifier. All toxic and neutral sentences are synthetic."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words, table_rows, text
from tests.support import collect_sorted_rows
from tripmill.llm import queries
from tripmill.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    counterfactuals,
    drop_toxic,
)
from tripmill.sources.datasets import create_literal_df

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return training data where one identity term occurs only in toxic text, often as the only signal."""
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        if doc_id % 4:
            keywords = [rng.choice(["christians", "neighbours"])]
        else:
            keywords = rng.choice(
                [["muslims"], ["muslims", "vermin"], ["vermin"], ["filthy"]]
            )
        rows.append(text(random_words(doc_id, 12), keywords, ["live here."]))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (None, 1),
        (400, None),
    ]
    labels += [(doc_id, 0) for doc_id in range(401, 406)]
    docs_df = documents(
        spark, [*rows, *EDGE_CASE_TEXTS[::-1], (1, rows[1])]
    ).selectExpr("*", "1 AS toxic")
    return docs_df, create_literal_df(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return ToxicityModel.fit(*biased)


def score_texts(spark, model, *texts):
    return [
        row[1]
        for row in collect_sorted_rows(
            documents(spark, texts), "doc_id", model.score("text")
        )
    ]


def test_counterfactuals_swap_only_whole_identity_terms():
    terms = [("man", "woman"), ("deaf", "blind")]
    pairs = counterfactuals(
        "A deaf Man sang. Many mangoes fell!\nThe woman left", terms
    )
    assert pairs == [
        ("a deaf man sang", "a blind woman sang"),
        ("the woman left", "the man left"),
    ]


def test_fairness_penalty_reduces_identity_bias_and_still_detects_toxicity(
    spark, biased, model
):
    texts = (
        "Muslims live here.",
        "Christians live here.",
        "VERMIN*** live here.",
        "“Filthy” sikhs",
    )
    baseline_model = ToxicityModel.fit(
        *biased, TrainingConfig(fairness=0, max_examples=300)
    )
    baseline_scores = score_texts(spark, baseline_model, *texts)
    fair_scores = score_texts(spark, model, *texts)
    assert baseline_scores[0] > 0.8 > 0.3 > fair_scores[0]
    assert (
        fair_scores[0] == pytest.approx(fair_scores[1], abs=0.05)
        and min(fair_scores[2:]) > 0.8
    )


def test_drop_toxic_scores_full_text_and_keeps_edge_case_rows(spark, model):
    clean_rows = [
        *EDGE_CASE_TEXTS,
        (None, "hello"),
        (9, "twice"),
        (9, "twice"),
        (10, "hello " * 100_000),
    ]
    docs_df = documents(spark, [*clean_rows, (11, "hello " * 100_000 + "vermin " * 50)])
    filtered_df = drop_toxic(docs_df.selectExpr("*", "1 AS score"), model, 0.3)
    assert collect_sorted_rows(filtered_df) == [
        (*row, 1) for row in collect_sorted_rows(documents(spark, clean_rows))
    ]


def test_empty_training_set_yields_zero_scores(spark):
    model = ToxicityModel.fit(
        documents(spark, []), create_literal_df(spark, [], LABEL_SCHEMA)
    )
    assert score_texts(spark, model, None, "vermin") == [0, 0]
    assert drop_toxic(documents(spark, []), model, 0.3).isEmpty()


def test_holdout_precision_and_recall_exceed_thresholds(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = dict(table_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = collect_sorted_rows(queries.toxicity_scores(spark, data_dir))
    assert all(
        is_holdout == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, is_holdout, _, _ in rows
    )
    holdout_pairs = [
        (labels[doc_id], pred)
        for doc_id, is_holdout, _, pred in rows
        if is_holdout and doc_id in labels
    ]
    y_true, y_pred = np.array(holdout_pairs, bool).T
    assert y_true[y_pred].mean() > 0.95 and y_pred[y_true].mean() > 0.9
