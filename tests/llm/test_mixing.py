from collections import Counter
from itertools import accumulate, count
from math import exp, lgamma, log

import pytest
from pyspark.sql.functions import col, length

from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import collect_sorted_rows
from tripmill.llm.mixing import mix_sources, poisson_quantile, repetition_rates
from tripmill.sources.datasets import create_literal_df


@pytest.fixture
def corpus(spark):
    source_expr = "CASE WHEN id < 500 THEN 'small' WHEN id < 2500 THEN NULL ELSE 'hot' END AS source"
    return spark.range(10_500).selectExpr("id AS doc_id", "'text' AS text", source_expr)


def test_poisson_quantile_inverts_cdf(spark):
    def compute_quantile(probability, mean):
        pmf = (exp(k * log(mean) - mean - lgamma(k + 1)) for k in count())
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = [
        (p, mean)
        for p in (1e-9, 0.3, 0.5, 0.99, 1 - 1e-9)
        for mean in (0.01, 1.0, 7.5, 2e3)
    ]
    df = create_literal_df(spark, [*cases, (0.999, 0.0)], "p double, mean double")
    actual = collect_sorted_rows(
        df, "p", "mean", poisson_quantile(col("p"), col("mean"))
    )
    assert actual == sorted(
        [(0.999, 0.0, 0), *((*case, compute_quantile(*case)) for case in cases)]
    )


def test_rates_follow_weights_and_default_to_sqrt_of_source_size(corpus):
    weighted_rates = repetition_rates(
        corpus, {"small": 3, None: 1, "absent": 9}, epochs=2
    )
    assert collect_sorted_rows(weighted_rates, "source", "share", "rate") == [
        (None, 0.25, 2.625),
        ("hot", 0, 0),
        ("small", 0.75, 31.5),
    ]
    shares = collect_sorted_rows(
        repetition_rates(corpus, size=length("text")), "size", "share"
    )
    assert dict(shares) == pytest.approx({2_000: 1 / 7, 8_000: 2 / 7, 32_000: 4 / 7})


def test_mixture_matches_weights_and_shuffle_is_independent_of_partitioning(corpus):
    rates = repetition_rates(corpus, {"small": 1, None: 1, "hot": 1})
    mixed = mix_sources(corpus, rates).collect()
    for subset in (mixed, mixed[:2_000]):
        for row_count in Counter(row.source for row in subset).values():
            assert row_count / len(subset) == pytest.approx(1 / 3, abs=0.04)
    copy_counts = Counter(row.doc_id for row in mixed if row.source == "small")
    assert sum(
        (copy_counts[doc_id] - 7) ** 2 for doc_id in range(500)
    ) / 500 == pytest.approx(7, rel=0.2)
    assert sum(row == next_row for row, next_row in zip(mixed, mixed[1:])) < 15
    assert mix_sources(corpus.repartition(3), rates).collect() == mixed
    assert mix_sources(corpus, rates, seed=1).collect() != mixed


def test_edge_case_rows_pass_through_unchanged(spark):
    rows = [(None, text, None, 1, 2) for text in EDGE_CASE_TEXTS] + [
        (1, "twice", "a", 3, 4)
    ] * 2
    schema = "doc_id long, text string, source string, _rate int, `a.b` int"
    docs = create_literal_df(spark, rows, schema)
    copy_counts = Counter(
        collect_sorted_rows(mix_sources(docs, repetition_rates(docs, epochs=30)))
    )
    assert copy_counts.keys() == set(rows) and copy_counts[rows[-1]] % 2 == 0
    assert mix_sources(docs.limit(0), repetition_rates(docs.limit(0))).isEmpty()
    with pytest.raises(ValueError):
        repetition_rates(docs, {"a": -1})
