"""Tests for URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import uses_python_udf
from tests.support import collect_sorted_rows
from tripmill.llm.bloom import BlockedBloomFilter
from tripmill.llm.url_filter import Rule, canonical_url, drop_blocked, classify_urls
from tripmill.operators import joins
from tripmill.sources.datasets import create_literal_df

RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/")]


@pytest.fixture
def pages(spark):
    return lambda *urls: create_literal_df(
        spark, enumerate(urls), "page_id long, url string"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(5_000), "id")
    candidates_df = spark.range(105_000).filter(bloom.might_contain(col("id")))
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5_000 and false_positives < 300


def test_equivalent_urls_have_same_canonical_form(pages):
    cases = {
        "HTTPS://me:pw@WWW.Example.org.:443/a/./x/..//%7eb/?z=1&utm_id=7&a=%2f#top": (
            "example.org/a/~b?a=%2F&z=1"
        ),
        "http://example.org/a/~b?a=%2F&z=1": "example.org/a/~b?a=%2F&z=1",
        "http://example.org:8080/../A%?refund=1&ref=x": "example.org:8080/A%?refund=1",
        "http://example.org": "example.org/",
        "example.org/a": None,
        "file:///a": None,
        None: None,
    }
    actual = collect_sorted_rows(pages(*cases), "page_id", canonical_url(col("url")))
    assert actual == list(enumerate(cases.values()))


def test_classify_urls_uses_longest_matching_rule_then_blocklist(pages):
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "://net/": ("net", "/", "net/", "block"),
        "http://É.planet/\n/x://b.net/": ("É.planet", "/\n/x://b.net/", None, "allow"),
        "https://www.bad.org/page/#1": ("www.bad.org", "/page/", None, "block"),
        "http://bad.org/"
        + "p" * 50_000: ("bad.org", "/" + "p" * 50_000, None, "allow"),
        "bad.org/page": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = pages(
        *["http://bad.org/page"] * 2, "http://a.example.net/en/1?x", None
    )
    name_collision_df = pages(*cases).withColumns(
        dict.fromkeys(["HOST", "rule", "_canonical"], lit(1))
    )
    classified_df = classify_urls(name_collision_df, blocklist_df, RULES)
    actual = collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict", "_canonical"
    )
    assert actual == [
        (page_id, *expected, 1) for page_id, expected in enumerate(cases.values())
    ]
    assert not uses_python_udf(classified_df)


def test_non_broadcast_join_removes_false_positives_of_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    crawl_df = spark.range(3_000).selectExpr(
        "concat('http://a.org/', least(id, 1998)) AS url"
    )
    blocklist_df = spark.range(0, 4_000, 2).selectExpr(
        "concat('http://a.org/', id) AS url"
    )
    verdict_counts_df = (
        classify_urls(crawl_df, blocklist_df, max_blocks=1).groupBy("verdict").count()
    )
    assert collect_sorted_rows(verdict_counts_df) == [("allow", 999), ("block", 2_001)]


def test_empty_tables_block_nothing(pages):
    df = pages("http://a.org/", None).withColumn("verdict", lit("own"))
    assert collect_sorted_rows(
        drop_blocked(df.union(df), pages())
    ) == collect_sorted_rows(df.union(df))
    assert classify_urls(pages(), df, RULES).isEmpty()
