import zlib
from collections import Counter
from math import comb

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, table_rows
from tests.support import collect_sorted_rows
from tripmill.llm import queries, sharding


def test_draws_follow_hypergeometric_distribution_and_support_large_populations():
    rng = np.random.default_rng(0)
    population = np.array([4, 6])
    observed = Counter(
        sharding.draw_hypergeometric(rng, population, 5)[0] for _ in range(8_000)
    )
    for k in range(5):
        expected = comb(4, k) * comb(6, 5 - k) / comb(10, 5)
        assert observed[k] / 8_000 == pytest.approx(expected, abs=0.02)
    assert (
        sharding.draw_hypergeometric(rng, np.full(50, 10**10), 10**11).sum() == 10**11
    )


def test_separately_sampled_transfer_counts_match_row_and_column_totals():
    sender_sizes = np.array([7, 0, 900, 13, 80])
    shard_sizes = sharding.even_sizes(1_000, 7)
    matrix = np.array(
        [
            sharding.sample_transfer_counts(sender_sizes, shard_sizes, row, seed=3)
            for row in range(5)
        ]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == sender_sizes).all() and (
        matrix.sum(axis=0) == shard_sizes
    ).all()


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(spark, tmp_path):
    docs = spark.range(6_002).toDF("doc_id")
    sharded_df = sharding.shuffle_into_shards(docs, 3)
    assignments = collect_sorted_rows(sharded_df, "shard", "slot", "doc_id")
    expected_slots = [
        (shard, slot) for shard in range(3) for slot in range(2_000 + (shard < 2))
    ]
    assert [row[:2] for row in assignments] == expected_slots
    shuffled_ids = np.array([row[2] for row in assignments])
    histogram = np.histogram2d(shuffled_ids, np.arange(len(shuffled_ids)), bins=6)[0]
    assert (
        sorted(shuffled_ids) == list(range(6_002))
        and histogram.var() / histogram.mean() < 1.6
    )

    sharding.write_shards(
        sharding.shuffle_into_shards(docs.repartition(5), 3), f"{tmp_path}/out"
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out"), "shard", "slot", "doc_id"
        )
        == assignments
    )


def test_duplicate_and_empty_rows_get_distinct_slots(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, "same")] * 3
    docs = documents(spark, rows).selectExpr("*", "9 AS Shard", "map(1, 2) AS _rank")
    sharded_df = sharding.shuffle_into_shards(docs, 12)
    assert sharded_df.columns == ["doc_id", "text", "_rank", "shard", "slot"]
    assignments = collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "text")
    assert [row[:2] for row in assignments] == [(shard, 0) for shard in range(9)]
    assert Counter(row[2:] for row in assignments) == Counter(rows)
    assert sharding.shuffle_into_shards(docs.limit(0), 2).isEmpty()


def test_sharding_preserves_sample_document_sizes_and_checksums(spark, sample_dir):
    rows = table_rows(sample_dir, "documents", "doc_id", "text")
    encoded_texts = {doc_id: text.encode() for doc_id, text in rows}
    actual = collect_sorted_rows(
        queries.document_shards(spark, sample_dir), "doc_id", "size", "text_crc32"
    )
    assert actual == [
        (doc_id, len(data) + 16, zlib.crc32(data))
        for doc_id, data in sorted(encoded_texts.items())
    ]


def test_duplicate_rows_are_sharded_independently(spark):
    duplicates_df = spark.range(8_000).selectExpr("id div 2 AS doc_id")
    distinct_assignments = (
        sharding.shuffle_into_shards(duplicates_df, 10)
        .select("doc_id", "shard")
        .distinct()
        .count()
    )
    same_shard_rate = (8_000 - distinct_assignments) / 4_000
    assert same_shard_rate == pytest.approx(1 / 10, abs=0.02)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_does_not_skew_sender_partitions(spark, hot_key):
    skewed_df = spark.range(9_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, -id) AS doc_id"
    )
    assigned_df, sender_sizes = sharding.assign_senders(
        skewed_df, ["doc_id"], 30, "sender"
    )
    assert collect_sorted_rows(assigned_df.groupBy("sender").count()) == list(
        enumerate(sender_sizes)
    )
    assert sender_sizes.max() < 1.5 * sender_sizes.mean()

    sharded_df = sharding.shuffle_into_shards(skewed_df, 9)
    assert collect_sorted_rows(sharded_df, "shard", "slot") == [
        divmod(pos, 1_000) for pos in range(9_000)
    ]
    hot_key_counts = collect_sorted_rows(
        sharded_df.filter(f"doc_id <=> {hot_key}").groupBy("shard").count(), "count"
    )
    assert sum(count for (count,) in hot_key_counts) == 3_000 and max(
        hot_key_counts
    ) < (400,)
