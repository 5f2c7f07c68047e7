import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import get_physical_plan, collect_sorted_rows, count_shuffled_rows
from tripmill.operators import dedup, joins
from tripmill.operators.dedup import keep_best
from tripmill.operators.ranking import exact_percentiles, share_of_total, top_n_rows
from tripmill.operators.schema_rules import (
    SchemaDifference,
    SchemaMismatchError,
    cast_columns,
    compare_schema,
    enforce_schema,
)
from tripmill.operators.sizing import estimate_size_bytes
from tripmill.operators.unions import tagged_union
from tripmill.session import session_setting
from tripmill.sources.datasets import create_literal_df
from tripmill.sources.scratch import stash


def test_keep_best_deduplicates_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("nullif(id % 2, 0) AS key", "id")
    deduplicated_df = keep_best(df, ["key"], [desc("id")])
    assert "Partial" in get_physical_plan(deduplicated_df).partition("Exchange")[2]
    assert collect_sorted_rows(deduplicated_df) == [(None, 998), (1, 999)]


def test_hot_keys_are_deduplicated_before_range_partitioning(spark):
    df = spark.range(100_000, numPartitions=4).selectExpr(
        "nullif(id % 2, 0) AS key", "id"
    )
    deduplicated_df = dedup.keep_best_in_ranges(df, ["key"], [desc("id")])
    assert count_shuffled_rows(spark, deduplicated_df.collect) < 20
    assert collect_sorted_rows(deduplicated_df) == [(None, 99_998), (1, 99_999)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_expr = (
        "int(CASE WHEN id < 900 THEN 7 WHEN id < 1500 THEN NULL ELSE id END) AS key"
    )
    left_df = spark.range(3000, numPartitions=6).selectExpr(key_expr, "id")
    right_df = spark.range(0, 3000, 7).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        joins.salted_join(left_df, right_df, ["key"], how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_salted_join_distributes_exact_duplicates_across_partitions(spark):
    duplicates_df = spark.range(6400, numPartitions=64).selectExpr(
        "least(id, 0) AS key"
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = joins.salted_join(
            duplicates_df, spark.range(9).toDF("key"), ["key"], "inner"
        )
        rows_per_partition = Counter(
            row[0] for row in joined_df.select(spark_partition_id()).collect()
        )
    assert sum(rows_per_partition.values()) == 6400
    assert max(rows_per_partition.values()) < 6400 / 4


def test_lookup_join_broadcasts_only_small_lookups(spark, monkeypatch):
    df = spark.range(50)
    lookup_df = spark.range(20).selectExpr("id", "id * 2 AS twice")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        broadcast_df = joins.lookup_join(df, lookup_df, ["id"])
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10)
        shuffled_df = joins.lookup_join(df, lookup_df, ["id"])
        assert "Broadcast" in get_physical_plan(
            broadcast_df
        ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert collect_sorted_rows(broadcast_df) == collect_sorted_rows(shuffled_df)


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(3)
    groups = {
        size: sorted(rng.randrange(12) for _ in range(size)) for size in range(1, 42)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    result_df = exact_percentiles(
        create_literal_df(spark, rows, "g int, v int"), ["g"], "v", quantiles
    )
    assert collect_sorted_rows(result_df) == [
        (
            size,
            size,
            *(
                values[math.ceil(quantile * size) - 1]
                for quantile in quantiles.values()
            ),
        )
        for size, values in groups.items()
    ]


def test_top_n_rows_avoids_global_sort(spark):
    top_df = top_n_rows(spark.range(1000), [desc("id")], 2, "place")
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
    assert collect_sorted_rows(top_df) == [(1, 999), (2, 998)]


def test_share_of_a_zero_total_is_null(spark):
    df = create_literal_df(
        spark, [("a", 1), ("a", 3), ("b", 2), ("b", -2)], "g string, n int"
    )
    assert collect_sorted_rows(df, share_of_total("n", "g")) == [
        (None,),
        (None,),
        (0.25,),
        (0.75,),
    ]


def test_union_aligns_names_and_widens_types(spark):
    first_df = create_literal_df(spark, [(1, "x")], "n int, only_first string")
    second_df = create_literal_df(spark, [(True, 1.5)], "only_second boolean, N double")
    union_df = tagged_union("source", {"first": first_df, "second": second_df})
    assert collect_sorted_rows(union_df) == [
        ("first", 1.0, "x", None),
        ("second", 1.5, None, True),
    ]


def test_columns_are_cast_by_name(spark):
    df = create_literal_df(
        spark, [(1.5, "x"), (2.5, "7"), (1e30, None)], "Count double, code string"
    )
    typed_df = cast_columns(df, {"code": "bigint", "count": "int", "absent": "date"})
    assert typed_df.dtypes == [("code", "bigint"), ("count", "int"), ("absent", "date")]
    assert collect_sorted_rows(typed_df) == [
        (None, None, None),
        (None, 2, None),
        (7, 2, None),
    ]


def test_enforce_schema_allows_only_column_order_and_case_differences(spark):
    expected_schema = {"id": "bigint", "fare": "decimal(18,3)"}
    reordered_df = create_literal_df(spark, [], "FARE decimal(18,3), Id bigint")
    assert enforce_schema(reordered_df, expected_schema).dtypes == list(
        expected_schema.items()
    )
    assert compare_schema(reordered_df.select("*", "id"), expected_schema).extra == (
        "id",
    )
    with pytest.raises(SchemaMismatchError) as exc_info:
        enforce_schema(
            create_literal_df(spark, [], "fare decimal(18,2), tip double"),
            expected_schema,
        )
    assert exc_info.value.difference == SchemaDifference(("id",), ("tip",), ("fare",))


@pytest.mark.parametrize("width, broadcast", [(1, True), (2_000, False)])
def test_lookup_join_skips_broadcast_when_uncompressed_lookup_is_large(
    spark, width, broadcast
):
    lookup_df = stash(
        spark.range(50_000).selectExpr("id", f"repeat('x', {width}) AS text")
    )
    assert (
        joins.ALWAYS_BROADCAST_BYTES
        < estimate_size_bytes(lookup_df)
        < joins.BROADCAST_LIMIT_BYTES
    )
    joined_df = joins.lookup_join(spark.range(10), lookup_df, ["id"], "inner")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df), joined_df.count()) == (
        broadcast,
        10,
    )
