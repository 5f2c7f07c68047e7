import pytest

from tests.support import get_physical_plan, collect_sorted_rows
from tripmill.operators import checks, joins
from tripmill.sources.datasets import create_literal_df


@pytest.fixture
def rows(spark):
    values = [
        (1, "a"),
        (1, "a"),
        (1, "x"),
        (0, "x"),
        (-1, None),
        (None, "y"),
        (None, "y"),
    ]
    return create_literal_df(spark, values, "n int, kind string")


def test_run_checks_reports_failure_count_per_check(spark, rows):
    quality_checks = [
        *checks.not_null("n"),
        *checks.positive("n"),
        *checks.non_negative("n"),
        checks.unique("n"),
        checks.unique_combination("n", "kind"),
        checks.no_duplicate_rows("surplus", "kind"),
        checks.accepted_values("kind", ["a"]),
        checks.relationships("n", spark.range(1), "id"),
        checks.min_completeness("named", "kind", 0.8),
    ]
    assert collect_sorted_rows(checks.run_checks(rows, quality_checks)) == [
        ("accepted_values", "kind", 2, False),
        ("named", "kind", 1, True),
        ("non_negative", "n", 1, False),
        ("not_null", "n", 2, False),
        ("positive", "n", 2, False),
        ("relationships", "n", 4, False),
        ("surplus", "kind", 3, False),
        ("unique", "n", 1, False),
        ("unique_combination", "*", 2, False),
    ]


@pytest.mark.parametrize("size, passed", [(0, False), (20, False), (21, True)])
def test_completeness_must_exceed_threshold(spark, size, passed):
    df = spark.range(size).selectExpr("nullif(id, 0) AS value")
    result_df = checks.run_checks(
        df, [checks.min_completeness("filled", "value", 0.95)]
    )
    assert collect_sorted_rows(result_df, "passed") == [(passed,)]


def test_row_checks_run_in_single_scan(spark):
    quality_checks = [
        *checks.not_null("id"),
        *checks.positive("id"),
        *checks.non_negative("id"),
    ]
    assert (
        get_physical_plan(checks.run_checks(spark.range(9), quality_checks)).count(
            "Range"
        )
        == 1
    )


def test_failing_returns_invalid_rows_and_duplicate_keys(rows):
    assert collect_sorted_rows(checks.non_negative("n")[0].failing(rows)) == [
        (-1, None)
    ]
    assert collect_sorted_rows(checks.unique("n").failing(rows)) == [(1, 3)]


def test_enforce_checks_raises_with_failed_check_name(rows):
    checks.enforce_checks(rows.filter("n = 0"), checks.primary_key("n"))
    with pytest.raises(checks.ChecksFailed, match=r"not_null\(n\): 2"):
        checks.enforce_checks(rows, checks.primary_key("n"))


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_LIMIT_BYTES, -1], ids=["few", "many"]
)
def test_uniqueness_by_hash_is_exact_even_if_all_hashes_collide(
    rows, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    assert collect_sorted_rows(checks.unique("n", by_hash=True).failing(rows)) == [
        (1, 3)
    ]
    monkeypatch.setattr(checks.F, "xxhash64", lambda column: checks.F.lit(0))
    assert collect_sorted_rows(checks.unique("n", by_hash=True).failing(rows)) == [
        (1, 3)
    ]
