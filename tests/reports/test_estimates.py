import pytest

from tests.support import get_physical_plan, collect_sorted_rows, sql_rows
from tripmill.plans.reports import queries, sql
from tripmill.plans.reports.estimates import FARE_QUANTILES


def test_approx_distinct_counts_are_close_to_exact_counts(spark, data_dir):
    assert collect_sorted_rows(queries.approx_distinct_trips(spark, data_dir)) == [
        (*row[:3], *(pytest.approx(count, rel=0.05, abs=2) for count in row[3:]))
        for row in sql_rows(sql.DISTINCT_TRIPS, data_dir)
    ]


def test_approx_fare_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    groups = sql_rows(sql.MONTHLY_FARES, data_dir)
    estimates = collect_sorted_rows(queries.approx_fare_quantiles(spark, data_dir))
    for actual_row, (*group_key, fares) in zip(estimates, groups, strict=True):
        assert actual_row[:3] == (*group_key, len(fares))
        assert list(actual_row[3:]) == sorted(actual_row[3:])
        for estimate, quantile in zip(actual_row[3:], FARE_QUANTILES.values()):
            assert estimate in fares
            assert sum(fare <= estimate for fare in fares) >= (quantile - 0.005) * len(
                fares
            )
            assert sum(fare < estimate for fare in fares) <= (quantile + 0.005) * len(
                fares
            )


def test_top_zones_uses_broadcast_join_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(queries.top_zones_per_month(spark, sample_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert not any(
        name in plan for name in ("fare_amount", "dolocationid", "passenger_count")
    )


def test_monthly_trip_total_skips_other_services_and_pushes_down_filter(
    spark, sample_dir
):
    total_df = queries.monthly_trip_total(spark, sample_dir)
    assert not any("yellow" in path for path in total_df.inputFiles())
    assert "GreaterThanOrEqual(lpep_pickup" in get_physical_plan(total_df)
