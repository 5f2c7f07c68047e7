"""Test reports on small inputs against manually calculated results."""

from datetime import date

import pytest

from tests.support import at, collect_sorted_rows, table_frame, values
from tripmill.plans.reports import demand, for_hire, revenue


@pytest.fixture
def mart(spark):
    columns = "pickup_zone string; revenue_month date; revenue_monthly_total_amount decimal(28,3)"
    rows = [
        ("A", "2019-01", 10),
        ("A", "2020-01", 15),
        ("A", "2020-03", 5),
        ("B", "2020-01", 30),
    ]
    rows += [("C", "2020-01", 15), ("D", "2020-01", None), ("A", None, 99)]
    constant_exprs = "'Green' AS service_type", "2L AS total_monthly_trips"
    return values(spark, columns, *rows).selectExpr("*", *constant_exprs)


@pytest.fixture
def fact(spark):
    columns = (
        "pickup_borough string; pickup_zone string; dropoff_borough string; "
        "pickup_datetime timestamp_ntz; total_amount decimal(18,3); trip_duration_minutes bigint"
    )
    rows = [
        ("North", "A", "North", "2020-03-01 23:00", 10, 4),
        ("North", "A", "South", "2020-03-01 23:59", 20, 6),
        ("North", "B", "South", "2020-03-02 00:00", None, 9),
        (None, None, None, None, 1, None),
    ]
    return values(spark, columns, *rows).selectExpr("*", "'Green' AS service_type")


def test_annual_ranking_double_counts_zone_name_shared_by_two_locations(spark, mart):
    zones_df = values(spark, "zone string", ["A"], ["A"], ["B"])
    ranked_df = revenue.rank_zones_by_annual_revenue(
        mart, zones_df, 2020, "Green", ["A", "B", "C"]
    )
    assert collect_sorted_rows(ranked_df) == [("A", 2, 20, 40, 1), ("B", 1, 30, 30, 2)]


def test_top_zones_breaks_ties_by_name_and_computes_share_over_all_zones(mart):
    top_zones_df = revenue.get_top_zones(mart, 2).filter("revenue_month = '2020-01-01'")
    assert collect_sorted_rows(
        top_zones_df, "revenue_rank", "pickup_zone", "revenue_share"
    ) == [
        (1, "B", 0.5),
        (2, "A", 0.25),
    ]


def test_zone_growth_compares_calendar_periods(mart):
    growth_df = revenue.compute_zone_growth(mart).filter("pickup_zone = 'A'")
    assert collect_sorted_rows(growth_df.drop("pickup_zone", "service_type")) == [
        (date(2019, 1, 1), 10, None, None, None, 10),
        (date(2020, 1, 1), 15, None, 10, 0.5, 15),
        (date(2020, 3, 1), 5, None, None, None, 20),
    ]


def test_rollup_subtotals_count_distinct_days(fact):
    subtotals_df = demand.build_revenue_rollup(fact).filter("grain != 'zone'")
    assert collect_sorted_rows(
        subtotals_df, "grain", "trips", "revenue", "active_days"
    ) == [
        ("all", 4, 31, 2),
        ("borough", 1, 1, 0),
        ("borough", 3, 30, 2),
        ("service", 4, 31, 2),
    ]


def test_borough_flow_shares_are_relative_to_origin(fact):
    flows_df = demand.aggregate_borough_flows(fact).filter("pickup_borough = 'North'")
    assert collect_sorted_rows(
        flows_df, "dropoff_borough", "trips", "revenue", "avg_minutes", "origin_share"
    ) == [
        ("North", 1, 10, 4, 1 / 3),
        ("South", 2, 20, 7.5, 2 / 3),
    ]


def test_hourly_profile_uses_iso_weekdays(fact):
    profile_df = demand.build_hourly_profile(fact)
    assert collect_sorted_rows(
        profile_df, "weekday", "pickup_hour", "trips", "avg_total", "is_peak"
    ) == [
        (1, 0, 1, None, False),
        (7, 23, 2, 15, True),
    ]


def test_route_duration_percentiles_are_discrete(spark):
    columns = (
        "pickup_location_id int; dropoff_location_id int; trip_duration_minutes bigint"
    )
    trips_df = values(
        spark, columns, *((1, 2, minutes) for minutes in range(-1, 11)), (1, None, 5)
    )
    durations_df = demand.compute_route_duration_percentiles(trips_df)
    assert collect_sorted_rows(durations_df, "trips", *demand.DURATION_PERCENTILES) == [
        (10, 5, 9, 10)
    ]


def test_base_activity_normalizes_case_and_whitespace(spark):
    columns = (
        "dispatching_base_num",
        "affiliated_base_number",
        "pickup_datetime",
        "sr_flag",
    )
    rows = [
        (" b1", "B1 ", at("2019-01-31"), "1"),
        ("B1", "B2", at("2019-01-31 10:00"), None),
    ]
    rows += [("B1", None, at("2019-01-01"), None), (" ", "B1", at("2019-01-01"), None)]
    trips_df = table_frame(
        spark, "fhv_tripdata", [dict(zip(columns, row)) for row in rows]
    )
    assert collect_sorted_rows(for_hire.aggregate_base_activity(trips_df)) == [
        ("B1", date(2019, 1, 1), 3, 1, 1, 3, 2)
    ]
