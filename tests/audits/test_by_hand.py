"""Audit tests on small inputs with hand-computed expected results."""

from datetime import date
from decimal import Decimal

from tests.support import at, collect_sorted_rows, table_frame, values
from tripmill.functions.times import TimeWindow
from tripmill.plans.audits import fares, layers, raw_files, raw_log
from tripmill.plans.interval.report import monthly_log_totals
from tripmill.sources.datasets import raw_trips

MARCH = date(2020, 3, 1)
NOON = at("2020-03-05 12:00")


def green(spark, *overrides):
    defaults = {"vendorid": 1, "lpep_pickup_datetime": NOON, "source_month": MARCH}
    df = table_frame(
        spark, "green_tripdata", [defaults | override for override in overrides]
    )
    return raw_trips({"green_tripdata": df}, ["green"])


def trips_with_totals(spark, *amounts):
    return green(spark, *({"total_amount": amount} for amount in amounts))


def test_large_amounts_are_summed_with_cent_precision(spark):
    totals = monthly_log_totals(trips_with_totals(spark, 2e16, -3e16, 1.005, None))
    assert collect_sorted_rows(totals) == [
        ("green", MARCH, 4, Decimal("-9999999999999998.99"))
    ]


def test_charges_are_rounded_before_comparing_totals(spark):
    trips = green(
        spark,
        {"total_amount": 0.3, "fare_amount": 0.1, "extra": 0.2, "ehail_fee": "n/a"},
        {"total_amount": 0.25, "fare_amount": 0.125, "ehail_fee": "0.125"},
        {"total_amount": 2e16},
        {"fare_amount": 5.0},
    )
    large_diff = Decimal("2e16")
    cent = Decimal("0.01")
    mismatches = fares.find_total_mismatches(trips)
    assert collect_sorted_rows(mismatches) == [
        ("green", MARCH, 1, 3, 2, large_diff - cent, large_diff + cent)
    ]


def test_charge_matches_at_most_one_reversal(spark):
    matches = fares.match_reversals(
        trips_with_totals(spark, 5.0, -5.0, -5.0, 7.0, 7.0, -7.0, -3e16, -0.004)
    )
    assert collect_sorted_rows(matches) == [("green", MARCH, 4, 2, 12, 3 * 10**16 + 5)]


def test_late_and_early_rows_are_classified_by_calendar_month(spark):
    pickups = [
        NOON,
        at("2020-02-29 23:59:59"),
        at("2019-03-31"),
        at("2020-04-01"),
        None,
    ]
    trips = green(spark, *({"lpep_pickup_datetime": pickup} for pickup in pickups))
    assert collect_sorted_rows(raw_files.late_rows(trips)) == [
        ("green", MARCH, 5, 1, 2, 1, 1, 12, 4)
    ]


def test_orphan_locations_exclude_nulls(spark):
    trips = green(spark, {"pulocationid": 9, "dolocationid": 1}, {"pulocationid": 9})
    orphans = raw_files.find_orphan_locations(
        trips, values(spark, "locationid bigint", [1])
    )
    assert collect_sorted_rows(orphans) == [("green", "pickup", 9, 2, MARCH, MARCH)]


def test_profile_counts_signed_zeros_as_one_distinct_value(spark):
    trips = trips_with_totals(spark, 0.0, -0.0, -2.0, 10.0, None)
    profile = raw_files.profile_columns(trips, ["total_amount"])
    assert collect_sorted_rows(profile) == [
        ("green", MARCH, "total_amount", 5, 1, 2, 1, 3, -2, 10, 2)
    ]


def test_no_alert_at_exactly_half_or_double_baseline_volume(spark):
    volumes = {date(2020, 2, day): 4 for day in range(2, 30)}
    volumes |= {
        date(2020, 3, day): count for day, count in enumerate([2, 8, 1, 9, 0], start=1)
    }
    pickups = (at(str(day)) for day, count in volumes.items() for _ in range(count))
    trips = green(spark, *({"lpep_pickup_datetime": pickup} for pickup in pickups))
    window = TimeWindow.of_days(min(volumes), max(volumes))
    alerts = raw_files.volume_alerts(trips, ["green"], window)
    statuses = [
        status for _, status in collect_sorted_rows(alerts, "pickup_date", "status")
    ]
    assert statuses == [*["no_baseline"] * 28, "ok", "ok", "low", "high", "missing"]


def test_changed_amounts_are_compared_at_cent_precision(spark):
    trip = {
        "taxi_type": "green",
        "vendorid": 1,
        "tpep_pickup_datetime": NOON,
        "pulocationid": 1,
    }
    totals = {at("2020-04-01"): 5.0, at("2020-05-01"): 5.004, at("2020-06-01"): 2e16}
    rows = [
        trip | {"extracted_at": time, "total_amount": total}
        for time, total in totals.items()
    ]
    changes = raw_log.find_changed_amounts(table_frame(spark, "trip_extracts", rows))
    assert collect_sorted_rows(
        changes, "previous_extracted_at", "old_total", "new_total"
    ) == [(at("2020-05-01"), 5, 2 * 10**16)]


def test_match_rate_equal_to_threshold_fails(spark):
    columns = "pickup_datetime timestamp_ntz; taxi_type string; payment_type int"
    staged = values(
        spark, columns, *((NOON, "green", code) for code in [1] * 38 + [7, 7])
    )
    coverage = raw_log.payment_coverage(
        staged, values(spark, "payment_type_id int", [1])
    )
    assert collect_sorted_rows(coverage) == [
        (NOON.date(), "green", 40, 38, 1, 0.95, False)
    ]


def test_drift_counts_differences_an_incremental_update_would_miss(spark):
    def make_fact_df(*trips):
        columns = (
            "trip_id int; pickup_datetime timestamp_ntz; total_amount decimal(18,3)"
        )
        df = values(
            spark, columns, *((day, f"2020-03-0{day}", total) for day, total in trips)
        )
        return df.selectExpr(
            "*", "'Green' service_type", "pickup_datetime dropoff_datetime"
        )

    drift = layers.drift(
        make_fact_df((1, 10), (2, 25), (3, 30), (4, 40)), make_fact_df((2, 20), (3, 30))
    )
    assert collect_sorted_rows(drift) == [("Green", MARCH, 4, 1, 1, 15)]
