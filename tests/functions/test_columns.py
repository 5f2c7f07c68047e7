from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, map_keys

from tests.support import at
from tripmill.functions import json_text, keys, labels, money, parsing, times
from tripmill.sources.datasets import create_literal_df


@pytest.fixture
def check(spark):
    """Assert that an expression on `x` (and optionally `y`) maps each input to its expected value."""

    def assert_column_values(column, data_type, expected):
        inputs = [
            value if isinstance(value, tuple) else (value, None) for value in expected
        ]
        result_df = create_literal_df(
            spark, inputs, f"x {data_type}, y {data_type}"
        ).select(column)
        assert dict(zip(expected, (row[0] for row in result_df.collect()))) == expected

    return assert_column_values


def test_counts_minute_boundaries_crossed(check):
    cases = {
        (at("2020-01-01 10:00:59"), at("2020-01-01 10:01:00")): 1,
        (at("2020-01-01 10:00:00"), at("2020-01-01 10:00:59.999999")): 0,
        (at("2020-01-01 10:01:00"), at("2020-01-01 10:00:59")): -1,
        (at("1969-12-31 23:59:59.5"), at("1970-01-01 00:00:00.5")): 1,
        (at("2019-03-10 01:59:00"), at("2019-03-10 02:30:00")): 31,
        (at("2020-01-01"), None): None,
    }
    check(times.count_minute_boundaries("x", "y"), "timestamp_ntz", cases)


def test_format_timestamp_ignores_fractional_seconds_and_session_time_zone(check):
    cases = {at("2019-03-10 02:30:00.75"): "2019-03-10 02:30:00", None: None}
    check(times.format_timestamp("x"), "timestamp_ntz", cases)


def test_window_includes_start_and_excludes_end(check):
    window = times.TimeWindow.of_month(date(2020, 2, 17))
    cases = {
        at("2020-02-01"): True,
        at("2020-02-29 23:59:59.9"): True,
        at("2020-03-01"): False,
    }
    check(window.holds("x"), "timestamp_ntz", cases)


def test_window_expands_to_whole_days():
    window = times.TimeWindow(at("2022-02-10 12:00"), at("2022-02-12"))
    assert window.whole_days() == times.TimeWindow(at("2022-02-10"), at("2022-02-12"))
    with pytest.raises(ValueError):
        times.TimeWindow(window.end, window.end)


def test_month_range_includes_last_month_with_mid_month_start():
    months = times.month_range(date(2019, 11, 30), date(2020, 1, 1))
    assert months == [date(2019, 11, 1), date(2019, 12, 1), date(2020, 1, 1)]


def test_to_cents_rounds_half_away_from_zero(check):
    cases = {0.125: Decimal("0.13"), -0.125: Decimal("-0.13"), 1e300: None, None: None}
    check(money.to_cents("x"), "double", cases)


@pytest.mark.parametrize(
    "data_type", [money.AMOUNT_TYPE, money.CENTS_TYPE, "decimal(5,1)", "decimal(38,9)"]
)
def test_to_decimal_matches_try_cast(spark, data_type):
    edge_cases = "NULL, -0D, 1.005D, 2.675D, 4.999996e-4, 999999999.9995D, 1e9, 1e16, double('NaN')"
    samples = "round(randn(1) * 100, 2), round(randn(2) * 1e9, 6), randn(3), (id - 1e4) / 2000"
    df = spark.range(20_000).selectExpr(f"explode(array({edge_cases}, {samples})) AS x")
    matches_cast = money.to_decimal("x", data_type).eqNullSafe(
        col("x").try_cast(data_type)
    )
    assert df.filter(~matches_cast).take(5) == []


def test_surrogate_key_distinguishes_null_from_empty_string(check):
    hashes = {
        text: md5(text.encode()).hexdigest()
        for text in ("a-", f"a-{keys.NULL_KEY_PLACEHOLDER}")
    }
    check(
        keys.surrogate_key("x", "y"),
        "string",
        dict(zip([("a", ""), "a"], hashes.values())),
    )


def test_vendor_names(check):
    check(labels.vendor_name("x"), "bigint", {2: "VeriFone Inc.", 3: None, None: None})


def test_base_number_normalization_is_ascii_only(check):
    check(
        labels.normalize_base_number("x"),
        "string",
        {" b001 ": "B001", "ßé": "ßé", "  ": None, None: None},
    )


def test_encode_base_id(check):
    valid = {"B02884": "s/b44", "b00001 ": "e/001", "B04096": "e/1000", "№ 0": "s/000"}
    invalid = dict.fromkeys(
        [None, "", "B", " B1", "B-7", "B1 2", "B7\n", "B١", "B" + "1" * 19]
    )
    check(labels.encode_base_id("x"), "string", valid | invalid)


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (
            "int",
            {
                "-07": -7,
                "1.0": None,
                "+1": None,
                " 1": None,
                "3333333333": None,
                "": None,
            },
        ),
        (
            "double",
            {"1": 1.0, "-0.50": -0.5, "1.": None, ".5": None, "1e3": None, "NaN": None},
        ),
        ("string", {" ": " ", "": None}),
        (
            "timestamp_ntz",
            {"2020-02-29 02:30:00": at("2020-02-29 02:30"), "2020-02-29": None},
        ),
        ("timestamp_ntz", {"2019-02-29 00:00:00": None, "2019-01-01 24:00:00": None}),
    ],
)
def test_parse_or_null_accepts_only_strict_formats(check, data_type, cases):
    check(parsing.parse_or_null("x", data_type), "string", cases)


def test_safe_cast_raises_instead_of_returning_null_in_strict_mode(check):
    check(parsing.safe_cast("x", "int"), "string", {"7": 7, "n/a": None})
    check(parsing.safe_cast("x", "int", strict=True), "string", {"7": 7, None: None})
    with pytest.raises(PySparkException, match="not a valid int: n/a"):
        check(parsing.safe_cast("x", "int", strict=True), "string", {"n/a": None})


def test_json_array_parsing_validates_entire_input(check):
    invalid = dict.fromkeys(
        [None, "", "{}", "null", "[1", "[1]]", "[1] x", "[1],[2]", "[NaN]"]
    )
    check(
        json_text.parse_json_array("x"),
        "string",
        {" [ ] ": [], "[1,null]": ["1", None]} | invalid,
    )


def test_json_object_parsing_validates_entire_input(check):
    object_keys = map_keys(json_text.parse_json_as("x", "map<string,int>"))
    invalid = dict.fromkeys([None, "[]", '"{}"', '{"a":1}]', '{"a":1} {}', "{'a':1}"])
    check(object_keys, "string", {'{"a": 1}': ["a"]} | invalid)


def test_parse_bigint_accepts_integers_in_decimal_and_scientific_notation(check):
    cases = {"3": 3, "3.0": 3, "1e2": 100, "9007199254740993": 9007199254740993}
    check(
        json_text.parse_bigint("x"),
        "string",
        cases | dict.fromkeys(["1.5", "1e30", "n/a"]),
    )
