"""Forecast daily demand per borough as a recent level multiplied by day-of-week seasonality.

The level must be recent because demand can halve within a month. Seasonality is stable, so it is
estimated from a full year, which is much less noisy than any single week.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    greatest,
    lit,
    percentile,
    sequence,
    try_divide,
    weekday,
    when,
)

from tripmill.functions.money import sum_or_zero
from tripmill.functions.times import TimeWindow, truncate_to_date, explode_date_range
from tripmill.sources.scratch import stash

LEVEL_WEEKS = 4
SEASONALITY_WEEKS = 52

# Prior weight, in trips, for shrinking a borough's seasonality towards the citywide seasonality.
PRIOR_TRIPS = 1_000

# A daily count above this multiple of the centred rolling median is assumed to come from duplicates.
SPIKE_FACTOR = 5
SPIKE_WINDOW_DAYS = 7

# Shift the level towards last week's count once they differ by more than this many standard errors.
LEVEL_SHIFT_STD_ERRORS = 3


def forecast_demand(
    pickups: DataFrame, history: TimeWindow, horizon_days: int
) -> DataFrame:
    """Return forecast and actual trip counts for the days after `history`, for each borough in it.

    `pickups` has one row per trip with `pickup_borough` and `pickup_datetime`.
    """
    horizon = TimeWindow.of_days(
        history.last_day + timedelta(1), history.last_day + timedelta(horizon_days)
    )
    daily_counts = stash(
        pickups.filter(TimeWindow(history.start, horizon.end).holds("pickup_datetime"))
        .groupBy("pickup_borough", truncate_to_date("pickup_datetime").alias("day"))
        .count()
    )
    forecast = (
        _expected_by_weekday(
            _replace_spikes(daily_counts.filter(history.holds("day"))), history
        )
        .withColumn("day", explode_date_range(horizon.first_day, horizon.last_day))
        .filter("weekday(day) = weekday")
    )
    return forecast.join(daily_counts, ["pickup_borough", "day"], "left").selectExpr(
        "pickup_borough",
        "day AS forecast_date",
        "coalesce(count, 0) AS actual_trips",
        "expected AS forecast_trips",
    )


def _replace_spikes(daily_counts: DataFrame) -> DataFrame:
    """Replace implausibly high daily counts with the rolling median."""
    window = Window.partitionBy("pickup_borough").orderBy("day")
    rolling_median = percentile("count", 0.5).over(
        window.rowsBetween(-SPIKE_WINDOW_DAYS, SPIKE_WINDOW_DAYS)
    )
    count = col("count")
    return daily_counts.withColumn(
        "count",
        when(count > SPIKE_FACTOR * rolling_median, rolling_median).otherwise(count),
    )


def _estimate_level(weekly_mean: Column, last_week: Column) -> Column:
    """Return the weekly mean, adjusted towards last week's count if they differ significantly."""
    shift = last_week - weekly_mean
    # Counts are roughly Poisson, so the mean approximates the variance.
    shrinkage = try_divide(
        LEVEL_SHIFT_STD_ERRORS**2 * greatest(weekly_mean, last_week), shift * shift
    )
    return weekly_mean + shift * greatest(1 - shrinkage, lit(0))


def _expected_by_weekday(daily_counts: DataFrame, history: TimeWindow) -> DataFrame:
    age_days = datediff(lit(history.last_day), "day")
    full_weeks = max(((history.last_day - history.first_day).days + 1) // 7, 1)
    level_weeks = min(LEVEL_WEEKS, full_weeks)
    seasonality_weeks = min(SEASONALITY_WEEKS, full_weeks)

    def sum_recent_trips(weeks: int, condition: Column | bool = True) -> Column:
        return sum_or_zero(when((age_days < 7 * weeks) & condition, col("count")))

    weekday_stats = (
        daily_counts.withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .groupBy("pickup_borough", "weekday")
        .agg(
            _estimate_level(
                sum_recent_trips(level_weeks) / level_weeks, sum_recent_trips(1)
            ).alias("weekly_level"),
            sum_recent_trips(seasonality_weeks, weekday("day") == col("weekday")).alias(
                "on_weekday"
            ),
            sum_recent_trips(seasonality_weeks).alias("on_any_day"),
        )
    )
    city_window = Window.partitionBy("weekday")
    city_share = (F.sum("on_weekday").over(city_window) + 1) / (
        F.sum("on_any_day").over(city_window) + 7
    )
    smoothed_share = (col("on_weekday") + PRIOR_TRIPS * city_share) / (
        col("on_any_day") + PRIOR_TRIPS
    )
    expected = (col("weekly_level") * smoothed_share).alias("expected")
    return weekday_stats.select("pickup_borough", "weekday", expected)
