"""Time interval operators: peak concurrency and sessionization.

Both need each key's rows sorted by time, and a skewed key may hold a third of all rows. Rows are
therefore bucketed by time. The expensive work runs per key and bucket, and the per-key sort only
sees one summary row per bucket.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
    stack,
    struct,
)

from tripmill.functions.times import truncate_to_date, time_bucket_index

SWEEP_BUCKET_DURATION = timedelta(minutes=5)


def daily_peak_concurrency(
    intervals: DataFrame, key: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return peak concurrency (`peak`) and when it is first reached (`peak_at`) per key and `day`.

    Intervals are half-open, [start, end), and must end after they start. An interval that crosses
    midnight counts toward both days.
    """
    day = col("day")
    last_day = truncate_to_date(col(end_col) - lit(timedelta.resolution))
    clipped_start = greatest(start_col, day.cast("timestamp_ntz"))
    clipped_end = least(end_col, date_add(day, 1).cast("timestamp_ntz"))
    deltas = stack(lit(2), clipped_start, lit(1), clipped_end, lit(-1)).alias(
        "at", "step"
    )
    net_deltas = (
        intervals.withColumn(
            "day", explode(sequence(truncate_to_date(start_col), last_day))
        )
        .select(*key, day, deltas)
        .groupBy(*key, "day", "at")
        .agg(F.sum("step").alias("step"))
        .withColumn("slot", time_bucket_index("at", SWEEP_BUCKET_DURATION))
    )
    bucket_window = Window.partitionBy("slot", *key, "day").orderBy("at")
    bucket_summaries = (
        net_deltas.withColumn("level", F.sum("step").over(bucket_window))
        .groupBy("slot", *key, "day")
        .agg(
            F.sum("step").alias("step"),
            _earliest_peak(col("level"), col("at")).alias("top"),
        )
    )
    day_window = Window.partitionBy(*key, "day").orderBy("slot")
    return (
        bucket_summaries.withColumn(
            "level", F.sum("step").over(day_window) - col("step") + col("top.peak")
        )
        .groupBy(*key, "day")
        .agg(_earliest_peak(col("level"), col("top.peak_at")).alias("top"))
        .select(*key, "day", "top.peak", "top.peak_at")
    )


def build_partial_sessions(
    events: DataFrame, key: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Pre-aggregate events into `first`, `last` and `events` per key and `gap`-sized time bucket.

    Events in the same bucket always belong to the same session, so no session boundary is lost.
    """
    return (
        events.groupBy(*key, time_bucket_index(time_col, gap).alias("slot"))
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            count("*").alias("events"),
        )
        .drop("slot")
    )


def merge_sessions(
    sessions: DataFrame, key: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge partial and existing sessions that overlap or are at most `gap` apart."""
    key_window = Window.partitionBy(*key).orderBy("first", "last")
    session_cutoff = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    return (
        sessions.withColumn("starts_anew", col("first") > session_cutoff)
        .withColumn("session", count_if("starts_anew").over(key_window))
        .groupBy(*key, "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )


def find_sessions_within_gap(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], gap: timedelta
) -> DataFrame:
    """Return existing sessions that an incoming partial session with the same key would extend.

    The join key includes the day, so a hot key only pairs the few sessions that share a day.
    """
    start = col("first") - lit(gap)
    end = col("last") + lit(gap)
    session_days = existing.withColumn(
        "day", explode(sequence(truncate_to_date(start), truncate_to_date(end)))
    )
    endpoints = incoming.select(*key, explode(array("first", "last")).alias("at"))
    candidates = session_days.join(
        endpoints.withColumn("day", truncate_to_date("at")), [*key, "day"]
    )
    return (
        candidates.filter(col("at").between(start, end))
        .select(*existing.columns)
        .distinct()
    )


def _earliest_peak(concurrency: Column, timestamp: Column) -> Column:
    return F.min(
        struct(
            (-concurrency).alias("depth"),
            timestamp.alias("peak_at"),
            concurrency.alias("peak"),
        )
    )
