import random
from datetime import datetime, time, timedelta

from tests.support import at, collect_sorted_rows
from tripmill.operators import spans
from tripmill.sources.datasets import create_literal_df

START = at("2019-03-09 22:00")
GAP = timedelta(minutes=30)


def test_daily_peak_concurrency_matches_brute_force(spark):
    rng = random.Random(5)
    starts = [START + timedelta(minutes=rng.randrange(400)) for _ in range(150)]
    rows = [
        (rng.choice("ab"), s, s + timedelta(minutes=rng.randint(1, 90))) for s in starts
    ]
    rows += [
        ("c", START, at("2019-03-10")),
        ("d", START, at("2019-03-12 00:00:00.000001")),
    ]

    midnights = [
        datetime.combine(START.date() + timedelta(n), time()) for n in range(5)
    ]
    expected = {}
    for timestamp in sorted({start for _, start, _ in rows} | set(midnights)):
        for key in "abcd":
            concurrency = sum(
                k == key and start <= timestamp < end for k, start, end in rows
            )
            if concurrency > expected.get((key, timestamp.date()), (0,))[0]:
                expected[key, timestamp.date()] = (concurrency, timestamp)

    intervals_df = create_literal_df(
        spark, rows, "key string, opened timestamp_ntz, closed timestamp_ntz"
    )
    peaks_df = spans.daily_peak_concurrency(intervals_df, ["key"], "opened", "closed")
    assert collect_sorted_rows(peaks_df) == sorted(
        (*key_and_date, *peak) for key_and_date, peak in expected.items()
    )


def test_incremental_sessionization_matches_single_batch(spark):
    rng = random.Random(6)
    deltas = [
        timedelta(0),
        timedelta(minutes=7),
        GAP,
        GAP + timedelta.resolution,
        5 * GAP,
    ]
    expected, events, event_time = [], [], START
    for delta in [5 * GAP, *rng.choices(deltas, k=200)]:
        event_time += delta
        events.append(("a", event_time))
        _, session_start, _, event_count = (
            ("a", event_time, event_time, 0) if delta > GAP else expected.pop()
        )
        expected.append(("a", session_start, event_time, event_count + 1))
    rng.shuffle(events)

    def build_partials(rows):
        events_df = create_literal_df(spark, rows, "key string, time timestamp_ntz")
        return spans.build_partial_sessions(events_df, ["key"], "time", GAP)

    initial_df = spans.merge_sessions(build_partials(events[:90]), ["key"], GAP)
    assert (
        collect_sorted_rows(spans.merge_sessions(build_partials(events), ["key"], GAP))
        == expected
    )
    assert (
        collect_sorted_rows(
            spans.merge_sessions(
                initial_df.union(build_partials(events[90:])), ["key"], GAP
            )
        )
        == expected
    )
