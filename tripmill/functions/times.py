"""Arithmetic on timezone-naive timestamps.

Trip timestamps have no time zone. Spark's `date_format`, `date_trunc` and `timestampdiff` first
convert them to the session time zone, which shifts them by an hour at daylight saving transitions.
The functions here are independent of the session time zone.
"""

from calendar import monthrange
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import explode, floor, lit, sequence, substring_index, trunc

from tripmill.functions import ColumnOrName, as_column


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used to timestamp extracts and responses."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_date(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(truncate_to_date(timestamp), "month")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")


def epoch_second(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since `datetime.min`, for comparing timestamps at second precision."""
    return whole_seconds_between(timestamp_ntz_literal(datetime.min), timestamp)


def time_bucket_index(timestamp: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket that contains the timestamp."""
    return floor(epoch_second(timestamp) / bucket_size.total_seconds())


def count_minute_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count minute boundaries crossed: 10:00:59 to 10:01:00 is 1, and 10:00:00 to 10:00:59 is 0."""
    minute = timedelta(minutes=1)
    return time_bucket_index(end, minute) - time_bucket_index(start, minute)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def explode_date_range(first: date, last: date) -> Column:
    """Generate one row per day from `first` to `last`, inclusive."""
    return explode(sequence(lit(first), lit(last)))


def month_range(first: date, last: date) -> list[date]:
    """Return the start date of each month from the month of `first` through that of `last`."""
    month_indices = range(
        first.year * 12 + first.month - 1, last.year * 12 + last.month
    )
    return [
        date(year, month + 1, 1)
        for year, month in (divmod(n, 12) for n in month_indices)
    ]


@dataclass(frozen=True)
class TimeWindow:
    """A half-open time interval from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a window must end after it starts, got {self.start} to {self.end}"
            )

    @classmethod
    def of_days(cls, first: date, last: date) -> "TimeWindow":
        """Create a window covering the full days from `first` to `last`, inclusive."""
        return cls(
            datetime.combine(first, time()),
            datetime.combine(last, time()) + timedelta(1),
        )

    @classmethod
    def of_month(cls, day: date) -> "TimeWindow":
        """Create a window for the calendar month that contains `day`."""
        return cls.of_days(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    @property
    def first_day(self) -> date:
        return self.start.date()

    @property
    def last_day(self) -> date:
        return (self.end - timedelta.resolution).date()

    def whole_days(self) -> "TimeWindow":
        """Return the window expanded to day boundaries at both ends."""
        return TimeWindow.of_days(self.first_day, self.last_day)

    def covers(self, other: "TimeWindow") -> bool:
        return self.start <= other.start and other.end <= self.end

    def holds(self, timestamp: ColumnOrName) -> Column:
        """Return whether the timestamp falls within the window.

        Spark doesn't skip Parquet row groups on `timestamp_ntz` predicates, so this filter alone
        scans every row. `Table.read_window` also prunes date partitions.
        """
        timestamp = as_column(timestamp)
        return (timestamp >= timestamp_ntz_literal(self.start)) & (
            timestamp < timestamp_ntz_literal(self.end)
        )
