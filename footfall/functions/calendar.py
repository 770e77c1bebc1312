"""Periods, calendar buckets and elapsed time for ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` first convert these timestamps to
the session time zone, which shifts them around DST transitions. Nothing here depends on that zone.
"""

from dataclasses import dataclass
from datetime import date
from typing import Literal, get_args

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_sub,
    dayofweek,
    floor,
    hour,
    lit,
    make_dt_interval,
    to_date,
    trunc,
)

from footfall.functions.base import ColumnOrName, as_column

TimestampLike = str | date
Closed = Literal["both", "left", "right", "neither"]


def timestamp_literal(value: TimestampLike) -> Column:
    """Return a timestamp literal. A date without a time means midnight at the start of that day."""
    return lit(str(value)).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """A time interval. Both bounds are optional, and ``closed`` specifies which are inclusive.

    Bounds are timestamps, so a period that ends on a date includes only 00:00:00 of that day.
    """

    start: TimestampLike | None = None
    end: TimestampLike | None = None
    closed: Closed = "both"

    def __post_init__(self) -> None:
        if self.closed not in get_args(Closed):
            raise ValueError(
                f"closed must be one of {get_args(Closed)}, not {self.closed!r}"
            )

    @classmethod
    def before(cls, end: TimestampLike) -> "Period":
        return cls(end=end, closed="neither")

    @classmethod
    def after(cls, start: TimestampLike) -> "Period":
        return cls(start=start, closed="neither")

    def contains(self, time: ColumnOrName) -> Column:
        time = as_column(time)
        in_range = lit(True)
        if self.start is not None:
            start = timestamp_literal(self.start)
            in_range &= (
                time >= start if self.closed in ("both", "left") else time > start
            )
        if self.end is not None:
            end = timestamp_literal(self.end)
            in_range &= time <= end if self.closed in ("both", "right") else time < end
        return in_range

    def touches(self, day: ColumnOrName) -> Column:
        """Check whether a date is in the period's inclusive date range, for partition pruning."""
        in_range = lit(True)
        if self.start is not None:
            in_range &= as_column(day) >= to_date(timestamp_literal(self.start))
        if self.end is not None:
            in_range &= as_column(day) <= to_date(timestamp_literal(self.end))
        return in_range


ALL_TIME = Period()


def truncate_to_hour(time: ColumnOrName) -> Column:
    """Truncate the timestamp to the hour."""
    return to_date(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def truncate_to_week(time: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(to_date(time), "week")


def sunday_of(time: ColumnOrName) -> Column:
    """Return the Sunday on or before the timestamp."""
    day = to_date(time)
    return date_sub(day, dayofweek(day) - 1)


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month. Group by this, then format the labels."""
    return trunc(to_date(time), "month")


def month_label(day: ColumnOrName) -> Column:
    """Format a date as a year-month string, such as ``2012-07``."""
    return date_format(day, "yyyy-MM")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact elapsed seconds from start to end, as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from start to end, rounded toward negative infinity."""
    return floor(seconds_between(start, end)).cast("bigint")


def time_bucket_index(time: ColumnOrName, seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(whole_seconds_between(timestamp_literal("1970-01-01"), time) / seconds)
