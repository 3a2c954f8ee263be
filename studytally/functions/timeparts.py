"""Time-of-day and calendar parts of naive (``timestamp_ntz``) timestamps.

All parts are taken from the naive value, so no session time zone is ever
applied.  An entry stamped exactly at 00:00:00.000000 has an unknown time of
day; one microsecond later is a known time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Shapes a log timestamp may take in text: a bare date, whole seconds, or
# seconds with one to six fraction digits.
TS_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> Column:
    """A date literal or column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def day_of(ts: ColumnOrName) -> Column:
    """Calendar date of a naive timestamp."""
    return F.to_date(_col(ts))


def midnight(day) -> Column:
    """Midnight (00:00) of a date, as a naive timestamp."""
    return as_date(day).cast("timestamp_ntz")


def is_unknown_time(ts: ColumnOrName) -> Column:
    """True when the timestamp is exactly midnight, meaning the time is unknown."""
    t = _col(ts)
    return t == F.to_date(t).cast("timestamp_ntz")


def hour_of(ts: ColumnOrName) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(_col(ts))


def minute_of_day(ts: ColumnOrName) -> Column:
    """Minutes since midnight, 0 to 1439; seconds are ignored."""
    t = _col(ts)
    return F.hour(t) * 60 + F.minute(t)


def after_cutoff(ts: ColumnOrName, as_of, days_back: int) -> Column:
    """``ts`` strictly after midnight of ``as_of`` minus ``days_back`` days.

    Written against the raw timestamp so that the predicate reaches the
    Parquet scan.
    """
    return _col(ts) > midnight(F.date_sub(as_date(as_of), days_back))


def combine_date_and_clock(day_ts: ColumnOrName, clock_ts: ColumnOrName) -> Column:
    """The date of ``day_ts`` at the time of day of ``clock_ts``, to the microsecond."""
    clock = _col(clock_ts)
    time_of_day = clock - F.to_date(clock).cast("timestamp_ntz")
    return F.to_date(_col(day_ts)).cast("timestamp_ntz") + time_of_day


def parse_ts(text: ColumnOrName, strict: bool = True) -> Column:
    """Parse log timestamp text (date, whole seconds or 1-6 fraction digits).

    Text of another shape, or an impossible date such as 2023-02-30, gives
    null when ``strict`` is false and fails the query when it is true.
    """
    t = _col(text)
    parsed = F.when(t.rlike(TS_TEXT_PATTERN), t.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    return F.when(t.isNull(), None).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("unparseable timestamp: "), t)).cast("timestamp_ntz"))
    )


def time_parts(ts: ColumnOrName) -> Column:
    """Struct of the calendar ``day``, ``hour`` (0-23) and ``minute_of_day`` (0-1439)."""
    t = _col(ts)
    return F.struct(
        F.to_date(t).alias("day"), F.hour(t).alias("hour"), minute_of_day(t).alias("minute_of_day")
    )
