"""Row filters of the report page: date range, include and exclude lists,
trailing windows, special cases and unknown times.

Each returns the kept rows unchanged.  Predicates compare the raw ``ts``
column with literals wherever the rule allows, so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytally.functions.labels import clock_label
from studytally.functions.timeparts import (
    after_cutoff,
    as_date,
    day_of,
    is_unknown_time,
    midnight,
    minute_of_day,
)
from studytally.operators._common import Keys
from studytally.schema import LEARNER, SPECIAL_TAG


def _to_date(value) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


def last_ts_per_key(log: DataFrame, keys: Keys = LEARNER) -> DataFrame:
    """Largest non-null ``ts`` per key (null when a key has no timestamp)."""
    return log.groupBy(*keys).agg(F.max("ts").alias("_last_ts"))


def filter_date_range(log: DataFrame, start, end, guarded: bool = True, keys: Keys = LEARNER) -> DataFrame:
    """Keep rows with midnight of ``start`` <= ts <= midnight after ``end``.

    With ``guarded`` (the page's behaviour) the range applies to a key only
    when ``start != end`` and midnight after ``end`` is at most that key's
    largest timestamp; otherwise all of the key's rows are kept.  Both bounds
    are inclusive, so unknown-time rows of the day after ``end`` are kept.
    Without ``guarded``, keeps rows whose calendar day lies in [start, end].
    """
    if not guarded:
        d = day_of("ts")
        return log.filter((d >= as_date(start)) & (d <= as_date(end)))
    if _to_date(start) == _to_date(end):
        return log
    lo = midnight(start)
    hi = midnight(F.date_add(as_date(end), 1))
    in_range = (F.col("ts") >= lo) & (F.col("ts") <= hi)
    # The guard depends on each key's last timestamp: join a per-key aggregate
    # rather than a window, so a very active learner is not one task.  For the
    # whole log it is a scalar subquery, computed once.
    if not keys:
        applies = F.coalesce(hi <= log.groupBy().agg(F.max("ts")).scalar(), F.lit(False))
        return log.filter(~applies | in_range)
    joined = log.join(last_ts_per_key(log, keys), list(keys))
    applies = F.coalesce(hi <= F.col("_last_ts"), F.lit(False))
    return joined.filter(~applies | in_range).drop("_last_ts")


def filter_include(log: DataFrame, activities: Sequence[str] = (), tags: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose activity is in ``activities`` and tag is in ``tags``.

    An empty list keeps every row for its column; a null value fails a
    non-empty list.  Matching is exact text.
    """
    out = log
    if activities:
        out = out.filter(F.col("activity").isin(list(activities)))
    if tags:
        out = out.filter(F.col("tag").isin(list(tags)))
    return out


def filter_exclude(log: DataFrame, activities: Sequence[str] = (), tags: Sequence[str] = ()) -> DataFrame:
    """Drop rows whose activity or tag is listed; rows with nulls survive."""
    out = log
    if activities:
        out = out.filter(~F.coalesce(F.col("activity").isin(list(activities)), F.lit(False)))
    if tags:
        out = out.filter(~F.coalesce(F.col("tag").isin(list(tags)), F.lit(False)))
    return out


def trailing_window(log: DataFrame, as_of, n: int) -> DataFrame:
    """Rows with ts strictly after midnight of ``as_of`` minus ``n`` days; no upper bound."""
    return log.filter(after_cutoff("ts", as_of, n))


def trailing_days(log: DataFrame, as_of, n: int) -> DataFrame:
    """Rows whose calendar date is later than ``as_of`` minus ``n`` days; no upper bound."""
    return log.filter(F.col("ts") >= midnight(F.date_sub(as_date(as_of), n - 1)))


def drop_special(log: DataFrame, tag: str = SPECIAL_TAG) -> DataFrame:
    """Drop rows tagged exactly ``tag``; null tags are kept."""
    return log.filter(~F.col("tag").eqNullSafe(tag))


def known_time_only(log: DataFrame) -> DataFrame:
    """Drop rows with a null ts or a ts exactly at midnight (time unknown)."""
    return log.filter(F.col("ts").isNotNull() & ~is_unknown_time("ts"))


def time_of_day_points(log: DataFrame, keys: Keys = LEARNER) -> DataFrame:
    """One point per known-time entry: minute of day, clock label, duration.

    A null comment becomes a single space; an empty one stays empty.
    """
    return known_time_only(log).select(
        *keys,
        "ts",
        minute_of_day("ts").cast("int").alias("minute_of_day"),
        clock_label("ts").alias("clock"),
        "minutes",
        "activity",
        F.coalesce(F.col("comment"), F.lit(" ")).alias("comment"),
    )


def entry_time_parts(log: DataFrame, keys: Keys = LEARNER) -> DataFrame:
    """Day, hour, minute of day and the unknown-time flag of each timed entry."""
    return log.filter(F.col("ts").isNotNull()).select(
        *keys,
        "ts",
        day_of("ts").alias("day"),
        F.hour("ts").cast("int").alias("hour"),
        minute_of_day("ts").cast("int").alias("minute_of_day"),
        is_unknown_time("ts").alias("unknown_time"),
    )


@dataclass(frozen=True)
class FilterSpec:
    """The page's filter settings: a date range and include/exclude lists."""

    date_min: object = None
    date_max: object = None
    include_activities: tuple[str, ...] = field(default_factory=tuple)
    include_tags: tuple[str, ...] = field(default_factory=tuple)
    exclude_activities: tuple[str, ...] = field(default_factory=tuple)
    exclude_tags: tuple[str, ...] = field(default_factory=tuple)


def apply_filters(log: DataFrame, spec: FilterSpec, keys: Keys = LEARNER, require_rows: bool = False) -> DataFrame:
    """Guarded date range, then include lists, then exclude lists.

    With ``require_rows`` an empty result raises, as the page stops there.
    """
    out = log
    if spec.date_min is not None and spec.date_max is not None:
        out = filter_date_range(out, spec.date_min, spec.date_max, guarded=True, keys=keys)
    out = filter_include(out, spec.include_activities, spec.include_tags)
    out = filter_exclude(out, spec.exclude_activities, spec.exclude_tags)
    if require_rows and out.isEmpty():
        raise ValueError("the filters leave no rows")
    return out
