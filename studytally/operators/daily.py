"""Day-grain reports: daily totals, gap-filled series, rolling means, padding.

Everything here first reduces raw entries to one row per key and day (a
partially aggregated shuffle, so a very active learner costs no more than a
quiet one), and only then builds calendars and windows on that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studytally.functions.timeparts import as_date, day_of
from studytally.operators._common import Keys, day_range, spread, summed
from studytally.schema import LEARNER


def daily_totals(log: DataFrame, keys: Keys = LEARNER) -> DataFrame:
    """Minutes per key and observed calendar day, over all history.

    Rows with a null ts are absent; null minutes are skipped and an all-null
    day sums to 0.  Null activities and special tags count.
    """
    return (
        log.filter(F.col("ts").isNotNull())
        .groupBy(*keys, day_of("ts").alias("day"))
        .agg(summed())
    )


def daily_activity_totals(log: DataFrame, keys: Keys = LEARNER) -> DataFrame:
    """Minutes per key, observed day and exact activity text; null activities absent."""
    return (
        log.filter(F.col("ts").isNotNull() & F.col("activity").isNotNull())
        .groupBy(*keys, day_of("ts").alias("day"), "activity")
        .agg(summed())
    )


def dense_days(daily: DataFrame, as_of, horizon: int, keys: Keys = LEARNER) -> DataFrame:
    """Fill the gaps of a day-grain table over a trailing horizon.

    ``daily`` holds (keys, day, minutes) over all history.  Per key the series
    runs from the later of its first observed day and ``as_of - horizon + 1``
    through ``as_of``; days without rows get 0.  A key whose first day is
    after ``as_of`` gets no rows.  Days after ``as_of`` never count.

    One grouped row per key carries its first day and a map of the days in
    the horizon (at most ``horizon`` entries); the calendar is exploded from
    it and filled by lookup, so ``daily`` is read once and never joined back.
    """
    end = as_date(as_of)
    start = F.date_sub(end, horizon - 1)
    in_horizon = (F.col("day") >= start) & (F.col("day") <= end)
    per_key = daily.groupBy(*keys).agg(
        F.min("day").alias("_first"),
        F.map_from_entries(F.collect_list(F.when(in_horizon, F.struct("day", "minutes")))).alias("_m"),
    )
    return (
        spread(per_key, keys)
        .select(
            *keys,
            "_m",
            # A keyless aggregate over no dated rows still gives one row, with
            # a null first day: it must give no calendar.
            F.explode(
                F.when(F.col("_first").isNotNull(), day_range(F.greatest(F.col("_first"), start), end))
            ).alias("day"),
        )
        .select(
            *keys,
            "day",
            F.coalesce(F.try_element_at("_m", F.col("day")), F.lit(0)).cast("bigint").alias("minutes"),
        )
    )


def fill_days(log: DataFrame, as_of, horizon: int = 365, keys: Keys = LEARNER) -> DataFrame:
    """Dense daily minutes per key over the trailing ``horizon`` days (idle days 0)."""
    return dense_days(daily_totals(log, keys), as_of, horizon, keys)


def rolling_average(dense: DataFrame, n: int = 7, keys: Keys = LEARNER) -> DataFrame:
    """Trailing mean of ``minutes`` over the row and the ``n - 1`` rows before it.

    Null for the first ``n - 1`` rows of each key.  The window runs on the
    day-grain series, at most ``horizon`` rows per key.
    """
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(1 - n, 0)
    return dense.withColumn(
        "rolling_avg",
        F.when(F.count("minutes").over(w) == n, F.sum("minutes").over(w) / F.lit(n)),
    )


def daily_trend(log: DataFrame, as_of, horizon: int = 365, n: int = 7, keys: Keys = LEARNER) -> DataFrame:
    """Dense daily minutes over the horizon with an ``n``-row rolling mean."""
    return rolling_average(fill_days(log, as_of, horizon, keys), n, keys)


def last_n_days(series: DataFrame, as_of, sizes: Sequence[int] = (7, 31, 365), keys: Keys = LEARNER) -> DataFrame:
    """Tails of a dense series ending at ``as_of``: its last ``n`` rows per key.

    The series has one row per day through ``as_of``, so its last ``n`` rows
    are the days after ``as_of - n``; the mean is not recomputed.  Each row is
    repeated once per tail that holds it, in one pass over the series.
    """
    end = as_date(as_of)
    tails = F.filter(F.array(*[F.lit(n) for n in sizes]), lambda n: F.col("day") > F.date_sub(end, n))
    return series.select(
        *keys, F.explode(tails).alias("n"), "day", "minutes", "rolling_avg"
    )


def pad_year(daily: DataFrame, keys: Keys = LEARNER, days: int = 365) -> DataFrame:
    """Prepend zero days so each key's calendar reaches ``days`` before its last day.

    Adds minutes 0 for every day from ``last - days`` through ``first - 1``.
    Inner gaps stay, and a longer history is neither padded nor cut.

    A window over the key's day rows finds its first and last day; the first
    day's row then also emits the padding days, so ``daily`` is read once.
    """
    per_key = Window.partitionBy(*keys)
    bounded = spread(daily, keys).select(
        *keys,
        "day",
        "minutes",
        F.min("day").over(per_key).alias("_first"),
        F.max("day").over(per_key).alias("_last"),
    )
    padding = F.transform(
        day_range(F.date_sub("_last", days), F.date_sub("_first", 1)),
        lambda d: F.struct(d.alias("day"), F.lit(0).cast("bigint").alias("minutes")),
    )
    own = F.array(F.struct(F.col("day").alias("day"), F.col("minutes").cast("bigint").alias("minutes")))
    rows = F.when(F.col("day") == F.col("_first"), F.concat(own, padding)).otherwise(own)
    return bounded.select(*keys, F.explode(rows).alias("r")).select(*keys, "r.day", "r.minutes")


def idle_day_counts(log: DataFrame, as_of, horizon: int = 365, keys: Keys = LEARNER) -> DataFrame:
    """Per key, days in the trailing horizon, how many had 0 minutes, and the rest."""
    dense = fill_days(log, as_of, horizon, keys)
    return dense.groupBy(*keys).agg(
        F.count("*").alias("days"),
        F.count_if(F.col("minutes") == 0).alias("idle_days"),
    ).withColumn("active_days", F.col("days") - F.col("idle_days"))


__all__ = [
    "daily_activity_totals",
    "daily_totals",
    "daily_trend",
    "dense_days",
    "fill_days",
    "idle_day_counts",
    "last_n_days",
    "pad_year",
    "rolling_average",
]
