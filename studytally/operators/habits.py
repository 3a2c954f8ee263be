"""Reports on study habits: time really covered, streaks, weekly shares and tidy activity names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytally.functions.timeparts import as_date, is_unknown_time, midnight
from studytally.operators._common import Keys, summed
from studytally.operators.daily import daily_totals
from studytally.schema import LEARNER

_MINUTE = 60_000_000
_DAY = 1440 * _MINUTE
#: Parts over which the rows of one learner or activity are spread in joins.
_LANES = 16


def _micros_of_day(ts: str) -> Column:
    seconds = F.date_part(F.lit("SECOND"), F.col(ts))
    return (F.hour(ts) * 60 + F.minute(ts)).cast("bigint") * _MINUTE + (seconds * 1_000_000).cast("bigint")


def covered_time(log: DataFrame, keys: Keys = LEARNER) -> DataFrame:
    """Per key and day, ``logged_minutes`` and ``covered_minutes`` (overlapping time counted once).

    An entry covers its minutes up to ``ts``; what lies before midnight belongs to the day before. Only
    entries with a known time and 1 to 1440 minutes count. Entries that start together are merged before
    the days are sorted, so repeats cost nothing there.
    """
    timed = log.where(F.col("ts").isNotNull() & ~is_unknown_time("ts") & F.col("minutes").between(1, 1440))
    spans = timed.select(*keys, F.to_date("ts").alias("day"), _micros_of_day("ts").alias("end"), "minutes")
    start = F.col("end") - F.col("minutes") * _MINUTE
    today = F.struct(F.col("day"), F.greatest(start, F.lit(0)).alias("start"), F.col("end"))
    before = F.struct(F.date_sub("day", 1).alias("day"), (start + _DAY).alias("start"), F.lit(_DAY).alias("end"))
    parts = spans.select(*keys, F.explode(F.when(start < 0, F.array(today, before)).otherwise(F.array(today))).alias("p"))
    merged = (
        parts.select(*keys, "p.*")
        .groupBy(*keys, "day", "start")
        .agg(F.max("end").alias("end"), F.sum(F.col("end") - F.col("start")).alias("logged"))
    )
    earlier = Window.partitionBy(*keys, "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(earlier), F.lit(0))
    fresh = merged.withColumn("covered", F.greatest(F.col("end") - F.greatest("start", reached), F.lit(0)))
    return fresh.groupBy(*keys, "day").agg(
        (F.sum("logged") / _MINUTE).alias("logged_minutes"), (F.sum("covered") / _MINUTE).alias("covered_minutes")
    )


def study_streaks(log: DataFrame, as_of, keys: Keys = LEARNER) -> DataFrame:
    """Unbroken runs of days with more than 0 minutes, up to ``as_of``.

    ``is_longest`` marks every run as long as the key's longest, ``is_current`` the one that ends on ``as_of``.
    """
    end = as_date(as_of)
    days = daily_totals(log.where(F.col("ts") < midnight(F.date_add(end, 1))), keys).where("minutes > 0")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    # Days of one run are as far apart as their places, so the difference names the run.
    runs = days.withColumn("_run", F.date_sub("day", place)).groupBy(*keys, "_run").agg(
        F.min("day").alias("start_day"),
        F.max("day").alias("end_day"),
        F.count("*").alias("days"),
        F.sum("minutes").alias("minutes"),
    )
    longest = F.max("days").over(Window.partitionBy(*keys))
    return runs.drop("_run").select("*", (F.col("days") == longest).alias("is_longest"), (F.col("end_day") == end).alias("is_current"))


def weekly_shares(log: DataFrame, keys: Keys = LEARNER) -> DataFrame:
    """Minutes per key, week (by its Monday) and activity, and their share of the week; null if the week sums to 0."""
    weeks = (
        log.where(F.col("ts").isNotNull() & F.col("activity").isNotNull())
        .groupBy(*keys, F.trunc("ts", "week").alias("week_start"), "activity")
        .agg(summed())
    )
    whole = F.sum("minutes").over(Window.partitionBy(*keys, "week_start"))
    return weeks.withColumn("share", F.col("minutes") / F.nullif(whole, F.lit(0).cast("bigint")))


def tidy(text: str) -> Column:
    """Text without spaces at its ends and with single spaces inside."""
    return F.trim(F.regexp_replace(text, " +", " "))


def activity_names(log: DataFrame, presets: DataFrame) -> DataFrame:
    """One ``name`` for all spellings of an activity, per ``user_id`` and exact ``activity``, with its ``entries``.

    Spellings are the same if they differ only in case and in spaces. A preset gives the name, or else the
    learner's most frequent tidied spelling; ties go to the smallest text.
    """
    lane = F.pmod(F.hash("user_id"), F.lit(_LANES))
    used = log.where(F.col("activity").isNotNull()).groupBy("user_id", "activity").agg(F.count("*").alias("entries"))
    used = used.withColumn("_tidy", tidy("activity")).withColumn("_same", F.lower("_tidy")).withColumn("_lane", lane)
    used = used.withColumn("_n", F.sum("entries").over(Window.partitionBy("user_id", "_same", "_tidy")))
    best = F.min(F.struct(-F.col("_n"), F.col("_tidy").alias("text"))).over(Window.partitionBy("user_id", "_same"))
    offered = (
        presets.where((F.col("kind") == "activity") & F.col("value").isNotNull())
        .groupBy(F.lower(tidy("value")).alias("_same"))
        .agg(F.min("value").alias("_preset"))
        .withColumn("_lane", F.explode(F.sequence(F.lit(0), F.lit(_LANES - 1))))
    )
    named = used.withColumn("_own", best["text"]).join(offered, ["_same", "_lane"], "left")
    return named.select("user_id", "activity", F.coalesce("_preset", "_own").alias("name"), "entries")


def rename_activities(log: DataFrame, names: DataFrame) -> DataFrame:
    """The log with each activity replaced by its name; all other columns and null activities stay.

    Only changed spellings are joined, and the rows of a frequent one are spread over several keys.
    """
    changed = names.where("name <> activity").select(
        "user_id", "activity", "name", F.explode(F.sequence(F.lit(0), F.lit(_LANES - 1))).alias("_lane")
    )
    lane = F.pmod(F.hash("ts", "minutes", "comment"), F.lit(_LANES))
    joined = log.withColumn("_lane", lane).join(changed, ["user_id", "activity", "_lane"], "left")
    return joined.withColumn("activity", F.coalesce("name", "activity")).select(log.columns)
