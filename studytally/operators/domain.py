"""Filter choices and learner-level joins: category domains and account overviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytally.functions.timeparts import as_date, day_of
from studytally.operators._common import Keys
from studytally.schema import LEARNER

KINDS = ("activity", "tag")


def category_domain(log: DataFrame, presets: DataFrame, keys: Keys = LEARNER) -> DataFrame:
    """Per key and kind, the values a filter offers: all presets plus every value seen.

    Values are exact text and null is never a value.  The preset table is a
    list shared by all keys: it is grouped into one array per kind, copied once per
    shuffle partition, and joined on kind and a hash of the key, so the keys of
    one kind are spread over all tasks whatever the size of either table.
    """
    seen = (
        log.select(*keys, F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in KINDS])).alias("kv"))
        .select(*keys, "kv.kind", "kv.value")
    )
    every_key = seen.select(*keys, "kind").distinct()
    preset_lists = presets.groupBy("kind").agg(F.collect_set("value").alias("_values"))
    lanes = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    preset_lists = preset_lists.withColumn("_lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    offered = (
        every_key.withColumn("_lane", F.pmod(F.hash(*keys), F.lit(lanes)))
        .join(preset_lists, ["kind", "_lane"])
        .select(*keys, "kind", F.explode("_values").alias("value"))
    )
    return seen.filter(F.col("value").isNotNull()).unionByName(offered).distinct()


def learner_overview(learners: DataFrame, log: DataFrame, as_of, days: int = 30) -> DataFrame:
    """One row per learner: settings, log extent and totals, and recent target attainment.

    ``recent_days`` counts the dates of the last ``days`` days (through
    ``as_of``) with at least one row; ``met_days`` those whose minutes reach
    the learner's daily target (null without a target).  Log rows of unknown
    learners are ignored.
    """
    end = as_date(as_of)
    start = F.date_sub(end, days - 1)
    d = day_of("ts")
    per_day = (
        log.groupBy("user_id", d.alias("day"))
        .agg(F.count("*").alias("_rows"), F.sum("minutes").alias("_m"), F.max("ts").alias("_last"))
    )
    agg = per_day.groupBy("user_id").agg(
        F.sum("_rows").alias("entries"),
        F.sum("_m").alias("_total"),
        F.max("_last").alias("last_ts"),
        F.collect_list(
            F.when((F.col("day") >= start) & (F.col("day") <= end), F.coalesce(F.col("_m"), F.lit(0)))
        ).alias("_recent"),
    )
    j = learners.join(agg, "user_id", "left")
    target = F.col("daily_target_minutes")
    recent = F.coalesce(F.col("_recent"), F.array().cast("array<bigint>"))
    return j.select(
        "user_id",
        "handle",
        target.alias("daily_target_minutes"),
        F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("bigint").alias("total_minutes"),
        "last_ts",
        F.size(recent).cast("bigint").alias("recent_days"),
        F.when(target.isNotNull(), F.size(F.filter(recent, lambda m: m >= target)).cast("bigint")).alias("met_days"),
    )
