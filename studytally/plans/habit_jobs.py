"""Jobs for study habits and for charts on each learner's own scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytally.operators import calendar, daily, habits
from studytally.plans.daily_jobs import AS_OF, DAILY_TOTALS_SQL
from studytally.sources.tables import read_log, read_table
from studytally.sources.workspace import run_folder


def covered_study_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner and day: minutes logged, and minutes covered with overlapping entries counted once."""
    return habits.covered_time(read_log(spark, tables_dir))


def study_streaks(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per learner: every unbroken run of study days, the longest and the current one marked."""
    return habits.study_streaks(read_log(spark, tables_dir), as_of)


def weekly_share_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner and week: each activity's minutes and share of the week."""
    return habits.weekly_shares(read_log(spark, tables_dir))


def heatmap_own_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner and observed day: the heatmap cell, coloured against the learner's largest day."""
    return calendar.own_scale_cells(daily.daily_totals(read_log(spark, tables_dir)))


def target_bands_own_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of learners with a daily target, classed on a scale from their quietest to their busiest day."""
    learners = read_table(spark, tables_dir, "learners").where(F.col("daily_target_minutes").isNotNull())
    targets = learners.select("user_id", F.col("daily_target_minutes").alias("target"))
    return calendar.own_scale_bands(daily.daily_totals(read_log(spark, tables_dir)).join(targets, "user_id"))


def standardise_activities(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give all spellings of an activity one name per learner; write ``names`` and the renamed ``log``, return the names."""
    out = out_dir or run_folder(spark, "standardise_activities")
    log = read_log(spark, tables_dir)
    habits.activity_names(log, read_table(spark, tables_dir, "category_presets")).write.mode("overwrite").parquet(f"{out}/names")
    names = spark.read.parquet(f"{out}/names")
    habits.rename_activities(log, names).write.mode("overwrite").parquet(f"{out}/log")
    return names


# DuckDB statements over the tables (registered as views under their names)
# that state what the jobs above return.

COVERED_STUDY_TIME_SQL = """
WITH e AS (
  SELECT user_id, ts, date_trunc('day', ts)::TIMESTAMP AS midnight, ts - minutes * INTERVAL 1 MINUTE AS began
  FROM log_entries WHERE ts <> date_trunc('day', ts) AND minutes BETWEEN 1 AND 1440),
p AS (
  SELECT user_id, midnight::DATE AS day, epoch_us(greatest(began, midnight)) AS a, epoch_us(ts) AS b FROM e
  UNION ALL
  SELECT user_id, began::DATE, epoch_us(began), epoch_us(midnight) FROM e WHERE began < midnight),
r AS (
  SELECT *, max(b) OVER (PARTITION BY user_id, day ORDER BY a, b
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM p)
SELECT user_id, day, sum(b - a) / 60e6 AS logged_minutes,
  sum(greatest(b - greatest(a, COALESCE(reached, a)), 0)) / 60e6 AS covered_minutes
FROM r GROUP BY ALL
"""
STUDY_STREAKS_SQL = """
WITH d AS (
  SELECT user_id, ts::DATE AS day, sum(minutes) AS m FROM log_entries
  WHERE ts::DATE <= DATE '2024-12-31' GROUP BY ALL HAVING sum(minutes) > 0),
first_days AS (
  SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM d AS e WHERE e.user_id = d.user_id AND e.day = d.day - 1)),
s AS (
  SELECT d.user_id, max(f.day) AS start_day, d.day, d.m
  FROM d JOIN first_days f ON f.user_id = d.user_id AND f.day <= d.day GROUP BY ALL),
r AS (
  SELECT user_id, start_day, max(day) AS end_day, count(*) AS days, sum(m)::BIGINT AS minutes FROM s GROUP BY ALL)
SELECT *, days = max(days) OVER (PARTITION BY user_id) AS is_longest, end_day = DATE '2024-12-31' AS is_current FROM r
"""
WEEKLY_SHARE_BY_ACTIVITY_SQL = """
WITH w AS (
  SELECT user_id, date_trunc('week', ts)::DATE AS week_start, activity, COALESCE(sum(minutes), 0)::BIGINT AS minutes
  FROM log_entries WHERE ts IS NOT NULL AND activity IS NOT NULL GROUP BY ALL)
SELECT *, minutes::DOUBLE / NULLIF(sum(minutes) OVER (PARTITION BY user_id, week_start), 0) AS share FROM w
"""
HEATMAP_OWN_SCALE_SQL = f"""
WITH d AS ({DAILY_TOTALS_SQL}),
s AS (SELECT *, max(minutes) OVER (PARTITION BY user_id) AS scale_max FROM d)
SELECT user_id, day, floor((dayofyear(day) - 1 + isodow(date_trunc('year', day)) - 1) / 7)::INTEGER AS week,
  (isodow(day) - 1)::INTEGER AS weekday, minutes, scale_max,
  CASE WHEN scale_max > 0 THEN greatest(minutes::DOUBLE / scale_max, 0) END AS intensity
FROM s
"""
TARGET_BANDS_OWN_SCALE_SQL = f"""
WITH d AS ({DAILY_TOTALS_SQL}),
s AS (
  SELECT user_id, day, minutes, daily_target_minutes AS target,
    least(daily_target_minutes, min(minutes) OVER (PARTITION BY user_id)) AS lo,
    greatest(daily_target_minutes, max(minutes) OVER (PARTITION BY user_id)) AS hi
  FROM d JOIN learners USING (user_id) WHERE daily_target_minutes IS NOT NULL)
SELECT *, (minutes - lo)::DOUBLE / NULLIF(hi - lo, 0) AS position,
  CASE WHEN minutes >= least(lo + 1.25 * (target - lo), hi) THEN 'met'
       WHEN minutes <= lo + 0.75 * (target - lo) THEN 'below' ELSE 'near' END AS band
FROM s
"""
STANDARDISE_ACTIVITIES_SQL = """
WITH a AS (
  SELECT user_id, activity, trim(regexp_replace(activity, ' +', ' ', 'g'), ' ') AS tidied, count(*) AS entries
  FROM log_entries WHERE activity IS NOT NULL GROUP BY ALL),
b AS (SELECT *, lower(tidied) AS same, sum(entries) OVER (PARTITION BY user_id, tidied) AS n FROM a),
p AS (
  SELECT lower(trim(regexp_replace(value, ' +', ' ', 'g'), ' ')) AS same, min(value) AS value
  FROM category_presets WHERE kind = 'activity' AND value IS NOT NULL GROUP BY 1)
SELECT user_id, activity,
  COALESCE(value, first_value(tidied) OVER (PARTITION BY user_id, same ORDER BY n DESC, tidied)) AS name, entries
FROM b LEFT JOIN p USING (same)
"""
