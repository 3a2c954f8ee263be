"""Jobs for the day-grain reports, one per report, over a folder of tables.

Each job takes ``(spark, tables_dir)`` plus its parameters (with the page's
settings as defaults) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytally.operators import daily
from studytally.operators import calendar
from studytally.schema import LEARNER
from studytally.sources.tables import read_log, read_table

# Report date used when a job is run without one.
AS_OF = _dt.date(2024, 12, 31)


def daily_trend(spark: SparkSession, tables_dir: str, as_of=AS_OF, horizon: int = 365, n: int = 7) -> DataFrame:
    """Per learner: minutes on each of the last ``horizon`` days and an ``n``-day rolling mean."""
    return daily.daily_trend(read_log(spark, tables_dir), as_of, horizon, n, LEARNER)


def global_daily_trend(spark: SparkSession, tables_dir: str, as_of=AS_OF, horizon: int = 365, n: int = 7) -> DataFrame:
    """All learners as one log: minutes per day over the horizon with a rolling mean."""
    return daily.daily_trend(read_log(spark, tables_dir), as_of, horizon, n, keys=())


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner and observed day, the minutes logged."""
    return daily.daily_totals(read_log(spark, tables_dir))


def daily_activity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner, observed day and activity, the minutes logged."""
    return daily.daily_activity_totals(read_log(spark, tables_dir))


def fill_days(spark: SparkSession, tables_dir: str, as_of=AS_OF, horizon: int = 30) -> DataFrame:
    """Per learner, a dense series of daily minutes over a recent horizon."""
    return daily.fill_days(read_log(spark, tables_dir), as_of, horizon)


def rolling_average(spark: SparkSession, tables_dir: str, as_of=AS_OF, horizon: int = 365, n: int = 30) -> DataFrame:
    """Per learner, an ``n``-row trailing mean over the dense series of the last year."""
    return daily.daily_trend(read_log(spark, tables_dir), as_of, horizon, n)


def last_n_days(spark: SparkSession, tables_dir: str, as_of=AS_OF, sizes=(7, 31, 365)) -> DataFrame:
    """Week, month and year tails of each learner's rolling series."""
    series = daily.daily_trend(read_log(spark, tables_dir), as_of, 365, 7)
    return daily.last_n_days(series, as_of, sizes)


def pad_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner, daily totals preceded by zero days back to a year before the last day."""
    return daily.pad_year(daily.daily_totals(read_log(spark, tables_dir)))


def idle_day_counts(spark: SparkSession, tables_dir: str, as_of=AS_OF, horizon: int = 365) -> DataFrame:
    """Per learner, days in the last year of history and how many were idle."""
    return daily.idle_day_counts(read_log(spark, tables_dir), as_of, horizon)


def calendar_heatmap(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 200) -> DataFrame:
    """Per learner and observed day, the heatmap cell position and intensity."""
    return calendar.calendar_cells(daily.daily_totals(read_log(spark, tables_dir)), lo, hi)


def target_bands(spark: SparkSession, tables_dir: str, soft: float = 0.25) -> DataFrame:
    """Observed days of learners with a daily target, classed below / near / met."""
    days = daily.daily_totals(read_log(spark, tables_dir))
    learners = read_table(spark, tables_dir, "learners").filter(F.col("daily_target_minutes").isNotNull())
    with_target = days.join(
        learners.select("user_id", F.col("daily_target_minutes").alias("target")), "user_id"
    )
    return calendar.target_bands(with_target, soft=soft)


# DuckDB statements over the tables (registered as views under their names)
# that state what the jobs above return with their default parameters.

DAILY_TOTALS_SQL = """
SELECT user_id, CAST(ts AS DATE) AS day, CAST(COALESCE(SUM(minutes), 0) AS BIGINT) AS minutes
FROM log_entries WHERE ts IS NOT NULL GROUP BY ALL
"""

DAILY_ACTIVITY_TOTALS_SQL = """
SELECT user_id, CAST(ts AS DATE) AS day, activity, CAST(COALESCE(SUM(minutes), 0) AS BIGINT) AS minutes
FROM log_entries WHERE ts IS NOT NULL AND activity IS NOT NULL GROUP BY ALL
"""


def dense_series_sql(horizon: int, n: int, keyed: bool = True, as_of: str = "2024-12-31") -> str:
    """Dense daily series with an n-row rolling mean, per learner or for the whole log."""
    k = "user_id" if keyed else "0"
    part = "PARTITION BY user_id" if keyed else ""
    out_key = "user_id, " if keyed else ""
    return f"""
WITH d AS (
  SELECT {k} AS k, CAST(ts AS DATE) AS day, SUM(minutes) AS m
  FROM log_entries WHERE ts IS NOT NULL GROUP BY ALL),
f AS (SELECT k, MIN(day) AS first_day FROM d GROUP BY k),
spine AS (
  SELECT f.k, CAST(g.day AS DATE) AS day
  FROM f CROSS JOIN LATERAL (
    SELECT unnest(generate_series(CAST(greatest(f.first_day, DATE '{as_of}' - {horizon - 1}) AS TIMESTAMP),
                                  CAST(DATE '{as_of}' AS TIMESTAMP), INTERVAL 1 DAY)) AS day) g
  WHERE f.first_day <= DATE '{as_of}'),
s AS (
  SELECT spine.k AS user_id, spine.day, CAST(COALESCE(d.m, 0) AS BIGINT) AS minutes
  FROM spine LEFT JOIN d ON spine.k = d.k AND spine.day = d.day)
SELECT {out_key}day, minutes,
  CASE WHEN COUNT(*) OVER w = {n} THEN CAST(SUM(minutes) OVER w AS DOUBLE) / {n} END AS rolling_avg
FROM s WINDOW w AS ({part} ORDER BY day ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)
"""


DAILY_TREND_SQL = dense_series_sql(365, 7)
GLOBAL_DAILY_TREND_SQL = dense_series_sql(365, 7, keyed=False)
ROLLING_AVERAGE_SQL = dense_series_sql(365, 30)
FILL_DAYS_SQL = f"SELECT user_id, day, minutes FROM ({dense_series_sql(30, 1)})"
LAST_N_DAYS_SQL = f"""
WITH t AS ({DAILY_TREND_SQL})
SELECT user_id, CAST(n AS INTEGER) AS n, day, minutes, rolling_avg
FROM t CROSS JOIN (VALUES (7), (31), (365)) AS s(n)
WHERE day > DATE '2024-12-31' - n
"""
IDLE_DAY_COUNTS_SQL = f"""
WITH t AS ({dense_series_sql(365, 1)})
SELECT user_id, COUNT(*) AS days, COUNT(*) FILTER (WHERE minutes = 0) AS idle_days,
       COUNT(*) FILTER (WHERE minutes <> 0) AS active_days
FROM t GROUP BY user_id
"""
PAD_YEAR_SQL = f"""
WITH d AS ({DAILY_TOTALS_SQL}),
b AS (SELECT user_id, MIN(day) AS lo, MAX(day) AS hi FROM d GROUP BY user_id),
p AS (
  SELECT b.user_id, CAST(g.day AS DATE) AS day, CAST(0 AS BIGINT) AS minutes
  FROM b CROSS JOIN LATERAL (
    SELECT unnest(generate_series(CAST(b.hi - 365 AS TIMESTAMP), CAST(b.lo - 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS day) g
  WHERE b.hi - 365 <= b.lo - 1)
SELECT * FROM p UNION ALL SELECT * FROM d
"""
CALENDAR_HEATMAP_SQL = f"""
WITH d AS ({DAILY_TOTALS_SQL})
SELECT user_id, day, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
  CAST(floor((dayofyear(day) - 1 + isodow(date_trunc('year', day)) - 1) / 7) AS INTEGER) AS week,
  CAST(isodow(day) - 1 AS INTEGER) AS weekday, minutes,
  least(greatest(minutes / 200.0, 0.0), 1.0)::DOUBLE AS intensity
FROM d
"""
TARGET_BANDS_SQL = f"""
WITH d AS ({DAILY_TOTALS_SQL}),
j AS (
  SELECT d.*, l.daily_target_minutes AS target,
         least(greatest(CAST(d.minutes AS DOUBLE), 0.0), 200.0) AS m
  FROM d JOIN learners l USING (user_id) WHERE l.daily_target_minutes IS NOT NULL)
SELECT user_id, day, minutes, target, m / 200.0 AS position,
  CASE WHEN m >= least(200.0, target * 1.0) THEN 'met' WHEN m <= target * 1.0 THEN 'below' ELSE 'near' END AS band,
  CASE WHEN m >= least(200.0, target * 1.25) THEN 'met' WHEN m <= target * 0.75 THEN 'below' ELSE 'near' END
    AS band_soft
FROM j
"""
