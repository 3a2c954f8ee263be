"""Jobs for the per-learner summaries, hierarchies, buckets, running totals and
hour profiles, each over a folder of tables with the page's default settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytally.operators import buckets, cumulative, filters, hierarchy, profiles, summary
from studytally.plans.daily_jobs import AS_OF
from studytally.sources.tables import read_log


def log_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner: first and last entry time and number of stored entries."""
    return summary.log_extent(read_log(spark, tables_dir))


def total_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner: all logged minutes and hours."""
    return summary.total_time(read_log(spark, tables_dir))


def trailing_average(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per learner: average daily minutes over the trailing week and month."""
    return summary.trailing_average(read_log(spark, tables_dir), as_of)


def lifetime_average(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per learner: all-time average minutes per day since the first entry."""
    return summary.lifetime_average(read_log(spark, tables_dir), as_of)


def dashboard_summary(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per learner: the page's summary block with labels."""
    return summary.dashboard_summary(read_log(spark, tables_dir), as_of)


def activity_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner and activity: first and last time, entries and minutes."""
    return summary.activity_extent(read_log(spark, tables_dir))


def duration_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three duration labels of every logged duration value."""
    return summary.duration_labels(read_log(spark, tables_dir))


def time_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner: minutes by total, activity and activity with tag, without special cases."""
    return hierarchy.time_hierarchy(read_log(spark, tables_dir))


def activity_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner: the hierarchy with shares of parent and the total's label."""
    return hierarchy.activity_hierarchy(read_log(spark, tables_dir))


def global_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All learners as one log: the hierarchy with shares of parent."""
    tree = hierarchy.time_hierarchy(read_log(spark, tables_dir), keys=()).drop("hours")
    return hierarchy.share_of_parent(tree, keys=())


def bucket_totals(spark: SparkSession, tables_dir: str, as_of=AS_OF, n: int = 7, period: int = 365) -> DataFrame:
    """Per learner: minutes per activity in n-day buckets starting at the first day of the period."""
    return buckets.bucket_totals(read_log(spark, tables_dir), as_of, n, period)


def bucket_reports(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per learner: the page's three bucket charts."""
    return buckets.bucket_reports(read_log(spark, tables_dir), as_of)


def label_buckets(spark: SparkSession, tables_dir: str, as_of=AS_OF, n: int = 4, period: int = 365) -> DataFrame:
    """Per learner: bucket number and label date of each observed day of the last year."""
    return buckets.label_buckets(read_log(spark, tables_dir), as_of, n, period)


def day_activity_grid(spark: SparkSession, tables_dir: str, as_of=AS_OF, n: int = 30) -> DataFrame:
    """Per learner: zero-filled minutes for every recent day and every activity ever logged."""
    return cumulative.day_activity_grid(read_log(spark, tables_dir), as_of, n)


def cumulative_by_activity(spark: SparkSession, tables_dir: str, as_of=AS_OF, n: int = 30) -> DataFrame:
    """Per learner: running minutes per activity over the trailing month."""
    return cumulative.cumulative_by_activity(read_log(spark, tables_dir), as_of, n)


def cumulative_reports(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per learner: the page's three cumulative charts."""
    return cumulative.cumulative_reports(read_log(spark, tables_dir), as_of)


def order_by_activity(spark: SparkSession, tables_dir: str, as_of=AS_OF, n: int = 30) -> DataFrame:
    """Per learner: the trailing-month running totals in chart order."""
    return cumulative.order_by_activity(cumulative.cumulative_by_activity(read_log(spark, tables_dir), as_of, n))


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner: known-time entries per hour of day and activity."""
    return profiles.hourly_counts(read_log(spark, tables_dir))


def hourly_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner: hours logged per hour of day and activity."""
    return profiles.hourly_time(read_log(spark, tables_dir))


def fill_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner: entries and minutes for all 24 hours."""
    return profiles.fill_hours(read_log(spark, tables_dir))


def global_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All learners as one log: entries, minutes and hours per hour and activity."""
    return profiles.hour_profile(read_log(spark, tables_dir), keys=())


def pivot_hour_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner and hour, one column per observed activity for each measure.

    ``measure`` is ``entries`` (known-time entries) or ``hours`` (hours logged);
    absent cells are 0.  Both measures are stacked into rows first, so one
    pivot widens them together.
    """
    profile = profiles.hour_profile(read_log(spark, tables_dir))
    names = sorted(r[0] for r in profile.select("activity").distinct().collect())
    stacked = profile.select(
        "user_id",
        "hour",
        "activity",
        F.explode(
            F.array(
                F.struct(F.lit("entries").alias("measure"), F.col("entries").cast("double").alias("v")),
                F.struct(F.lit("hours").alias("measure"), F.col("hours").alias("v")),
            )
        ).alias("mv"),
    ).select("user_id", F.col("mv.measure").alias("measure"), "hour", "activity", F.col("mv.v").alias("v"))
    return profiles.pivot_activities(stacked, "v", names, keys=("user_id", "measure"))


def filter_date_range(spark: SparkSession, tables_dir: str, start="2024-06-01", end="2024-06-30") -> DataFrame:
    """Each learner's entries in a date range, with the page's self-disabling guard."""
    return filters.filter_date_range(read_log(spark, tables_dir), start, end, guarded=True)


def filter_date_range_plain(spark: SparkSession, tables_dir: str, start="2024-06-01", end="2024-06-30") -> DataFrame:
    """Entries whose calendar day lies in a date range."""
    return filters.filter_date_range(read_log(spark, tables_dir), start, end, guarded=False)


def filter_include(
    spark: SparkSession, tables_dir: str, activities=("reading", "podcast"), tags=("grammar", "vocabulary")
) -> DataFrame:
    """Entries whose activity and tag are both in the chosen lists."""
    return filters.filter_include(read_log(spark, tables_dir), activities, tags)


def filter_exclude(
    spark: SparkSession, tables_dir: str, activities=("video game",), tags=("none", "special case")
) -> DataFrame:
    """Entries whose activity and tag are not in the chosen lists; nulls kept."""
    return filters.filter_exclude(read_log(spark, tables_dir), activities, tags)


def trailing_window(spark: SparkSession, tables_dir: str, as_of=AS_OF, n: int = 30) -> DataFrame:
    """Entries after midnight of as_of minus n days."""
    return filters.trailing_window(read_log(spark, tables_dir), as_of, n)


def trailing_days(spark: SparkSession, tables_dir: str, as_of=AS_OF, n: int = 31) -> DataFrame:
    """Entries whose date falls within the last n dates."""
    return filters.trailing_days(read_log(spark, tables_dir), as_of, n)


def drop_special(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries not tagged as special cases."""
    return filters.drop_special(read_log(spark, tables_dir))


def known_time_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries with a known time of day."""
    return filters.known_time_only(read_log(spark, tables_dir))


def time_of_day_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One time-of-day point per known-time entry."""
    return filters.time_of_day_points(read_log(spark, tables_dir))


def entry_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, hour and minute of day of every timed entry."""
    return filters.entry_time_parts(read_log(spark, tables_dir))


# DuckDB statements over the tables (registered as views under their names)
# that state what the jobs above return with their default parameters.

_T0 = "TIMESTAMP '2024-12-31 00:00:00'"
_COMPACT = "printf('%dh%02d', CAST(floor({m} / 60) AS BIGINT), CAST(((floor({m}) % 60) + 60) % 60 AS BIGINT))"

LOG_EXTENT_SQL = """
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS entries FROM log_entries GROUP BY user_id
"""
TOTAL_TIME_SQL = """
SELECT user_id, CAST(COALESCE(SUM(minutes), 0) AS BIGINT) AS minutes,
       CAST(COALESCE(SUM(minutes), 0) AS DOUBLE) / 60 AS hours
FROM log_entries GROUP BY user_id
"""
TRAILING_AVERAGE_SQL = f"""
SELECT user_id,
  CAST(COALESCE(SUM(minutes) FILTER (WHERE ts > {_T0} - INTERVAL 6 DAY), 0) AS DOUBLE) / 7 AS avg_7d,
  CAST(COALESCE(SUM(minutes) FILTER (WHERE ts > {_T0} - INTERVAL 30 DAY), 0) AS DOUBLE) / 30 AS avg_30d
FROM log_entries GROUP BY user_id
"""
_SPAN = "(DATE '2024-12-31' - CAST(min(ts) AS DATE) + CASE WHEN min(ts) = CAST(CAST(min(ts) AS DATE) AS TIMESTAMP) THEN 1 ELSE 0 END)"
LIFETIME_AVERAGE_SQL = f"""
SELECT user_id, CAST({_SPAN} AS BIGINT) AS span_days,
  CASE WHEN {_SPAN} > 0 THEN CAST(COALESCE(SUM(minutes), 0) AS DOUBLE) / {_SPAN} END AS avg_all
FROM log_entries GROUP BY user_id
"""
DASHBOARD_SUMMARY_SQL = f"""
WITH a AS ({TRAILING_AVERAGE_SQL}), b AS ({LIFETIME_AVERAGE_SQL}), t AS ({TOTAL_TIME_SQL})
SELECT t.user_id, t.minutes AS total_minutes, printf('%.2f h', t.minutes / 60.0) AS hours_label,
  a.avg_7d, a.avg_30d, b.avg_all,
  {_COMPACT.format(m="a.avg_7d")} AS label_7d,
  {_COMPACT.format(m="a.avg_30d")} AS label_30d,
  CASE WHEN b.avg_all IS NOT NULL THEN {_COMPACT.format(m="b.avg_all")} END AS label_all
FROM t JOIN a USING (user_id) JOIN b USING (user_id)
"""
ACTIVITY_EXTENT_SQL = """
SELECT user_id, activity, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS entries,
       CAST(COALESCE(SUM(minutes), 0) AS BIGINT) AS minutes
FROM log_entries WHERE activity IS NOT NULL GROUP BY ALL
"""
DURATION_LABELS_SQL = f"""
SELECT DISTINCT minutes, {_COMPACT.format(m="minutes")} AS compact,
  printf('%dh %02dm', CAST(floor(minutes / 60) AS BIGINT), CAST(minutes % 60 AS BIGINT)) AS spaced,
  printf('%.2f h', minutes / 60.0) AS decimal
FROM log_entries WHERE minutes IS NOT NULL AND minutes >= 0
"""
_NODES = """
WITH k AS (SELECT * FROM log_entries WHERE tag IS DISTINCT FROM 'special case'),
nodes AS (
  SELECT {key} 'total' AS level, NULL::VARCHAR AS activity, NULL::VARCHAR AS tag,
         CAST(COALESCE(SUM(minutes), 0) AS BIGINT) AS minutes FROM k GROUP BY ALL
  UNION ALL
  SELECT {key} 'activity', activity, NULL, CAST(COALESCE(SUM(minutes), 0) AS BIGINT) FROM k GROUP BY ALL
  UNION ALL
  SELECT {key} 'tag', activity, tag, CAST(COALESCE(SUM(minutes), 0) AS BIGINT) FROM k GROUP BY ALL)
"""
TIME_HIERARCHY_SQL = _NODES.format(key="user_id,") + """
SELECT user_id, level, activity, tag, minutes, CAST(minutes AS DOUBLE) / 60 AS hours FROM nodes
"""


def _shares_sql(key: str) -> str:
    on_key = f"p.user_id = n.user_id AND " if key else ""
    sel_key = "n.user_id, " if key else ""
    return _NODES.format(key=f"{key}," if key else "") + f"""
SELECT {sel_key}n.level, n.activity, n.tag, n.minutes,
  CASE WHEN n.level = 'total' THEN 1.0
       WHEN p.minutes <> 0 THEN CAST(n.minutes AS DOUBLE) / p.minutes END AS share
FROM nodes n LEFT JOIN nodes p ON {on_key}(
  (n.level = 'activity' AND p.level = 'total') OR
  (n.level = 'tag' AND p.level = 'activity' AND p.activity IS NOT DISTINCT FROM n.activity))
"""


ACTIVITY_HIERARCHY_SQL = f"""
SELECT *, CASE WHEN level = 'total' THEN printf('%dh %02dm', CAST(floor(minutes / 60) AS BIGINT),
                                                 CAST(minutes % 60 AS BIGINT)) END AS label
FROM ({_shares_sql("user_id")})
"""
GLOBAL_HIERARCHY_SQL = _shares_sql("")


def bucket_sql(period: int, n: int, with_period: bool = False) -> str:
    p = f"CAST({period} AS INTEGER) AS period, " if with_period else ""
    return f"""
WITH r AS (
  SELECT user_id, CAST(ts AS DATE) AS day, activity, minutes FROM log_entries
  WHERE ts IS NOT NULL AND CAST(ts AS DATE) > DATE '2024-12-31' - {period}),
o AS (SELECT *, (day - min(day) OVER (PARTITION BY user_id)) // {n} AS bucket FROM r),
s AS (SELECT *, min(day) OVER (PARTITION BY user_id, bucket) AS start_date FROM o)
SELECT user_id, {p}start_date, activity, CAST(COALESCE(SUM(minutes), 0) AS BIGINT) AS minutes,
  CAST(COALESCE(SUM(minutes), 0) AS DOUBLE) / 60 AS hours,
  {_COMPACT.format(m="COALESCE(SUM(minutes), 0)")} AS label
FROM s WHERE activity IS NOT NULL GROUP BY user_id, start_date, activity
"""


BUCKET_TOTALS_SQL = bucket_sql(365, 7)
BUCKET_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({bucket_sql(p, n, True)})" for p, n in ((7, 1), (31, 1), (365, 4))
)
LABEL_BUCKETS_SQL = """
WITH d AS (
  SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM log_entries
  WHERE ts IS NOT NULL AND CAST(ts AS DATE) > DATE '2024-12-31' - 365),
o AS (SELECT *, CAST((day - min(day) OVER (PARTITION BY user_id)) // 4 AS BIGINT) AS bucket FROM d)
SELECT user_id, day, bucket, min(day) OVER (PARTITION BY user_id, bucket) AS start_date FROM o
"""
DAY_ACTIVITY_GRID_SQL = """
WITH g AS (
  SELECT user_id, CAST(ts AS DATE) AS day, activity, SUM(minutes) AS m FROM log_entries
  WHERE ts IS NOT NULL AND activity IS NOT NULL GROUP BY ALL),
f AS (SELECT user_id, min(day) AS first FROM g GROUP BY user_id),
a AS (SELECT DISTINCT user_id, activity FROM g),
grid AS (
  SELECT a.user_id, a.activity, CAST(x.day AS DATE) AS day FROM a JOIN f USING (user_id)
  CROSS JOIN LATERAL (SELECT unnest(generate_series(CAST(greatest(f.first, DATE '2024-12-31' - 30) AS TIMESTAMP),
      TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS day) x)
SELECT grid.user_id, grid.day, grid.activity, CAST(COALESCE(g.m, 0) AS BIGINT) AS minutes
FROM grid LEFT JOIN g USING (user_id, day, activity)
"""


def cumulative_sql(n: int, with_n: bool = False) -> str:
    nn = f"CAST({n} AS INTEGER) AS n, " if with_n else ""
    return f"""
WITH k AS (
  SELECT user_id, CAST(ts AS DATE) AS day, activity, minutes FROM log_entries
  WHERE ts > {_T0} - INTERVAL {n} DAY AND tag IS DISTINCT FROM 'special case' AND activity IS NOT NULL),
g AS (SELECT user_id, day, activity, SUM(minutes) AS m FROM k GROUP BY ALL),
f AS (SELECT user_id, min(day) AS first FROM g GROUP BY user_id),
a AS (SELECT DISTINCT user_id, activity FROM g),
grid AS (
  SELECT a.user_id, a.activity, CAST(x.day AS DATE) AS day FROM a JOIN f USING (user_id)
  CROSS JOIN LATERAL (SELECT unnest(generate_series(CAST(f.first AS TIMESTAMP),
      TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS day) x),
filled AS (
  SELECT grid.user_id, grid.day, grid.activity, CAST(COALESCE(g.m, 0) AS BIGINT) AS minutes
  FROM grid LEFT JOIN g USING (user_id, day, activity)),
c AS (
  SELECT *, CAST(SUM(minutes) OVER (PARTITION BY user_id, activity ORDER BY day) AS BIGINT) AS cum_minutes
  FROM filled)
SELECT user_id, {nn}day, activity, minutes, cum_minutes, CAST(cum_minutes AS DOUBLE) / 60 AS cum_hours,
  {_COMPACT.format(m="cum_minutes")} AS label
FROM c
"""


CUMULATIVE_BY_ACTIVITY_SQL = cumulative_sql(30)
CUMULATIVE_REPORTS_SQL = " UNION ALL ".join(f"SELECT * FROM ({cumulative_sql(n, True)})" for n in (6, 30, 365))
ORDER_BY_ACTIVITY_SQL = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY activity COLLATE "C", day) AS position,
       activity, day, cum_minutes
FROM ({CUMULATIVE_BY_ACTIVITY_SQL})
"""
_PROFILE = """
SELECT {key} CAST(hour(ts) AS INTEGER) AS hour, activity, count(*) AS entries,
       CAST(COALESCE(SUM(minutes), 0) AS BIGINT) AS minutes,
       CAST(COALESCE(SUM(minutes), 0) AS DOUBLE) / 60 AS hours
FROM log_entries
WHERE ts IS NOT NULL AND ts <> CAST(CAST(ts AS DATE) AS TIMESTAMP) AND activity IS NOT NULL
GROUP BY ALL
"""
HOURLY_COUNTS_SQL = f"SELECT user_id, hour, activity, entries FROM ({_PROFILE.format(key='user_id,')})"
HOURLY_TIME_SQL = f"SELECT user_id, hour, activity, minutes, hours FROM ({_PROFILE.format(key='user_id,')})"
GLOBAL_HOUR_PROFILE_SQL = _PROFILE.format(key="")
FILL_HOURS_SQL = f"""
WITH p AS ({_PROFILE.format(key='user_id,')}),
u AS (SELECT DISTINCT user_id FROM log_entries),
h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
c AS (SELECT user_id, hour, SUM(entries) AS e, SUM(minutes) AS m FROM p GROUP BY ALL)
SELECT u.user_id, h.hour, CAST(COALESCE(c.e, 0) AS BIGINT) AS entries, CAST(COALESCE(c.m, 0) AS BIGINT) AS minutes
FROM u CROSS JOIN h LEFT JOIN c ON c.user_id = u.user_id AND c.hour = h.hour
"""
_ROWS = "SELECT user_id, ts, activity, minutes, tag, comment, logged_at FROM log_entries"
FILTER_DATE_RANGE_SQL = f"""
WITH l AS (SELECT user_id, max(ts) AS last_ts FROM log_entries GROUP BY user_id)
SELECT e.user_id, e.ts, e.activity, e.minutes, e.tag, e.comment, e.logged_at
FROM log_entries e JOIN l USING (user_id)
WHERE NOT COALESCE(TIMESTAMP '2024-07-01 00:00:00' <= l.last_ts, false)
   OR (e.ts >= TIMESTAMP '2024-06-01 00:00:00' AND e.ts <= TIMESTAMP '2024-07-01 00:00:00')
"""
FILTER_DATE_RANGE_PLAIN_SQL = f"{_ROWS} WHERE CAST(ts AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'"
FILTER_INCLUDE_SQL = f"{_ROWS} WHERE activity IN ('reading', 'podcast') AND tag IN ('grammar', 'vocabulary')"
FILTER_EXCLUDE_SQL = (
    f"{_ROWS} WHERE NOT COALESCE(activity IN ('video game'), false) "
    "AND NOT COALESCE(tag IN ('none', 'special case'), false)"
)
TRAILING_WINDOW_SQL = f"{_ROWS} WHERE ts > TIMESTAMP '2024-12-01 00:00:00'"
TRAILING_DAYS_SQL = f"{_ROWS} WHERE CAST(ts AS DATE) > DATE '2024-12-31' - 31"
DROP_SPECIAL_SQL = f"{_ROWS} WHERE tag IS DISTINCT FROM 'special case'"
KNOWN_TIME_ONLY_SQL = f"{_ROWS} WHERE ts IS NOT NULL AND ts <> CAST(CAST(ts AS DATE) AS TIMESTAMP)"
TIME_OF_DAY_POINTS_SQL = """
SELECT user_id, ts, CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS minute_of_day,
  printf('%d:%02d', hour(ts), minute(ts)) AS clock, minutes, activity, COALESCE(comment, ' ') AS comment
FROM log_entries WHERE ts IS NOT NULL AND ts <> CAST(CAST(ts AS DATE) AS TIMESTAMP)
"""
ENTRY_TIME_PARTS_SQL = """
SELECT user_id, ts, CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour,
  CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS minute_of_day,
  ts = CAST(CAST(ts AS DATE) AS TIMESTAMP) AS unknown_time
FROM log_entries WHERE ts IS NOT NULL
"""
LIVE_HOURLY_COUNTS_SQL = f"SELECT user_id, hour, activity, entries, minutes FROM ({_PROFILE.format(key='user_id,')})"
LIVE_ACTIVITY_HIERARCHY_SQL = f"SELECT user_id, level, activity, tag, minutes FROM ({TIME_HIERARCHY_SQL})"
