"""Jobs for saved report requests, each over a folder of tables.

Every job reads ``report_requests`` and ``log_entries``; each request's report
uses its own learner, report date and filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytally.operators import peers
from studytally.operators.ranking import day_counts, listing_page
from studytally.operators.ranking import newest_first as _newest_first
from studytally.plans import requests as rq
from studytally.sources.tables import read_log, read_table
from studytally.sources.workspace import run_folder


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "report_requests"), read_log(spark, tables_dir)


def newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each learner's log, latest entry first, with its position."""
    return _newest_first(read_log(spark, tables_dir))


def first_listing_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each learner's newest 50 entries: the first page of their listing."""
    log = read_log(spark, tables_dir)
    return listing_page(log, day_counts(log))


def filtered_listing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each request's kept log rows, newest first.

    The page stops on a request whose filters keep nothing; those requests are
    flagged in the table ``empty_requests`` written under ``out_dir`` (a new
    run folder by default).
    """
    requests, log = _inputs(spark, tables_dir)
    out = out_dir or run_folder(spark, "filtered_listing")
    rq.empty_requests(requests, log).write.mode("overwrite").parquet(f"{out}/empty_requests")
    return rq.filtered_listing(requests, log)


def request_filter_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: whether the date range took effect, rows kept, and whether none are."""
    return rq.filter_status(*_inputs(spark, tables_dir))


def request_then_and_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: entries and minutes kept when it was asked for, and kept now that late entries are in."""
    return rq.then_and_now(*_inputs(spark, tables_dir))


def request_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: summary numbers of its kept rows with its own report date."""
    return rq.request_summary(*_inputs(spark, tables_dir))


def request_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: dense daily minutes and the 7-day rolling mean of its kept rows."""
    return rq.request_daily_trend(*_inputs(spark, tables_dir))


def request_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: entries and hours per hour of day and activity."""
    return rq.request_hour_profile(*_inputs(spark, tables_dir))


def request_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: total, activity and tag minutes with shares of parent."""
    return rq.request_hierarchy(*_inputs(spark, tables_dir))


def request_previous_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: time per activity in its dates, and in the equally long period before."""
    return rq.previous_period(*_inputs(spark, tables_dir))


def request_peer_estimates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per request: estimates of how many learners studied in its dates and how long their days were.

    The summaries behind them are written to ``period_summaries`` under ``out_dir`` (a new run folder by
    default). ``peers.period_estimates`` answers further periods from that table, without the log.
    """
    requests, log = _inputs(spark, tables_dir)
    path = f"{out_dir or run_folder(spark, 'request_peer_estimates')}/period_summaries"
    peers.period_summaries(log).write.mode("overwrite").parquet(path)
    return peers.period_estimates(requests, spark.read.parquet(path)).select("request_id", "days", "learners_est", "p50", "p90")


def request_bucket_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: the page's three bucket charts."""
    return rq.request_bucket_reports(*_inputs(spark, tables_dir))


def request_cumulative_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: the page's three cumulative charts."""
    return rq.request_cumulative_reports(*_inputs(spark, tables_dir))


def request_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: calendar cells of the days its kept rows cover."""
    return rq.request_heatmap(*_inputs(spark, tables_dir))


def request_time_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: one time-of-day point per kept known-time entry."""
    return rq.request_time_points(*_inputs(spark, tables_dir))


def request_page(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every report of the page for each saved request, in one job sharing the kept rows.

    Each request's kept rows are written once under ``out_dir``, numbered
    newest first (the page's listing), which cuts the lineage of the join and
    filters; every other report is computed from that table and written as its
    own table there.  Returns the page's manifest: per request and report, the
    number of rows written.
    """
    out = out_dir or run_folder(spark, "request_page")
    requests, log = _inputs(spark, tables_dir)
    rq.filtered_listing(requests, log).write.mode("overwrite").parquet(f"{out}/listing")
    listing = spark.read.parquet(f"{out}/listing")
    rq.page_cells(requests, listing).write.mode("overwrite").parquet(f"{out}/kept_cells")
    cells = spark.read.parquet(f"{out}/kept_cells")
    tables = {"listing": listing}
    for name, report in rq.page_reports(requests, listing, cells).items():
        report.write.mode("overwrite").parquet(f"{out}/{name}")
        tables[name] = spark.read.parquet(f"{out}/{name}")
    manifest = None
    for name, table in tables.items():
        counts = table.groupBy("request_id").agg(F.count("*").alias("rows")).select(
            "request_id", F.lit(name).alias("report"), "rows"
        )
        manifest = counts if manifest is None else manifest.unionByName(counts)
    return manifest


# DuckDB statements over the tables (registered as views under their names)
# that state what the jobs above return.

KEPT_ROWS_SQL = """
WITH last AS (SELECT user_id, max(ts) AS last_ts FROM log_entries GROUP BY user_id),
s AS (
  SELECT r.request_id, r.user_id, r.as_of, r.date_min, r.date_max, l.last_ts,
    (r.date_min <> r.date_max AND COALESCE(CAST(r.date_max + 1 AS TIMESTAMP) <= l.last_ts, false)) AS applied,
    COALESCE(r.include_activities, CAST([] AS VARCHAR[])) AS ia,
    COALESCE(r.include_tags, CAST([] AS VARCHAR[])) AS it,
    COALESCE(r.exclude_activities, CAST([] AS VARCHAR[])) AS ea,
    COALESCE(r.exclude_tags, CAST([] AS VARCHAR[])) AS et
  FROM report_requests r LEFT JOIN last l USING (user_id)),
kept AS (
  SELECT s.request_id, s.user_id, s.as_of, e.ts, e.activity, e.minutes, e.tag, e.comment
  FROM s JOIN log_entries e USING (user_id)
  WHERE (NOT s.applied OR (e.ts >= CAST(s.date_min AS TIMESTAMP) AND e.ts <= CAST(s.date_max + 1 AS TIMESTAMP)))
    AND (len(s.ia) = 0 OR COALESCE(list_contains(s.ia, e.activity), false))
    AND (len(s.it) = 0 OR COALESCE(list_contains(s.it, e.tag), false))
    AND NOT COALESCE(list_contains(s.ea, e.activity), false)
    AND NOT COALESCE(list_contains(s.et, e.tag), false))
"""

FIRST_LISTING_PAGE_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, activity NULLS LAST, minutes NULLS LAST,
    tag NULLS LAST, comment NULLS LAST) AS position, ts, activity, minutes, tag, comment
FROM log_entries QUALIFY position <= 50
"""

REQUEST_FILTER_STATUS_SQL = KEPT_ROWS_SQL + """
SELECT s.request_id, s.user_id, s.last_ts, s.applied AS date_filter_applied,
  CAST(count(k.request_id) AS BIGINT) AS kept, count(k.request_id) = 0 AS is_empty
FROM s LEFT JOIN kept k USING (request_id) GROUP BY ALL
"""

REQUEST_SUMMARY_SQL = KEPT_ROWS_SQL + """,
a AS (
  SELECT request_id, count(*) AS n, SUM(minutes) AS total,
    SUM(minutes) FILTER (WHERE ts > CAST(as_of AS TIMESTAMP) - INTERVAL 6 DAY) AS w,
    SUM(minutes) FILTER (WHERE ts > CAST(as_of AS TIMESTAMP) - INTERVAL 30 DAY) AS m,
    min(ts) AS first_ts, any_value(as_of) AS as_of
  FROM kept GROUP BY request_id),
b AS (
  SELECT *, as_of - CAST(first_ts AS DATE)
            + CASE WHEN first_ts = CAST(CAST(first_ts AS DATE) AS TIMESTAMP) THEN 1 ELSE 0 END AS span
  FROM a)
SELECT s.request_id, s.user_id, CAST(COALESCE(b.n, 0) AS BIGINT) AS entries,
  CAST(COALESCE(b.total, 0) AS BIGINT) AS total_minutes,
  CAST(COALESCE(b.w, 0) AS DOUBLE) / 7 AS avg_7d, CAST(COALESCE(b.m, 0) AS DOUBLE) / 30 AS avg_30d,
  CASE WHEN b.span > 0 THEN CAST(COALESCE(b.total, 0) AS DOUBLE) / b.span END AS avg_all
FROM s LEFT JOIN b USING (request_id)
"""

REQUEST_DAILY_TREND_SQL = KEPT_ROWS_SQL + """,
d AS (
  SELECT request_id, any_value(as_of) AS as_of, CAST(ts AS DATE) AS day, SUM(minutes) AS m
  FROM kept WHERE ts IS NOT NULL GROUP BY request_id, CAST(ts AS DATE)),
f AS (SELECT request_id, any_value(as_of) AS as_of, min(day) AS first_day FROM d GROUP BY request_id),
spine AS (
  SELECT f.request_id, CAST(g.day AS DATE) AS day
  FROM f CROSS JOIN LATERAL (
    SELECT unnest(generate_series(CAST(greatest(f.first_day, f.as_of - 364) AS TIMESTAMP),
                                  CAST(f.as_of AS TIMESTAMP), INTERVAL 1 DAY)) AS day) g
  WHERE f.first_day <= f.as_of),
x AS (
  SELECT spine.request_id, spine.day, CAST(COALESCE(d.m, 0) AS BIGINT) AS minutes
  FROM spine LEFT JOIN d USING (request_id, day))
SELECT request_id, day, minutes,
  CASE WHEN COUNT(*) OVER w = 7 THEN CAST(SUM(minutes) OVER w AS DOUBLE) / 7 END AS rolling_avg
FROM x WINDOW w AS (PARTITION BY request_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

REQUEST_HOUR_PROFILE_SQL = KEPT_ROWS_SQL + """
SELECT request_id, CAST(hour(ts) AS INTEGER) AS hour, activity, count(*) AS entries,
  CAST(COALESCE(SUM(minutes), 0) AS BIGINT) AS minutes, CAST(COALESCE(SUM(minutes), 0) AS DOUBLE) / 60 AS hours
FROM kept WHERE ts IS NOT NULL AND ts <> CAST(CAST(ts AS DATE) AS TIMESTAMP) AND activity IS NOT NULL
GROUP BY ALL
"""

REQUEST_HIERARCHY_SQL = KEPT_ROWS_SQL + """,
k AS (SELECT * FROM kept WHERE tag IS DISTINCT FROM 'special case'),
nodes AS (
  SELECT request_id, 'total' AS level, NULL::VARCHAR AS activity, NULL::VARCHAR AS tag,
         CAST(COALESCE(SUM(k.minutes), 0) AS BIGINT) AS minutes
  FROM s LEFT JOIN k USING (request_id) GROUP BY request_id
  UNION ALL
  SELECT request_id, 'activity', activity, NULL, CAST(COALESCE(SUM(minutes), 0) AS BIGINT) FROM k GROUP BY ALL
  UNION ALL
  SELECT request_id, 'tag', activity, tag, CAST(COALESCE(SUM(minutes), 0) AS BIGINT) FROM k GROUP BY ALL)
SELECT n.request_id, n.level, n.activity, n.tag, n.minutes,
  CASE WHEN n.level = 'total' THEN 1.0
       WHEN p.minutes <> 0 THEN CAST(n.minutes AS DOUBLE) / p.minutes END AS share
FROM nodes n LEFT JOIN nodes p ON p.request_id = n.request_id AND (
  (n.level = 'activity' AND p.level = 'total') OR
  (n.level = 'tag' AND p.level = 'activity' AND p.activity IS NOT DISTINCT FROM n.activity))
"""


def _request_bucket_sql(period: int, n: int) -> str:
    return f"""
SELECT * FROM (
  WITH r AS (
    SELECT request_id, CAST(ts AS DATE) AS day, activity, minutes FROM kept
    WHERE ts IS NOT NULL AND CAST(ts AS DATE) > as_of - {period}),
  o AS (SELECT *, (day - min(day) OVER (PARTITION BY request_id)) // {n} AS bucket FROM r),
  b AS (SELECT *, min(day) OVER (PARTITION BY request_id, bucket) AS start_date FROM o)
  SELECT request_id, CAST({period} AS INTEGER) AS period, start_date, activity,
    CAST(COALESCE(SUM(minutes), 0) AS BIGINT) AS minutes, CAST(COALESCE(SUM(minutes), 0) AS DOUBLE) / 60 AS hours
  FROM b WHERE activity IS NOT NULL GROUP BY request_id, start_date, activity)
"""


REQUEST_BUCKET_REPORTS_SQL = KEPT_ROWS_SQL + " UNION ALL ".join(
    _request_bucket_sql(p, n) for p, n in ((7, 1), (31, 1), (365, 4))
)


def _request_cumulative_sql(n: int) -> str:
    return f"""
SELECT * FROM (
  WITH k AS (
    SELECT request_id, as_of, CAST(ts AS DATE) AS day, activity, minutes FROM kept
    WHERE ts > CAST(as_of AS TIMESTAMP) - INTERVAL {n} DAY AND tag IS DISTINCT FROM 'special case'
      AND activity IS NOT NULL),
  g AS (SELECT request_id, day, activity, SUM(minutes) AS m FROM k GROUP BY ALL),
  f AS (SELECT request_id, any_value(as_of) AS as_of, min(day) AS first FROM k GROUP BY request_id),
  a AS (SELECT DISTINCT request_id, activity FROM g),
  grid AS (
    SELECT a.request_id, a.activity, CAST(x.day AS DATE) AS day FROM a JOIN f USING (request_id)
    CROSS JOIN LATERAL (SELECT unnest(generate_series(CAST(f.first AS TIMESTAMP),
        CAST(f.as_of AS TIMESTAMP), INTERVAL 1 DAY)) AS day) x),
  filled AS (
    SELECT grid.request_id, grid.day, grid.activity, CAST(COALESCE(g.m, 0) AS BIGINT) AS minutes
    FROM grid LEFT JOIN g USING (request_id, day, activity))
  SELECT request_id, CAST({n} AS INTEGER) AS n, day, activity, minutes,
    CAST(SUM(minutes) OVER (PARTITION BY request_id, activity ORDER BY day) AS BIGINT) AS cum_minutes
  FROM filled)
"""


REQUEST_CUMULATIVE_REPORTS_SQL = KEPT_ROWS_SQL + " UNION ALL ".join(
    _request_cumulative_sql(n) for n in (6, 30, 365)
)

REQUEST_HEATMAP_SQL = KEPT_ROWS_SQL + """,
d AS (
  SELECT request_id, CAST(ts AS DATE) AS day, CAST(COALESCE(SUM(minutes), 0) AS BIGINT) AS minutes
  FROM kept WHERE ts IS NOT NULL GROUP BY ALL)
SELECT request_id, day, minutes,
  CAST(floor((dayofyear(day) - 1 + isodow(date_trunc('year', day)) - 1) / 7) AS INTEGER) AS week,
  CAST(isodow(day) - 1 AS INTEGER) AS weekday,
  least(greatest(minutes / 200.0, 0.0), 1.0)::DOUBLE AS intensity
FROM d
"""

REQUEST_TIME_POINTS_SQL = KEPT_ROWS_SQL + """
SELECT request_id, ts, CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS minute_of_day,
  printf('%d:%02d', hour(ts), minute(ts)) AS clock, minutes, activity, COALESCE(comment, ' ') AS comment
FROM kept WHERE ts IS NOT NULL AND ts <> CAST(CAST(ts AS DATE) AS TIMESTAMP)
"""


REQUEST_THEN_AND_NOW_SQL = """
WITH v AS (
  SELECT r.*, l.ts, l.activity, l.tag, l.minutes, l.user_id IS NOT NULL AS found, COALESCE(l.logged_at <= r.requested_at, false) AS early
  FROM report_requests r LEFT JOIN log_entries l USING (user_id)),
s AS (
  SELECT request_id, date_min <> date_max AND COALESCE(max(ts) FILTER (early) >= date_max + 1, false) AS range_then,
    date_min <> date_max AND COALESCE(max(ts) >= date_max + 1, false) AS range_now
  FROM v GROUP BY request_id, date_min, date_max),
k AS (
  SELECT v.*, range_then, range_now, COALESCE(ts BETWEEN date_min AND date_max + 1, false) AS inside,
    found AND (COALESCE(len(include_activities), 0) = 0 OR COALESCE(list_contains(include_activities, activity), false))
    AND (COALESCE(len(include_tags), 0) = 0 OR COALESCE(list_contains(include_tags, tag), false))
    AND NOT COALESCE(list_contains(exclude_activities, activity), false)
    AND NOT COALESCE(list_contains(exclude_tags, tag), false) AS listed
  FROM v JOIN s USING (request_id))
SELECT request_id, user_id, range_then, count(*) FILTER (listed AND early AND (inside OR NOT range_then)) AS entries_then,
  COALESCE(sum(minutes) FILTER (listed AND early AND (inside OR NOT range_then)), 0)::BIGINT AS minutes_then,
  range_now, count(*) FILTER (listed AND (inside OR NOT range_now)) AS entries_now,
  COALESCE(sum(minutes) FILTER (listed AND (inside OR NOT range_now)), 0)::BIGINT AS minutes_now
FROM k GROUP BY ALL
"""

REQUEST_PREVIOUS_PERIOD_SQL = """
WITH r AS (SELECT *, date_min - (date_max - date_min + 1)::INT AS before FROM report_requests WHERE date_min <= date_max)
SELECT request_id, e.activity, coalesce(sum(minutes) FILTER (ts::DATE >= date_min), 0)::BIGINT AS minutes,
  coalesce(sum(minutes) FILTER (ts::DATE < date_min), 0)::BIGINT AS minutes_before,
  (coalesce(sum(minutes) FILTER (ts::DATE >= date_min), 0) - coalesce(sum(minutes) FILTER (ts::DATE < date_min), 0))::BIGINT AS change
FROM r JOIN log_entries e ON e.user_id = r.user_id AND ts::DATE BETWEEN before AND date_max
WHERE e.activity IS NOT NULL AND (coalesce(len(include_activities), 0) = 0 OR list_contains(include_activities, e.activity))
  AND (coalesce(len(include_tags), 0) = 0 OR coalesce(list_contains(include_tags, e.tag), false))
  AND NOT coalesce(list_contains(exclude_activities, e.activity), false) AND NOT coalesce(list_contains(exclude_tags, e.tag), false)
GROUP BY request_id, e.activity
"""
