"""Jobs that keep the stored tables clean, and figures on all learners together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytally.functions.timeparts import as_date, midnight
from studytally.operators.spelling import misspelt
from studytally.plans.daily_jobs import AS_OF
from studytally.sources import csv_log, large_csv
from studytally.sources.tables import read_log, read_table
from studytally.sources.workspace import run_folder

#: Tables with rows of learners.
OWNED = ("log_entries", "csv_uploads", "entry_submissions", "report_requests")


def erase_removed_learners(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every table without the rows of learners that no longer exist; return how many rows each of them lost."""
    out, known = out_dir or run_folder(spark, "erase_removed_learners"), read_table(spark, tables_dir, "learners").select("user_id")
    counts = []
    for name in OWNED:
        table = read_table(spark, tables_dir, name)
        table.join(known, "user_id", "left_semi").select(table.columns).write.parquet(f"{out}/{name}.parquet")
        lost = table.join(known, "user_id", "left_anti").groupBy("user_id").count()
        counts.append(lost.select("user_id", *(F.when(F.lit(n == name), F.col("count")).otherwise(0).alias(n) for n in OWNED)))
    return reduce(DataFrame.unionByName, counts).groupBy("user_id").agg(*(F.sum(n).cast("bigint").alias(n) for n in OWNED))


def misspelt_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities one typing error away from a more common one, with that one."""
    return misspelt(read_log(spark, tables_dir).groupBy("activity").agg(F.count("*").alias("entries")))


def learner_retention(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per month in which learners started and month since: how many of them still log study time."""
    log = read_log(spark, tables_dir).where(F.col("ts") < midnight(F.date_add(as_date(as_of), 1)))
    months = log.groupBy("user_id").agg(F.collect_set(F.trunc("ts", "month")).alias("months")).select("months", F.array_min("months").alias("start_month"))
    since = F.months_between("month", "start_month").cast("int").alias("months_since")
    active = months.select("start_month", F.explode("months").alias("month")).groupBy("start_month", since).agg(F.count("*").alias("active"))
    last = F.months_between(F.trunc(as_date(as_of), "month"), "start_month").cast("int")
    spans = months.groupBy("start_month").agg(F.count("*").alias("learners")).select("*", F.explode(F.sequence(F.lit(0), last)).alias("months_since"))
    shown = F.coalesce("active", F.lit(0))
    return spans.join(active, ["start_month", "months_since"], "left").select(
        "start_month", "months_since", "learners", shown.alias("active"), (shown / F.col("learners")).alias("share")
    )


def restore_log_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a backup of the log as CSV files per learner and restore it, each file by as many tasks as it has blocks."""
    out = out_dir or run_folder(spark, "restore_log_csv")
    csv_log.export_per_learner(read_log(spark, tables_dir), out)
    return large_csv.read_large_log_csv(spark, out, with_learner=True)


# DuckDB statements over the tables (registered as views under their names) that state what the jobs above return.

ERASE_REMOVED_LEARNERS_SQL = """
SELECT user_id, count(*) FILTER (t = 1) AS log_entries, count(*) FILTER (t = 2) AS csv_uploads,
  count(*) FILTER (t = 3) AS entry_submissions, count(*) FILTER (t = 4) AS report_requests
FROM (SELECT user_id, 1 AS t FROM log_entries UNION ALL SELECT user_id, 2 FROM csv_uploads
  UNION ALL SELECT user_id, 3 FROM entry_submissions UNION ALL SELECT user_id, 4 FROM report_requests)
WHERE user_id NOT IN (SELECT user_id FROM learners) GROUP BY user_id
"""

MISSPELT_ACTIVITIES_SQL = """
WITH l AS (SELECT activity, count(*) AS n FROM log_entries WHERE activity IS NOT NULL GROUP BY activity),
cut AS (SELECT activity, n, p, activity[:p - 1] || activity[p + 1:] AS rest FROM l, LATERAL (SELECT unnest(range(1, length(activity) + 1)) AS p)),
near AS (
  SELECT a.activity, a.n, b.activity AS s, b.n AS m FROM cut a JOIN cut b ON a.rest = b.rest AND a.p = b.p
  UNION SELECT a.activity, a.n, b.activity, b.n FROM l a JOIN cut b ON a.activity = b.rest
  UNION SELECT a.activity, a.n, b.activity, b.n FROM cut a JOIN l b ON a.rest = b.activity)
SELECT activity, n AS entries, s AS suggestion, m AS suggestion_entries FROM near WHERE m > n
QUALIFY row_number() OVER (PARTITION BY activity ORDER BY m DESC, s) = 1
"""

LEARNER_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', ts)::DATE AS month FROM log_entries WHERE ts < DATE '{AS_OF}' + 1),
f AS (SELECT user_id, min(month) AS start_month FROM m GROUP BY user_id),
c AS (SELECT start_month, count(*) AS learners FROM f GROUP BY start_month),
s AS (SELECT *, unnest(range(0, date_diff('month', start_month, DATE '{AS_OF}') + 1)) AS k FROM c)
SELECT s.start_month, s.k::INT AS months_since, learners, count(m.user_id) AS active, count(m.user_id) / learners AS share
FROM s LEFT JOIN (f JOIN m USING (user_id)) m ON m.start_month = s.start_month AND date_diff('month', s.start_month, m.month) = s.k
GROUP BY s.start_month, s.k, learners
"""

RESTORE_LOG_CSV_SQL = """
SELECT user_id, ts, NULLIF(activity, '') AS activity, minutes, NULLIF(tag, '') AS tag, NULLIF(comment, '') AS comment FROM log_entries
"""
