"""Reports that are kept current although a late entry can change rows that were right before.

The stream adds entries up to totals. After each batch, the report of the keys whose totals changed is worked out anew from
their totals and compared with what the stored report says of them. Only the differences are written: new and changed
rows, and withdrawals of rows that no longer hold, as when an entry before a learner's first day moves all
buckets. Entries may arrive in any order, and none is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studytally.functions.timeparts import as_date, day_of
from studytally.operators import buckets, daily
from studytally.streaming.changelog import MERGE_EVERY, batch_writer, read_latest
from studytally.streaming.live_log import DAILY_USER_TOTALS, LiveAggregate, log_stream, zero_sums


@dataclass(frozen=True)
class LiveReport:
    """A report with one row per ``keys``, built from ``totals``; rows with different ``apart`` do not affect each other."""

    totals: LiveAggregate
    keys: tuple[str, ...]
    values: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]
    apart: tuple[str, ...] = ("user_id",)

    def start(
        self, spark: SparkSession, source: str, folder: str, checkpoint: str,
        available_now: bool = True, files_per_batch: int | None = None, merge_every: int = MERGE_EVERY,
    ) -> StreamingQuery:
        """Keep the report below ``folder`` current; with ``available_now`` stop once the files present are done."""
        keep_totals = batch_writer(f"{folder}/totals", self.totals.keys, self.totals.values, merge_every)
        keep_report = batch_writer(f"{folder}/report", self.keys, (*self.values, "gone"), merge_every, keep="NOT gone")

        def update(batch: DataFrame, batch_id: int) -> None:
            keep_totals(batch, batch_id)
            keep_report(self.changes(batch.sparkSession, folder, batch_id), batch_id)

        totals = self.totals.build(log_stream(spark, source, files_per_batch))
        writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(update)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def changes(self, spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
        """Rows of the report that a batch adds or changes, and with ``gone`` the keys of those it withdraws."""
        touched = spark.read.parquet(f"{folder}/totals/batch_id={batch_id}").select(*self.apart).distinct()
        now = read_latest(spark, f"{folder}/totals", self.totals.keys, self.totals.values, before=batch_id + 1)
        row = F.struct(*self.values)
        built = self.build(now.join(touched, list(self.apart), "left_semi"))
        both = built.select(*self.keys, row.alias("row"), F.lit(True).alias("is_new"))
        stored = read_latest(spark, f"{folder}/report", self.keys, (*self.values, "gone"), before=batch_id)
        if stored is not None:
            old = stored.where("NOT gone").join(touched, list(self.apart), "left_semi")
            both = both.unionByName(old.select(*self.keys, row.alias("row"), F.lit(False).alias("is_new")))
        new, old = (F.max(F.when(side, F.col("row"))) for side in (F.col("is_new"), ~F.col("is_new")))
        sides = both.groupBy(*self.keys).agg(new.alias("new"), old.alias("old"))
        return sides.where(~F.col("new").eqNullSafe(F.col("old"))).select(*self.keys, "new.*", F.col("new").isNull().alias("gone"))

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """The report as of the last batch."""
        return read_latest(spark, f"{folder}/report", self.keys, (*self.values, "gone")).where("NOT gone").drop("gone")


def _by_arrival(stream: DataFrame) -> DataFrame:
    return stream.where("ts IS NOT NULL").groupBy("user_id", day_of("ts").alias("day"), "logged_at").agg(F.sum("minutes").alias("minutes"))


def _by_activity(stream: DataFrame) -> DataFrame:
    return stream.where("ts IS NOT NULL").groupBy("user_id", day_of("ts").alias("day"), "activity").agg(F.sum("minutes").alias("minutes"))


#: Minutes per learner and day by time of arrival, and by activity, null included.
ARRIVAL_TOTALS = LiveAggregate(("user_id", "day", "logged_at"), ("minutes",), _by_arrival)
ACTIVITY_TOTALS = LiveAggregate(("user_id", "day", "activity"), ("minutes",), _by_activity)


def trend(as_of, horizon: int = 365, n: int = 7) -> LiveReport:
    """Daily minutes with the rolling mean; a changed day rewrites its own row and the means that hold it."""
    return LiveReport(
        DAILY_USER_TOTALS, ("user_id", "day"), ("minutes", "rolling_avg"),
        lambda totals: daily.rolling_average(daily.dense_days(zero_sums(totals, "minutes"), as_of, horizon), n),
    )


def bucket_chart(as_of, n: int = 7, period: int = 365) -> LiveReport:
    """Minutes per bucket and activity; buckets count from the learner's first day, wherever late entries put it."""
    return LiveReport(
        ACTIVITY_TOTALS, ("user_id", "start_date", "activity"), ("minutes", "hours", "label"),
        lambda totals: buckets.bucket_days(totals.where(F.col("day") > F.date_sub(as_date(as_of), period)), n),
    )


def targets_reached(learners: DataFrame) -> LiveReport:
    """When each learner first reached their daily target for a day, by the times at which entries reached the log."""
    targets = learners.where("daily_target_minutes IS NOT NULL").select("user_id", F.col("daily_target_minutes").alias("target"))

    def build(totals: DataFrame) -> DataFrame:
        so_far = F.coalesce(F.sum("minutes").over(Window.partitionBy("user_id", "day").orderBy("logged_at")), F.lit(0))
        reached = totals.join(targets, "user_id").withColumn("so_far", so_far).where("so_far >= target")
        return reached.groupBy("user_id", "day", "target").agg(F.min("logged_at").alias("reached_at"), F.min_by("so_far", "logged_at").alias("minutes"))

    return LiveReport(ARRIVAL_TOTALS, ("user_id", "day"), ("target", "reached_at", "minutes"), build, ("user_id", "day"))


# DuckDB statement that states when targets were reached in the end.
TARGETS_REACHED_SQL = """
WITH moments AS (
  SELECT user_id, ts::DATE AS day, logged_at, sum(coalesce(minutes, 0)) AS m FROM log_entries WHERE ts IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT user_id, day, logged_at, sum(m) OVER (PARTITION BY user_id, day ORDER BY logged_at) AS total FROM moments
)
SELECT user_id, day, daily_target_minutes AS target, min(logged_at) AS reached_at, arg_min(total, logged_at)::BIGINT AS minutes
FROM totals JOIN learners USING (user_id) WHERE total >= daily_target_minutes GROUP BY ALL
"""
