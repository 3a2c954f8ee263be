"""Daily minutes per activity, kept current from a stream of form posts.

Copies of a post can come weeks later, so the ids of all posts stay in the state. Changed totals go to a
changelog (:mod:`studytally.streaming.changelog`), and a restart goes on from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studytally.schema import SUBMISSION_SCHEMA
from studytally.sources import submissions
from studytally.streaming.changelog import batch_writer, read_latest

KEYS, VALUES = ("user_id", "day", "activity"), ("posts", "minutes")


def start(
    spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Count accepted posts from the Parquet files that arrive in ``source``; with ``available_now`` stop after those present."""
    reader = spark.readStream.schema(SUBMISSION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    posts = submissions.validate(reader.parquet(source).dropDuplicates(["submission_id"]))
    accepted = submissions.normalize(posts.where(F.col("reject_reason").isNull()))
    totals = accepted.groupBy("user_id", F.to_date("ts").alias("day"), "activity").agg(
        F.count("*").alias("posts"), F.sum("minutes").alias("minutes")
    )
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch_writer(sink, KEYS, VALUES))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The totals so far: user_id, day, activity, posts, minutes."""
    return read_latest(spark, sink, KEYS, VALUES)


# DuckDB statement over the table of all posts that states what the totals are in the end.
POST_TOTALS_SQL = """
SELECT user_id, ts::DATE AS day, activity, count(*) AS posts, sum(minutes)::BIGINT AS minutes
FROM (SELECT DISTINCT submission_id, user_id, ts, activity, minutes FROM entry_submissions)
WHERE activity IS NOT NULL AND minutes > 0 AND ts IS NOT NULL GROUP BY ALL
"""
