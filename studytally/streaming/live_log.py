"""Streaming aggregates of the log, kept current as entries arrive.

Entries arrive in ``logged_at`` order, and back-dated entries can arrive weeks
after their ``ts``; none is ever dropped for lateness, so the aggregations use
no watermark and keep one state row per output key.  Each job is a stateful
aggregation in update mode whose changed rows go to a changelog sink
(:mod:`studytally.streaming.changelog`); the checkpoint makes a restart resume
without losing or double-counting entries.  With ``rocksdb`` the state lives
in RocksDB, which keeps a large key space off the JVM heap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studytally.functions.timeparts import day_of, is_unknown_time
from studytally.operators.filters import drop_special
from studytally.operators.hierarchy import rollup_leaves
from studytally.schema import LOG_SCHEMA
from studytally.streaming.changelog import batch_writer, read_latest

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Log entries arriving as Parquet files in ``source``, read with the declared schema."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


@dataclass(frozen=True)
class LiveAggregate:
    """A streaming aggregate: its output keys and values, and how to build it."""

    keys: tuple[str, ...]
    values: tuple[str, ...]
    build: object

    def start(
        self, spark: SparkSession, source: str, sink: str, checkpoint: str,
        available_now: bool = True, files_per_batch: int | None = None, rocksdb: bool = False,
    ) -> StreamingQuery:
        """Start the query; with ``available_now`` it stops once the files present are done."""
        if rocksdb:
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        agg = self.build(log_stream(spark, source, files_per_batch))
        writer = (
            agg.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(batch_writer(sink, self.keys, self.values))
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def read(self, spark: SparkSession, sink: str) -> DataFrame:
        """The current totals written so far."""
        return read_latest(spark, sink, self.keys, self.values)


def _daily_activity(stream: DataFrame) -> DataFrame:
    return (
        stream.filter(F.col("ts").isNotNull() & F.col("activity").isNotNull())
        .groupBy("user_id", day_of("ts").alias("day"), "activity")
        .agg(F.sum("minutes").alias("minutes"))
    )


def _daily_user(stream: DataFrame) -> DataFrame:
    return (
        stream.filter(F.col("ts").isNotNull())
        .groupBy("user_id", day_of("ts").alias("day"))
        .agg(F.sum("minutes").alias("minutes"))
    )


def _hourly(stream: DataFrame) -> DataFrame:
    return (
        stream.filter(F.col("ts").isNotNull() & ~is_unknown_time("ts") & F.col("activity").isNotNull())
        .groupBy("user_id", F.hour("ts").cast("int").alias("hour"), "activity")
        .agg(F.count("*").alias("entries"), F.sum("minutes").alias("minutes"))
    )


def _extent(stream: DataFrame) -> DataFrame:
    return stream.groupBy("user_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("entries")
    )


def _hierarchy_leaves(stream: DataFrame) -> DataFrame:
    return drop_special(stream).groupBy("user_id", "activity", "tag").agg(F.sum("minutes").alias("minutes"))


DAILY_ACTIVITY_TOTALS = LiveAggregate(("user_id", "day", "activity"), ("minutes",), _daily_activity)
DAILY_USER_TOTALS = LiveAggregate(("user_id", "day"), ("minutes",), _daily_user)
HOURLY_COUNTS = LiveAggregate(("user_id", "hour", "activity"), ("entries", "minutes"), _hourly)
LOG_EXTENT = LiveAggregate(("user_id",), ("first_ts", "last_ts", "entries"), _extent)
HIERARCHY_LEAVES = LiveAggregate(("user_id", "activity", "tag"), ("minutes",), _hierarchy_leaves)


def zero_sums(df: DataFrame, *columns: str) -> DataFrame:
    """Sums of only null minutes read as 0."""
    for c in columns:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return df


def read_daily_activity_totals(spark: SparkSession, sink: str) -> DataFrame:
    return zero_sums(DAILY_ACTIVITY_TOTALS.read(spark, sink), "minutes")


def read_daily_user_totals(spark: SparkSession, sink: str) -> DataFrame:
    return zero_sums(DAILY_USER_TOTALS.read(spark, sink), "minutes")


def read_hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    return zero_sums(HOURLY_COUNTS.read(spark, sink), "minutes")


def read_log_extent(spark: SparkSession, sink: str) -> DataFrame:
    return LOG_EXTENT.read(spark, sink)


def read_activity_hierarchy(spark: SparkSession, sink: str) -> DataFrame:
    """Total, activity and tag minutes rolled up from the current leaf totals."""
    leaves = zero_sums(HIERARCHY_LEAVES.read(spark, sink), "minutes")
    return rollup_leaves(leaves, ("user_id",))
