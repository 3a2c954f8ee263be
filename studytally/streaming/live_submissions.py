"""Keeping the log current from a stream of new-entry form posts.

Redelivered copies of a post can arrive weeks after the first, so posts are
deduplicated on ``submission_id`` with streaming state (no watermark: an id is
remembered for good; with ``rocksdb`` the state lives in RocksDB).  Each
micro-batch is then validated and normalised, and its accepted and rejected
posts are written to that batch's own folder of the log and quarantine tables,
replacing the folder if the batch is replayed after a failure.  The work per
batch is proportional to the batch, not to the stored log, and a restart from
the checkpoint neither loses nor repeats a post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studytally.schema import SUBMISSION_SCHEMA
from studytally.sources import submissions
from studytally.streaming.live_log import ROCKSDB_PROVIDER

STORED_COLUMNS = ("submission_id", "user_id", "ts", "activity", "minutes", "tag", "comment")


def start(
    spark: SparkSession, source: str, log_path: str, quarantine_path: str, checkpoint: str,
    available_now: bool = True, files_per_batch: int | None = None, rocksdb: bool = False,
) -> StreamingQuery:
    """Store accepted posts under ``log_path`` and rejected ones under ``quarantine_path`` as they arrive."""
    if rocksdb:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(SUBMISSION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    posts = reader.parquet(source).dropDuplicates(["submission_id"])

    def store(batch: DataFrame, batch_id: int) -> None:
        # Both tables are written from one reading of the stream.
        checked = submissions.validate(batch).persist()
        accepted = submissions.normalize(checked.filter(F.col("reject_reason").isNull()))
        rejected = checked.filter(F.col("reject_reason").isNotNull())
        accepted.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        checked.unpersist()

    writer = posts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_stored(spark: SparkSession, log_path: str) -> DataFrame:
    """The posts stored so far."""
    return spark.read.parquet(log_path).select(*STORED_COLUMNS)
