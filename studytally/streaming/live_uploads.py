"""Checking CSV uploads as they arrive: import readable snapshots, quarantine the rest.

Per micro-batch:

1. Every upload is checked (:func:`studytally.sources.uploads.check_uploads`)
   and its status row -- imported or quarantined, with the reason -- is written
   to the batch's own folder of the status table.
2. For each learner, the batch's newest readable upload is compared with the
   learner's current snapshot marker; when newer, its records replace the
   learner's partition of the imported table and a new marker is written.

The imported rows of a learner are read through the latest marker, so a newer
snapshot with no records also replaces the older one.  All writes replace
their own batch or learner folder, so replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studytally.schema import UPLOAD_SCHEMA
from studytally.sources import uploads

STATUS_COLUMNS = ("upload_id", "user_id", "status", "reason", "records")


def _markers(spark: SparkSession, path: str, but: int | None = None) -> DataFrame:
    """Current snapshot marker per learner: the newest imported (uploaded_at, upload_id).

    A batch that runs again leaves out the markers it wrote itself (``but``),
    and so makes the same choice as before.
    """
    schema = "user_id bigint, uploaded_at timestamp_ntz, upload_id bigint"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch_id=-1")
    rows = spark.read.parquet(path)
    if but is not None:
        rows = rows.where(F.col("batch_id") != but)
    return rows.groupBy("user_id").agg(F.max(F.struct("uploaded_at", "upload_id")).alias("_cur"))


def process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Check one batch of uploads and apply it to the status, import and marker tables."""
    spark = batch.sparkSession
    _, status = uploads.check_uploads(batch)
    status.write.mode("overwrite").parquet(f"{root}/status/batch_id={batch_id}")
    status = spark.read.parquet(f"{root}/status/batch_id={batch_id}")
    newest = (
        status.filter(F.col("reason").isNull())
        .groupBy("user_id")
        .agg(F.max(F.struct("uploaded_at", "upload_id")).alias("_new"))
    )
    newer = newest.join(_markers(spark, f"{root}/markers", but=batch_id), "user_id", "left").filter(
        F.col("_cur").isNull() | (F.col("_new") > F.col("_cur"))
    )
    chosen = newer.select("user_id", F.col("_new.uploaded_at").alias("uploaded_at"), F.col("_new.upload_id").alias("upload_id"))
    chosen.write.mode("overwrite").parquet(f"{root}/chosen/batch_id={batch_id}")
    chosen = spark.read.parquet(f"{root}/chosen/batch_id={batch_id}")
    uploads.write_import(uploads.chosen_rows(batch, chosen), f"{root}/imported")
    chosen.write.mode("overwrite").parquet(f"{root}/markers/batch_id={batch_id}")


def start(
    spark: SparkSession, source: str, root: str, checkpoint: str,
    available_now: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start checking uploads arriving as Parquet files in ``source``; tables go under ``root``."""
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: process_batch(batch, batch_id, root)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_status(spark: SparkSession, root: str) -> DataFrame:
    """One row per checked upload: imported or quarantined, reason, and record count."""
    status = spark.read.parquet(f"{root}/status")
    latest = status.groupBy("upload_id").agg(F.max_by(F.struct("user_id", "reason", "records"), "batch_id").alias("s"))
    return latest.select(
        "upload_id",
        F.col("s.user_id").alias("user_id"),
        F.when(F.col("s.reason").isNull(), "imported").otherwise("quarantined").alias("status"),
        F.col("s.reason").alias("reason"),
        F.when(F.col("s.reason").isNull(), F.col("s.records")).alias("records"),
    )


def read_imported(spark: SparkSession, root: str) -> DataFrame:
    """Imported log rows: each learner's rows of their current snapshot."""
    markers = _markers(spark, f"{root}/markers").select("user_id", F.col("_cur.upload_id").alias("upload_id"))
    rows = spark.read.schema(uploads.IMPORTED_SCHEMA).parquet(f"{root}/imported")
    return rows.join(markers, ["user_id", "upload_id"]).select(
        "upload_id", "row_no", "user_id", "ts", "activity", "minutes", "tag", "comment"
    )
