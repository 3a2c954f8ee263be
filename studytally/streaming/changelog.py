"""A changelog sink for tables that streams keep current.

Each micro-batch writes its changed rows to its own folder ``batch_id=<n>``,
replacing that folder if the batch is replayed after a failure, so the sink is
idempotent.  The current table is the latest row per key over all batches.
From time to time the batches so far are merged into one folder below
``_compacted``; readers then start from the newest merged table, so reading
costs as much as the current table and the few batches after it.  A merge
counts only once it is written whole, and no folder is changed or removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches between two merges.
MERGE_EVERY = 50


def _numbers(spark: SparkSession, pattern: str, up: int = 0) -> list[int]:
    """The n of all folders ``...=<n>`` that ``pattern`` finds, ``up`` levels above what it matches."""
    place = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = []
    for status in place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place) or []:
        folder = status.getPath()
        for _ in range(up):
            folder = folder.getParent()
        found.append(int(folder.getName().partition("=")[2]))
    return sorted(found)


def _merged(spark: SparkSession, path: str) -> list[int]:
    """Last batches of the merged tables that were written whole."""
    return _numbers(spark, f"{path}/_compacted/upto=*/_SUCCESS", up=1)


def batch_writer(path: str, keys: Sequence[str], values: Sequence[str], every: int = MERGE_EVERY, keep: str = "true"):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<n>``.

    Every ``every`` batches it merges all earlier ones, which are known to be done.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if batch_id and batch_id % every == 0:
            merge_batches(batch.sparkSession, path, keys, values, batch_id - 1, keep)

    return write


def merge_batches(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], upto: int, keep: str = "true") -> None:
    """Write the table as of batch ``upto``, without rows that fail ``keep``; does nothing if that was done before."""
    if upto not in _merged(spark, path):
        now = read_latest(spark, path, keys, values, before=upto + 1).where(keep)
        now.write.mode("overwrite").parquet(f"{path}/_compacted/upto={upto}")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], before: int | None = None) -> DataFrame | None:
    """Latest value columns per key over all batches written by :func:`batch_writer`, or those ``before`` one.

    Within one key a batch holds at most one row, so the row of the largest
    ``batch_id`` is the current one.  None if no such batch was written.
    """
    start = max((n for n in _merged(spark, path) if before is None or n < before), default=-1)
    batches = [n for n in _numbers(spark, f"{path}/batch_id=*") if n > start and (before is None or n < before)]
    log = None
    if batches:
        log = spark.read.option("basePath", path).parquet(*(f"{path}/batch_id={n}" for n in batches)).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    if start >= 0:
        merged = spark.read.parquet(f"{path}/_compacted/upto={start}").withColumn("batch_id", F.lit(start).cast("bigint"))
        log = merged if log is None else merged.unionByName(log)
    if log is None:
        return None
    # One max_by per value column keeps fixed-width buffers (a hash aggregate).
    latest = [F.max_by(v, "batch_id").alias(v) for v in values]
    return log.groupBy(*keys).agg(*latest)
