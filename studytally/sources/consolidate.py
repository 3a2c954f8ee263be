"""One full log per learner from sources that repeat each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytally.operators._common import spread

ENTRY = ("user_id", "ts", "activity", "minutes", "tag", "comment")
#: Copies of one entry that are written from one row.
_AT_ONCE = 10_000


def merge_sources(log: DataFrame, posts: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Distinct entries with how often the log, the posts and any single upload hold them.

    Repeats within a source are true repeats, an equal entry in another source is the same one, so
    ``copies`` is the largest of the counts. Empty text counts as null, and null equals null.
    """
    def entries(rows: DataFrame, source: str) -> DataFrame:
        text = {c: F.nullif(c, F.lit("")).alias(c) for c in ("activity", "tag", "comment")}
        upload = F.col("upload_id") if "upload_id" in rows.columns else F.lit(None).cast("bigint")
        return rows.select(*[text.get(c, F.col(c)) for c in ENTRY], F.lit(source).alias("source"), upload.alias("upload_id"))

    every = entries(log, "log").unionByName(entries(posts, "posts")).unionByName(entries(uploaded, "uploads"))
    # Dealt by entry, the rows move once for both counts.
    counted = spread(every, ENTRY).groupBy(*ENTRY, "source", "upload_id").agg(F.count("*").alias("n"))
    most = [
        F.coalesce(F.max(F.when(F.col("source") == s, F.col("n"))), F.lit(0)).cast("bigint").alias(f"in_{s}")
        for s in ("log", "posts", "uploads")
    ]
    return counted.groupBy(*ENTRY).agg(*most).withColumn("copies", F.greatest("in_log", "in_posts", "in_uploads"))


def full_log(merged: DataFrame) -> DataFrame:
    """Each entry as often as ``copies`` says."""
    started = merged.select(*ENTRY, "copies", F.explode(F.expr(f"sequence(1L, copies, {_AT_ONCE}L)")).alias("first"))
    last = F.least(F.col("first") + (_AT_ONCE - 1), F.col("copies"))
    return started.select(*ENTRY, F.explode(F.sequence("first", last)).alias("copy")).drop("copy")
