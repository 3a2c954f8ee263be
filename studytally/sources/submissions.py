"""New-entry form posts: validation, normalisation and storing.

A post is identified by ``submission_id``; redelivered copies repeat the whole
row.  Validation reports only the first failing rule.  On entry a time of
exactly 00:00 means "use the current time", so the stored timestamp takes the
clock time of ``submitted_at``; a missing tag is stored as ``none``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytally.functions.timeparts import combine_date_and_clock, is_unknown_time
from studytally.schema import NONE_TAG

# Rejection reasons, in the order the rules are checked.
MISSING_ACTIVITY = "missing_activity"
INVALID_MINUTES = "invalid_minutes"
MISSING_TS = "missing_ts"


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per ``submission_id``.

    Rows that share a ``submission_id`` are exact copies (a redelivered post
    repeats the whole row), so whole-row ``distinct`` keeps one per id; it
    plans as a hash aggregate, where deduplicating on the id alone would sort
    every row.
    """
    return posts.distinct()


def reject_reason():
    """The first failing rule of a post, or null when it passes."""
    return (
        F.when(F.col("activity").isNull(), F.lit(MISSING_ACTIVITY))
        .when(F.col("minutes").isNull() | (F.col("minutes") <= 0), F.lit(INVALID_MINUTES))
        .when(F.col("ts").isNull(), F.lit(MISSING_TS))
    )


def stored_ts():
    """Posted timestamp, or at midnight the posted date at the clock time of ``submitted_at``."""
    return F.when(is_unknown_time("ts"), combine_date_and_clock("ts", "submitted_at")).otherwise(F.col("ts"))


def stored_tag():
    return F.coalesce(F.col("tag"), F.lit(NONE_TAG))


def validate(posts: DataFrame) -> DataFrame:
    """Posts with ``reject_reason`` added."""
    return posts.withColumn("reject_reason", reject_reason())


def normalize(posts: DataFrame) -> DataFrame:
    """Accepted-shape rows of the posts: stored timestamp and tag, other columns unchanged."""
    return posts.select(
        "submission_id", "user_id", stored_ts().alias("ts"), "activity", "minutes", stored_tag().alias("tag"), "comment"
    )


def accepted_and_rejected(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct posts into normalised accepted rows and rejected posts with their reason."""
    checked = validate(distinct_posts(posts))
    accepted = normalize(checked.filter(F.col("reject_reason").isNull()))
    rejected = checked.filter(F.col("reject_reason").isNotNull())
    return accepted, rejected


def store_posts(posts: DataFrame, log_path: str, quarantine_path: str) -> None:
    """Append accepted posts to the log table and rejected ones to the quarantine.

    Posts whose ``submission_id`` is already stored are skipped (an anti join
    against the stored ids), so running again after a stop appends each post
    at most once.
    """
    spark = posts.sparkSession
    accepted, rejected = accepted_and_rejected(posts)
    for frame, path in ((accepted, log_path), (rejected, quarantine_path)):
        # Create the table empty if it does not exist yet (mode "ignore" leaves
        # an existing table alone), then skip ids it already holds.
        spark.createDataFrame([], frame.schema).write.mode("ignore").parquet(path)
        stored = spark.read.schema(frame.schema).parquet(path).select("submission_id")
        frame.join(stored, "submission_id", "left_anti").write.mode("append").parquet(path)


def append_entries(log: DataFrame, posts: DataFrame) -> DataFrame:
    """The log with the posts that pass validation added, normalised; duplicates kept.

    ``logged_at`` of an added row is its ``submitted_at``.  To persist, append
    only the new rows (see :func:`store_posts`), never rewrite the log.
    """
    checked = validate(posts)
    new = checked.filter(F.col("reject_reason").isNull()).select(
        "user_id",
        stored_ts().alias("ts"),
        "activity",
        "minutes",
        stored_tag().alias("tag"),
        "comment",
        F.col("submitted_at").alias("logged_at"),
    )
    return log.select(*new.columns).unionByName(new)
