"""Semicolon CSV files of a log, in the format learners upload.

Files have the header ``date;activity;time;tag;comment``; timestamps are
written with six fraction digits, nulls as empty fields, fields holding ``;``,
a quote or a line break are quoted with doubled quotes, and edge spaces are
kept.  Reading uses the same options and an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studytally.functions.timeparts import parse_ts
from studytally.schema import CSV_COLUMNS

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_FILE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("activity", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("comment", T.StringType()),
    ]
)

#: How log files are written and read.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TS_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _to_file_columns(log: DataFrame) -> list:
    return [
        F.col("ts").alias("date"),
        F.col("activity"),
        F.col("minutes").alias("time"),
        F.col("tag"),
        F.col("comment"),
    ]


def write_log_csv(log: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a log as semicolon CSV with header at ``path``.

    By default an existing location is an error; pass ``mode="overwrite"`` to
    replace it.
    """
    log.select(*_to_file_columns(log)).write.mode(mode).options(**CSV_OPTIONS, emptyValue="", nullValue="").csv(path)


def export_per_learner(log: DataFrame, path: str) -> None:
    """Write each learner's log as CSV under ``path/user_id=<id>/``.

    The table is partitioned by learner and written with dynamic partition
    overwrite, so exporting a learner again replaces only that learner's
    files.  Rows are range-partitioned on (learner, ts) first, so a very large
    learner is written by several tasks, each file with its own header.
    """
    cols = [F.col("user_id"), *_to_file_columns(log)]
    n = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        log.select(*cols)
        .repartitionByRange(n, "user_id", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS, emptyValue="", nullValue="")
        .partitionBy("user_id")
        .csv(path)
    )


def read_log_csv(spark: SparkSession, path: str, multi_line: bool = True, with_learner: bool = False) -> DataFrame:
    """Read semicolon log CSV files with the fixed schema; an unreadable timestamp fails the read.

    ``multi_line`` allows quoted line breaks; turn it off to let large files
    split.  With ``with_learner`` the ``user_id=<id>`` folders of
    :func:`export_per_learner` give the ``user_id`` column.
    """
    # Files name times as dates, whole seconds or with fractions, so the text is parsed afterwards.
    schema = T.StructType([T.StructField("date", T.StringType()), *CSV_FILE_SCHEMA.fields[1:]])
    if with_learner:
        schema = T.StructType(list(schema.fields) + [T.StructField("user_id", T.LongType())])
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=str(multi_line).lower(), mode="FAILFAST")
        .csv(path)
    )
    cols = [
        parse_ts("date").alias("ts"),
        F.col("activity"),
        F.col("time").alias("minutes"),
        F.col("tag"),
        F.col("comment"),
    ]
    return df.select(*(["user_id"] if with_learner else []), *cols)


__all__ = ["CSV_COLUMNS", "export_per_learner", "read_log_csv", "write_log_csv"]
