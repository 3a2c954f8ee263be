"""Streaming jobs equal the batch answer after a stop, a restart and late entries.

Entries below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from studytally.schema import LOG_SCHEMA
from studytally.streaming import changelog

T = dt.datetime


def _batch(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _land(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_live_posts_store_each_id_once_across_restarts(spark, scratch):
    from studytally.sources import submissions
    from studytally.streaming import live_submissions

    schema = (
        "submission_id bigint, user_id bigint, submitted_at timestamp_ntz, ts timestamp_ntz, activity string, "
        "minutes bigint, tag string, comment string"
    )
    now = T(2024, 3, 10, 14, 15, 16, 123456)
    first = [
        (1, 1, now, T(2024, 3, 10), "cards", 5, None, ""),
        (2, 1, now, T(2024, 3, 10, 8), None, 5, None, ""),
        (3, 2, now, T(2024, 3, 9, 7), "video", 0, "grammar", "x"),
    ]
    # Post 1 is redelivered weeks later, after a restart.
    later = [(1, 1, now, T(2024, 3, 10), "cards", 5, None, ""), (4, 2, now, T(2024, 3, 1), "reading", 9, "NA", "")]
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"

    def run():
        live_submissions.start(
            spark, f"{landing}/*", f"{scratch}/log", f"{scratch}/q", ckpt, files_per_batch=1
        ).awaitTermination()

    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{landing}/a")
    run()
    spark.createDataFrame(later, schema).coalesce(1).write.parquet(f"{landing}/b")
    run()
    run()
    stored = Counter(tuple(r) for r in live_submissions.read_stored(spark, f"{scratch}/log").collect())
    accepted, _ = submissions.accepted_and_rejected(spark.createDataFrame(first + later, schema))
    assert stored == Counter(tuple(r) for r in accepted.collect())
    assert spark.read.parquet(f"{scratch}/q").count() == 2


def test_merged_batches_read_like_all_batches(spark, scratch):
    write = changelog.batch_writer(scratch, ("k",), ("v",), every=3)
    latest = {}
    for n in range(8):
        rows = [(k, 100 * n + k) for k in range(n, n + 3)]
        latest.update(rows)
        write(spark.createDataFrame(rows, "k long, v long"), n)
        write(spark.createDataFrame(rows, "k long, v long"), n)
        assert {r.k: r.v for r in changelog.read_latest(spark, scratch, ("k",), ("v",)).collect()} == latest
    # A merge that was stopped halfway has no mark of success and is not read.
    half = spark.createDataFrame([(1, -1)], "k long, v long").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    half.parquet(f"{scratch}/_compacted/upto=7")
    now = changelog.read_latest(spark, scratch, ("k",), ("v",))
    assert {r.k: r.v for r in now.collect()} == latest
    assert {name.split("/")[-2] for name in now.inputFiles()} == {"upto=5", "batch_id=6", "batch_id=7"}
    changelog.merge_batches(spark, scratch, ("k",), ("v",), 7)
    now = changelog.read_latest(spark, scratch, ("k",), ("v",))
    assert {r.k: r.v for r in now.collect()} == latest and {name.split("/")[-2] for name in now.inputFiles()} == {"upto=7"}
