"""Form posts: validation order, normalisation and storing at most once.

Posts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from studytally.sources import submissions

SCHEMA = (
    "submission_id bigint, user_id bigint, submitted_at timestamp_ntz, ts timestamp_ntz, activity string, "
    "minutes bigint, tag string, comment string"
)
NOW = dt.datetime(2024, 3, 10, 14, 15, 16, 123456)


def _posts(spark):
    t = dt.datetime
    rows = [
        (1, 1, NOW, t(2024, 3, 10, 8), None, 0, None, ""),
        (2, 1, NOW, t(2024, 3, 10, 8), "cards", 0, None, ""),
        (3, 1, NOW, t(2024, 3, 10, 8), "cards", None, None, ""),
        (4, 1, NOW, None, "cards", 5, None, ""),
        (5, 1, NOW, t(2024, 3, 1), "cards", 20, None, ""),
        (6, 1, NOW, t(2024, 3, 10, 8), "video", 25, "grammar", "x"),
        (7, 1, NOW, t(2024, 3, 10, 8), "video", 25, "grammar", "x"),
        (7, 1, NOW, t(2024, 3, 10, 8), "video", 25, "grammar", "x"),
        (8, 1, NOW, t(2024, 3, 1, 0, 0, 0, 1), "", 5, " vocabulary", ""),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_first_failing_rule_wins(spark):
    got = {r.submission_id: r.reject_reason for r in submissions.validate(submissions.distinct_posts(_posts(spark))).collect()}
    assert got == {1: "missing_activity", 2: "invalid_minutes", 3: "invalid_minutes", 4: "missing_ts",
                   5: None, 6: None, 7: None, 8: None}


def test_normalised_rows(spark):
    accepted, rejected = submissions.accepted_and_rejected(_posts(spark))
    rows = {r.submission_id: r for r in accepted.collect()}
    assert set(rows) == {5, 6, 7, 8}
    assert rows[5].ts == dt.datetime(2024, 3, 1, 14, 15, 16, 123456) and rows[5].tag == "none"
    assert rows[6].ts == dt.datetime(2024, 3, 10, 8) and rows[6].tag == "grammar"
    assert rows[8].ts == dt.datetime(2024, 3, 1, 0, 0, 0, 1) and rows[8].tag == " vocabulary"
    assert rejected.count() == 4


def test_storing_twice_appends_nothing_new(spark, scratch):
    posts = _posts(spark)
    submissions.store_posts(posts, f"{scratch}/log", f"{scratch}/q")
    submissions.store_posts(posts, f"{scratch}/log", f"{scratch}/q")
    stored = spark.read.parquet(f"{scratch}/log")
    assert stored.count() == 4 and stored.select("submission_id").distinct().count() == 4
    assert spark.read.parquet(f"{scratch}/q").count() == 4


def test_append_entries_adds_only_passing_posts(spark):
    from studytally.schema import LOG_SCHEMA

    log = spark.createDataFrame([(1, NOW, "cards", 5, "none", None, NOW)], LOG_SCHEMA)
    out = submissions.append_entries(log, _posts(spark))
    # Post 7 arrives twice and is stored twice: appending keeps duplicates.
    assert out.count() == 1 + 5
    assert out.filter("tag IS NULL OR activity IS NULL OR minutes < 1").count() == 0
