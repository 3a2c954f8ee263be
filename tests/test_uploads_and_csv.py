"""CSV uploads and CSV files: splitting, checking, importing and round trips.

Bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest
from studytally.sources import csv_log
from studytally.sources.tables import open_log

HEADER = "date;activity;time;tag;comment"
UPLOAD_SCHEMA = "upload_id bigint, user_id bigint, file_name string, uploaded_at timestamp_ntz, body string"


def _uploads(spark, bodies):
    at = dt.datetime(2024, 1, 1)
    rows = [(i, uid, "f.csv", at + dt.timedelta(hours=i), b) for i, (uid, b) in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    # Made-up entries with quotes, separators, line breaks and edge spaces.
    rows = [
        (dt.datetime(2024, 1, 1, 0, 0), "reading", 10, "NA", 'say "hi"; then\nleave'),
        (dt.datetime(2024, 1, 2, 9, 5, 1, 123456), " cards ", -3, None, "  spaced  "),
        (dt.datetime(2024, 1, 3), None, None, "none", None),
    ]
    log = spark.createDataFrame(rows, "ts timestamp_ntz, activity string, minutes bigint, tag string, comment string")
    path = f"{scratch}/log.csv"
    csv_log.write_log_csv(log, path)
    with pytest.raises(Exception):
        csv_log.write_log_csv(log, path)
    back = csv_log.read_log_csv(spark, path)
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)
    text = "".join(open(f, encoding="utf-8").read() for f in __import__("glob").glob(f"{path}/part-*"))
    assert text.startswith(HEADER)
    assert "2024-01-02 09:05:01.123456" in text


def test_unreadable_timestamp_fails_the_read(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(f"{HEADER}\nnot a date;cards;5;none;\n")
    with pytest.raises(Exception):
        csv_log.read_log_csv(spark, path).collect()


def test_open_log_creates_empty_log(spark, scratch):
    path = f"{scratch}/missing_log"
    first = open_log(spark, path)
    assert first.count() == 0 and len(first.columns) == 7
    assert open_log(spark, path).count() == 0


def test_export_per_learner_overwrites_only_that_learner(spark, scratch):
    rows = [(1, dt.datetime(2024, 1, 1, 8), "a", 5, "none", "x", dt.datetime(2024, 1, 1, 9)),
            (2, dt.datetime(2024, 1, 1, 8), "b", 6, "none", "", dt.datetime(2024, 1, 1, 9))]
    from studytally.schema import LOG_SCHEMA

    log = spark.createDataFrame(rows, LOG_SCHEMA)
    csv_log.export_per_learner(log, scratch)
    csv_log.export_per_learner(log.filter("user_id = 2").withColumn("minutes", log.minutes + 1), scratch)
    back = {r.user_id: (r.minutes, r.comment) for r in csv_log.read_log_csv(spark, scratch, with_learner=True).collect()}
    assert back == {1: (5, "x"), 2: (7, None)}
