"""Log files and uploads in the less usual forms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from studytally.plans import requests
from studytally.schema import UPLOAD_SCHEMA
from studytally.sources import csv_log
from studytally.streaming import live_uploads

HEADER = "date;activity;time;tag;comment"
DAY = dt.datetime(2024, 3, 1)


def _uploads(spark, *bodies):
    """Made-up uploads of learner 7, an hour apart."""
    rows = [(k, 7, "log.csv", DAY + dt.timedelta(hours=k), body) for k, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


def test_log_files_may_name_times_in_any_form(spark, scratch):
    times = ["2024-03-01", "2024-03-01 10:11:12", "2024-03-01 10:11:12.5", "2024-03-01 10:11:12.123456"]
    with open(f"{scratch}/log.csv", "w") as f:
        f.write("\n".join([HEADER, *(f"{t};Reading;5;none;" for t in times)]))
    got = {r.ts for r in csv_log.read_log_csv(spark, f"{scratch}/log.csv").collect()}
    at = dt.datetime(2024, 3, 1, 10, 11, 12)
    assert got == {DAY, at, at.replace(microsecond=500000), at.replace(microsecond=123456)}
    with open(f"{scratch}/bad.csv", "w") as f:
        f.write(f"{HEADER}\nyesterday;Reading;5;none;")
    with pytest.raises(PySparkException):
        csv_log.read_log_csv(spark, f"{scratch}/bad.csv").collect()


def test_a_live_batch_can_run_twice(spark, scratch):
    batch = _uploads(spark, f"{HEADER}\n2024-03-01;Reading;5;none;\n2024-03-02;Drama;6;none;\n")
    for _ in range(2):
        live_uploads.process_batch(batch, 0, scratch)
        assert live_uploads.read_imported(spark, scratch).count() == 2


def test_an_entry_of_the_first_year_counts_once(spark):
    day = dt.date(1, 1, 1)
    scopes = spark.createDataFrame([(1, 7, False, day, day)], "request_id long, user_id long, applied boolean, date_min date, date_max date")
    rows = spark.createDataFrame([(7, day, "Reading", "none", day)], "user_id long, ts date, activity string, tag string, day date")
    assert requests._join_in_scope(scopes, rows, "day").count() == 1
