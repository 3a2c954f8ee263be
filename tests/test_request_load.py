"""Saved requests of busy and of ordinary learners take different ways to the same answer."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from studytally.plans import request_jobs
from studytally.plans import requests as rq
from studytally.schema import TABLE_SCHEMAS
from tests.oracle import same_rows

JOBS = (
    "request_hierarchy",
    "request_filter_status",
    "request_previous_period",
    "request_hour_profile",
    "request_summary",
    "request_daily_trend",
    "request_heatmap",
    "request_bucket_reports",
    "request_cumulative_reports",
    "request_time_points",
    "request_then_and_now",
)


@pytest.fixture(scope="module")
def tables(spark) -> str:
    """Made-up logs of three learners with their requests; the third has few rows."""
    rng, start = random.Random(5), dt.datetime(2024, 1, 1)
    entries = []
    for k in range(400):
        ts = start + dt.timedelta(days=rng.randrange(90), minutes=rng.choice((0, 0, rng.randrange(1440))))
        activity, tag = rng.choice(("reading", "Reading", "drama", "news", None)), rng.choice(("none", "grammar", "special case", None))
        who = 3 if k % 50 == 0 else 1 + k % 2
        entries.append((who, None if k % 40 == 0 else ts, activity, rng.choice((0, 5, 61, None)), tag, rng.choice(("a", None)), ts + dt.timedelta(rng.randrange(9))))
    asked = []
    for k in range(30):
        low = start.date() + dt.timedelta(rng.randrange(80))
        lists = [rng.choice(([], None, ["reading"], ["drama", "news"])), rng.choice(([], [], ["none", "grammar"])), rng.choice((None, ["Reading"])), rng.choice(([], ["grammar"]))]
        asked.append((k, 1 + k % 4, start + dt.timedelta(60), low + dt.timedelta(20), low, low + dt.timedelta(rng.choice((-2, 0, 3, 40))), *lists))
    folder = tempfile.mkdtemp(prefix="run-")
    for name, rows in (("log_entries", entries), ("report_requests", asked)):
        schema = to_arrow_schema(TABLE_SCHEMAS[name])
        columns = [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), schema, strict=True)]
        pq.write_table(pa.Table.from_arrays(columns, schema=schema), f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS)
def test_busy_learners_get_the_same_reports(spark, tables, monkeypatch, job):
    monkeypatch.setattr(rq, "MOST_PAIRS", 500)
    ok, msg = same_rows(getattr(request_jobs, job)(spark, tables), tables, getattr(request_jobs, f"{job.upper()}_SQL"))
    assert ok, msg


def test_only_learners_with_many_pairs_are_busy(spark, monkeypatch):
    monkeypatch.setattr(rq, "MOST_PAIRS", 6)
    now = dt.datetime(2024, 3, 1, 9)
    log = spark.createDataFrame([(who, now) for who, n in ((1, 3), (2, 4), (3, 9)) for _ in range(n)], "user_id long, ts timestamp_ntz")
    requests = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 2), (5, 4)], "request_id long, user_id long")
    ordinary, busy = rq._by_load(requests, log)
    assert sorted(r[0] for r in ordinary[0].select("request_id").collect()) == [1, 2, 5]
    assert sorted(r[0] for r in busy[0].select("request_id").collect()) == [3, 4]
    assert (ordinary[1].count(), busy[1].count()) == (12, 4)


def test_tags_of_an_activity_meet_requests_together(spark, tables):
    requests, log = request_jobs._inputs(spark, tables)
    met = rq._join_blocks(rq._kept_blocks(requests, log), log, ("unknown", "hour", "activity", "tag"))
    places = met.groupBy("user_id", "block", "activity").agg(F.count_distinct("lane").alias("lanes"), F.count_distinct("tag").alias("tags"))
    assert places.where("tags > 1").count() > 0
    assert places.where("lanes > 1").count() == 0


@pytest.mark.parametrize("job", ["request_bucket_reports", "request_cumulative_reports", "request_heatmap"])
def test_rows_of_a_request_are_not_moved_once_they_met(spark, tables, job):
    plan = getattr(request_jobs, job)(spark, tables)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert moved
    assert not [line for line in moved if "hashpartitioning(request_id" in line]


def test_equal_lists_are_applied_once_and_requests_dealt_over_parts(spark, monkeypatch):
    monkeypatch.setattr(rq, "REQUESTS_PER_PART", 2)
    asked = spark.createDataFrame([(k, 1 + (k > 6), 1) for k in range(8)], "request_id long, user_id long, lists int")
    rows = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (2, 1, "c"), (3, 1, "d")], "user_id long, lists int, activity string")
    met = rq._join_parts(asked, rows, ("user_id", "lists")).collect()
    assert sorted((r.request_id, r.activity) for r in met) == sorted([(k, a) for k in range(7) for a in "ab"] + [(7, "c")])
    assert len({r.part for r in met if r.user_id == 1}) > 1
    assert all(len({r.part for r in met if r.request_id == k}) == 1 for k in range(8))


def test_only_rows_logged_on_the_day_of_a_request_meet_it_one_by_one(spark):
    day = lambda d, hour=0: dt.datetime(2024, 3, d, hour)
    log = [(1, day(1, 8), day(d, hour), "a", 5, None) for d, hour in ((1, 9), (2, 9), (2, 10), (2, 11), (3, 9)) for _ in range(3)]
    log = spark.createDataFrame(log, "user_id long, ts timestamp_ntz, logged_at timestamp_ntz, activity string, minutes long, tag string")
    scopes = spark.createDataFrame(
        [(7, 1, day(2, 10), day(1).date(), day(1).date(), False, False, [], [], [], [])],
        "request_id long, user_id long, requested_at timestamp_ntz, date_min date, date_max date, applied boolean, range_now boolean, "
        + ", ".join(f"{c} array<string>" for c in rq._LISTS),
    )
    whole, same_day = (tuple(part.first()) for part in rq._seen_by_day(scopes, log))
    assert whole == (7, 3, 15, 15, 75)
    assert same_day == (7, 6, 30, None, None)
