"""Estimates for periods, against exact counts and ranks."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from itertools import pairwise

import pytest

from studytally.operators import peers
from studytally.operators.daily import daily_totals
from studytally.plans import request_jobs
from studytally.sources.tables import read_log, read_table


def _check(row, days):
    """``days`` holds (learner, day, minutes) of everybody."""
    inside = [(who, m) for who, day, m in days if row.date_min <= day <= row.date_max]
    n, minutes, learners = len(inside), sorted(m for _, m in inside), len({who for who, _ in inside})
    assert row.days == n and abs(row.learners_est - learners) <= 0.05 * learners
    for value, q in ((row.p50, 0.5), (row.p90, 0.9)):
        if n:
            low, high = bisect_left(minutes, value) + 1, bisect_right(minutes, value)
            assert low <= high and low - 0.01 * n - 1 <= q * n <= high + 0.01 * n + 1
        else:
            assert value is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_estimates_of_requests(spark, folder, request, scratch):
    tables = request.getfixturevalue(folder)
    found = request_jobs.request_peer_estimates(spark, tables, scratch)
    days = [tuple(r) for r in daily_totals(read_log(spark, tables)).select("user_id", "day", "minutes").collect()]
    asked = read_table(spark, tables, "report_requests").select("request_id", "date_min", "date_max")
    rows = asked.join(found, "request_id").collect()
    assert found.count() == len(rows) == asked.count() > 0
    for row in rows:
        _check(row, days)


def test_further_periods_need_no_log(spark, scratch):
    start = dt.date(1969, 6, 1)
    entries = [(who, dt.datetime(1969, 6, 1, 9) + dt.timedelta(days=k * (who % 7 + 1)), (who * k) % 500) for who in range(3000) for k in range(12)]
    entries += [(1, None, 5), (2, dt.datetime(1969, 6, 1, 10), None)]
    log = spark.createDataFrame(entries, "user_id long, ts timestamp, minutes long")
    days = [tuple(r) for r in daily_totals(log).select("user_id", "day", "minutes").collect()]
    peers.period_summaries(log).write.parquet(f"{scratch}/summaries")
    spans = [(0, 0), (0, 90), (3, 40), (-500, 20_000), (5, 4), (-9, -1), (3, 40)]
    periods = spark.createDataFrame([(start + dt.timedelta(a), start + dt.timedelta(b)) for a, b in spans] + [(None, start)], "date_min date, date_max date")
    rows = peers.period_estimates(periods, spark.read.parquet(f"{scratch}/summaries")).collect()
    assert len(rows) == 8
    for row in rows:
        if row.date_min is None:
            assert tuple(row)[2:] == (0, 0.0, None, None)
        else:
            _check(row, days)


def test_sketches_of_periods_stay_where_they_are_merged(spark):
    log = spark.createDataFrame([(1, dt.datetime(2024, 1, 2, 9), 5)], "user_id long, ts timestamp, minutes long")
    periods = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 9))], "date_min date, date_max date")
    summaries = peers.period_summaries(log).localCheckpoint()
    plan = peers.period_estimates(periods, summaries)._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("hll_union_agg" in line for line in plan)
    assert not [below for line, below in pairwise(plan) if "Exchange" in line and "hll_union_agg" in below]
