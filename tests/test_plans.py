"""Plan shape: no Python in the hot path, filters reach the scan, windows are keyed."""

from __future__ import annotations

import datetime as dt

import pytest
from studytally.plans import daily_jobs, log_jobs, request_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [daily_jobs.daily_trend, log_jobs.cumulative_reports, log_jobs.bucket_reports, log_jobs.activity_hierarchy,
     request_jobs.request_summary, request_jobs.filtered_listing, log_jobs.time_of_day_points],
)
def test_no_python_udfs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_trailing_filter_reaches_parquet(spark, sf001):
    plan = _plan(log_jobs.trailing_window(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThan(ts," in plan


def test_pruned_scan_reads_needed_columns_only(spark, sf001):
    plan = _plan(log_jobs.total_time(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,minutes:bigint>" in plan


def test_windows_over_raw_rows_are_partitioned(spark, sf001):
    for job in (request_jobs.newest_first, daily_jobs.daily_trend, log_jobs.cumulative_by_activity):
        plan = _plan(job(spark, sf001))
        assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [request_jobs.request_summary, request_jobs.request_hierarchy])
def test_request_reports_aggregate_by_hash(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "SortAggregate" not in plan
    assert "RoundRobinPartitioning" in plan


def test_cumulative_reports_read_the_log_once(spark, sf001):
    plan = _plan(log_jobs.cumulative_reports(spark, sf001))
    assert plan.count("FileScan parquet") == 1
