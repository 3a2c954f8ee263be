"""The all-reports page equals the individual request reports it stands for."""

from __future__ import annotations

from collections import Counter

from studytally.plans import request_jobs


def test_page_tables_equal_report_jobs(spark, odd, scratch):
    manifest = request_jobs.request_page(spark, odd, out_dir=scratch)
    singles = {
        "summary": request_jobs.request_summary,
        "daily_trend": request_jobs.request_daily_trend,
        "hour_profile": request_jobs.request_hour_profile,
        "hierarchy": request_jobs.request_hierarchy,
        "bucket_reports": request_jobs.request_bucket_reports,
        "cumulative_reports": request_jobs.request_cumulative_reports,
        "heatmap": request_jobs.request_heatmap,
        "time_points": request_jobs.request_time_points,
    }
    counts = Counter()
    for r in manifest.collect():
        counts[r.report] += r.rows
    for name, job in singles.items():
        page = Counter(tuple(r) for r in spark.read.parquet(f"{scratch}/{name}").collect())
        assert page == Counter(tuple(r) for r in job(spark, odd).collect()), name
        assert counts[name] == sum(page.values())
    listing = spark.read.parquet(f"{scratch}/listing")
    assert counts["listing"] == listing.count()
    assert listing.count() == request_jobs.filtered_listing(spark, odd, out_dir=f"{scratch}/flags").count()
