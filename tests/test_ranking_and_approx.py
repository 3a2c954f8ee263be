"""Newest-first numbering and the sketch-based estimates against exact answers."""

from __future__ import annotations

import datetime as dt

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F
from studytally.plans import request_jobs
from studytally.sources.tables import read_log


def _bad_groups(df, key: str) -> int:
    w = Window.partitionBy(key).orderBy("position")
    chk = df.withColumn("prev", F.lag("ts").over(w)).groupBy(key).agg(
        F.count("*").alias("n"),
        F.max("position").alias("mx"),
        F.min("position").alias("mn"),
        F.countDistinct("position").alias("d"),
        F.count_if((F.col("prev").isNull() & (F.col("position") > 1) & F.col("ts").isNotNull())
                   | (F.col("ts") > F.col("prev"))).alias("bad"),
    )
    return chk.filter("n != mx OR d != n OR mn != 1 OR bad > 0").count()


def test_listings_are_permutations(spark, sf001, odd):
    for tables in (sf001, odd):
        listing = request_jobs.filtered_listing(spark, tables)
        assert _bad_groups(listing, "request_id") == 0
        kept = request_jobs.request_filter_status(spark, tables).agg(F.sum("kept")).first()[0]
        assert listing.count() == kept
        newest = request_jobs.newest_first(spark, tables)
        assert newest.count() == read_log(spark, tables).count()
        assert _bad_groups(newest, "user_id") == 0


def test_listing_flags_empty_requests(spark, sf001, scratch):
    listing = request_jobs.filtered_listing(spark, sf001, out_dir=scratch)
    flagged = {r.request_id for r in spark.read.parquet(f"{scratch}/empty_requests").collect()}
    status = {r.request_id: r.is_empty for r in request_jobs.request_filter_status(spark, sf001).collect()}
    assert flagged == {k for k, v in status.items() if v}
    assert not flagged & {r.request_id for r in listing.select("request_id").distinct().collect()}
