"""Hand-computed answers for log files, merged sources, covered time, streaks, names and own scales.

All files, posts and entries here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from studytally.operators import habits
from studytally.schema import LOG_SCHEMA, PRESET_SCHEMA
from studytally.sources import consolidate

T, D = dt.datetime, dt.date


def _log(spark, *rows):
    """Rows of (ts, activity, minutes) of learner 1."""
    return spark.createDataFrame([(1, ts, a, m, None, None, T(2024, 1, 1)) for ts, a, m in rows], LOG_SCHEMA)


def test_equal_entries_of_several_sources_count_once(spark):
    entry, other = (1, T(2024, 1, 1), "a", 5, None, ""), (1, None, "b", None, "t", None)
    kinds = "user_id long, ts timestamp_ntz, activity string, minutes long, tag string, comment string"
    log = spark.createDataFrame([entry, entry], kinds)
    posts = spark.createDataFrame([entry], kinds)
    uploads = spark.createDataFrame([(*e, u) for e, u in [(entry, 1), (entry, 2), (other, 2), (other, 2), (other, 2)]], kinds + ", upload_id long")
    merged = consolidate.merge_sources(log, posts, uploads)
    assert sorted((r.activity, r.in_log, r.in_posts, r.in_uploads, r.copies) for r in merged.collect()) == [("a", 2, 1, 1, 2), ("b", 0, 0, 3, 3)]
    assert consolidate.full_log(merged).count() == 5
    assert merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange") == 1


def test_time_covered_across_midnight(spark):
    log = _log(spark, (T(2024, 1, 2, 0, 10), "a", 30), (T(2024, 1, 2, 0, 5), None, 20), (T(2024, 1, 2), "a", 60), (T(2024, 1, 2, 9), "a", 1441))
    got = {r.day: (r.logged_minutes, r.covered_minutes) for r in habits.covered_time(log).collect()}
    assert got == {D(2024, 1, 1): (35.0, 20.0), D(2024, 1, 2): (15.0, 10.0)}


def test_streaks_end_at_idle_days(spark):
    log = _log(spark, *[(T(2024, 1, day), "a", m) for day, m in [(1, 5), (2, 5), (3, 0), (4, 1), (5, 2), (8, 9), (9, 9)]])
    got = sorted((r.start_day.day, r.days, r.minutes, r.is_longest, r.is_current) for r in habits.study_streaks(log, "2024-01-08").collect())
    assert got == [(1, 2, 10, True, False), (4, 2, 3, True, False), (8, 1, 9, False, True)]


def test_one_name_for_all_spellings(spark):
    at = T(2024, 1, 2)
    log = _log(spark, (at, " reading", 1), (at, "READING", 1), (at, "Night  class", 1), (at, "Night class", 1), (at, "night class", 1), (at, None, 1))
    presets = spark.createDataFrame([(1, "activity", "reading", True, 1), (2, "tag", "night class", True, 1)], PRESET_SCHEMA)
    names = habits.activity_names(log, presets)
    assert {r.name for r in names.collect()} == {"reading", "Night class"}
    tidied = habits.rename_activities(log, names)
    assert sorted(str(r.activity) for r in tidied.collect()) == ["Night class"] * 3 + ["None"] + ["reading"] * 2
