"""Hand-computed answers on the nine-row edge log, one report rule per test."""

from __future__ import annotations

import datetime as dt

import pytest

from studytally.operators import  daily, filters
from tests.edge_log import AS_OF, edge_log

D = dt.date
NOKEY = ()


def ids(df) -> list[int]:
    return sorted(r.entry_id for r in df.select("entry_id").collect())


@pytest.fixture(scope="module")
def log(spark):
    return edge_log(spark).cache()


@pytest.mark.parametrize(
    "start,end,expected",
    [
        ("2024-03-04", "2024-03-05", [3, 4, 5]),
        ("2024-03-04", "2024-03-04", list(range(1, 10))),
        ("2024-03-09", "2024-03-12", list(range(1, 10))),
        ("2024-03-06", "2024-03-05", [5]),
    ],
)
def test_guarded_date_range(log, start, end, expected):
    assert ids(filters.filter_date_range(log, start, end, guarded=True, keys=NOKEY)) == expected


def test_plain_date_range(log):
    assert ids(filters.filter_date_range(log, "2024-03-04", "2024-03-06", guarded=False)) == [3, 4, 5, 6]
    assert ids(filters.filter_date_range(log, "2024-03-06", "2024-03-05", guarded=False)) == []


def test_include_and_exclude(log):
    assert ids(filters.filter_include(log, ["reading"], ["grammar"])) == [2, 7]
    assert ids(filters.filter_include(log, [], [])) == list(range(1, 10))
    assert ids(filters.filter_exclude(log, [], ["none", "grammar"])) == [3, 4, 5, 6]


def test_trailing_window_and_days(log):
    assert ids(filters.trailing_window(log, AS_OF, 6)) == [4, 5, 6, 7, 8, 9]
    assert ids(filters.trailing_days(log, AS_OF, 7)) == [3, 4, 5, 6, 7, 8, 9]


def test_known_time_points(log):
    pts = filters.time_of_day_points(log.withColumnRenamed("entry_id", "eid"), keys=("eid",)).collect()
    got = sorted((r.eid, r.minute_of_day) for r in pts)
    assert got == [(2, 510), (4, 545), (6, 0), (7, 1439), (8, 580), (9, 1080)]
    clocks = {r.eid: r.clock for r in pts}
    assert clocks[4] == "9:05" and clocks[6] == "0:00"
    assert all(r.comment == " " for r in pts if r.eid != 4 and r.eid != 7)


def test_drop_special_keeps_null_tags(log):
    assert ids(filters.drop_special(log)) == [1, 2, 3, 4, 6, 7, 8, 9]


def test_daily_totals(log):
    got = {r.day: r.minutes for r in daily.daily_totals(log, NOKEY).collect()}
    assert got == {D(2024, 2, 9): 30, D(2024, 3, 4): 91, D(2024, 3, 6): 60, D(2024, 3, 9): 240,
                   D(2024, 3, 10): 5, D(2024, 3, 12): 50}


def test_rolling_series(log):
    rows = {r.day: r for r in daily.daily_trend(log, AS_OF, 365, 7, NOKEY).collect()}
    assert len(rows) == 31
    assert all(rows[D(2024, 2, d)].rolling_avg is None for d in range(9, 15))
    assert rows[D(2024, 2, 15)].rolling_avg == pytest.approx(30 / 7)
    assert rows[D(2024, 2, 16)].rolling_avg == 0
    assert rows[D(2024, 3, 10)].rolling_avg == pytest.approx(396 / 7)


def test_pad_year(log):
    rows = daily.pad_year(daily.daily_totals(log, NOKEY), NOKEY).collect()
    zeros = sorted(r.day for r in rows if r.minutes == 0)
    assert len(zeros) == 333 and zeros[0] == D(2023, 3, 13)
    assert len(rows) == 333 + 6


def test_no_minute_lost_in_labels(spark):
    from studytally.functions.labels import compact_label

    df = spark.range(0, 1441).selectExpr("id AS minutes")
    bad = df.select("minutes", compact_label("minutes").alias("l")).collect()
    assert all(r.l == f"{r.minutes // 60}h{r.minutes % 60:02d}" for r in bad)


def test_keyed_run_equals_separate_runs(spark):
    two = edge_log(spark, user_id=1).unionByName(edge_log(spark, user_id=2, ids={7, 8, 9}))
    keyed = {(r.user_id, r.day): r.rolling_avg for r in daily.daily_trend(two, AS_OF).collect()}
    second = {(2, r.day): r.rolling_avg for r in daily.daily_trend(edge_log(spark, 2, {7, 8, 9}), AS_OF, keys=()).collect()}
    assert {k: v for k, v in keyed.items() if k[0] == 2} == second


def test_function_helpers(spark):
    from pyspark.sql import functions as F

    from studytally.functions import format_duration, parse_ts, time_parts

    df = spark.createDataFrame([("2024-03-04 09:05:00.5",), ("2023-02-30",), ("2024-03-04",), ("bad",)], "t string")
    rows = df.select(parse_ts("t", strict=False).alias("ts")).collect()
    assert [r.ts is None for r in rows] == [False, True, False, True]
    parts = df.limit(1).select(time_parts(parse_ts(F.col("t"), strict=False)).alias("p")).first().p
    assert (parts.hour, parts.minute_of_day) == (9, 545)
    labels = spark.createDataFrame([(61,)], "m bigint").select(
        format_duration("m", "compact"), format_duration("m", "spaced"), format_duration("m", "decimal")
    ).first()
    assert tuple(labels) == ("1h01", "1h 01m", "1.02 h")
    with pytest.raises(ValueError):
        format_duration("m", "roman")
    with pytest.raises(Exception):
        df.select(parse_ts("t", strict=True)).collect()
