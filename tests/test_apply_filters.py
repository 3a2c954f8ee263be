"""The page's filters in their order: the date range looks at the whole log, before lists narrow it."""

from __future__ import annotations

import datetime as dt

import pytest

from studytally.operators.filters import FilterSpec, apply_filters
from studytally.schema import LOG_SCHEMA


@pytest.fixture()
def log(spark):
    days = [("2023-12-01", "cards", None), ("2024-01-01", "cards", None), ("2024-01-02", "cards", "grammar"), ("2024-03-01", "video", None)]
    rows = [(1, dt.datetime.fromisoformat(day), activity, 5, tag, None, dt.datetime(2024, 4, 1)) for day, activity, tag in days]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _days(found) -> list[str]:
    return sorted(str(r.ts.date()) for r in found.collect())


def test_range_applies_by_the_last_entry_of_any_activity(log):
    dates = {"date_min": dt.date(2024, 1, 1), "date_max": dt.date(2024, 1, 2)}
    assert _days(apply_filters(log, FilterSpec(**dates, include_activities=("cards",)))) == ["2024-01-01", "2024-01-02"]
    assert _days(apply_filters(log, FilterSpec(**dates, include_activities=("cards",), exclude_tags=("grammar",)))) == ["2024-01-01"]


def test_range_past_the_last_entry_is_off(log):
    late = FilterSpec(date_min=dt.date(2024, 2, 1), date_max=dt.date(2024, 3, 1), exclude_activities=("video",))
    assert _days(apply_filters(log, late)) == ["2023-12-01", "2024-01-01", "2024-01-02"]


def test_no_rows_left(log):
    nothing = FilterSpec(include_activities=("reading",))
    assert _days(apply_filters(log, nothing)) == []
    with pytest.raises(ValueError, match="no rows"):
        apply_filters(log, nothing, require_rows=True)
