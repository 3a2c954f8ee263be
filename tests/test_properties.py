"""Laws the reports must obey on any log, checked on generated small logs.

The generated entries are made up for the tests; they include nulls, midnight
stamps, repeats, negative and zero durations, special tags and future dates.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from studytally.operators import  daily
from studytally.schema import LOG_SCHEMA

AS_OF = dt.date(2024, 3, 10)
BASE = dt.datetime(2024, 1, 20)

entry = st.tuples(
    st.sampled_from([1, 2, 3]),
    st.one_of(
        st.none(),
        st.integers(0, 60).map(lambda d: BASE + dt.timedelta(days=d)),
        st.integers(0, 60 * 24 * 60).map(lambda m: BASE + dt.timedelta(minutes=m, microseconds=1)),
    ),
    st.sampled_from([None, "reading", "Reading", "cards", "video "]),
    st.one_of(st.none(), st.integers(-5, 300)),
    st.sampled_from([None, "none", "grammar", "special case", "NA"]),
)
logs = st.lists(entry, min_size=0, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _log(spark, rows):
    full = [(u, ts, a, m, t, None, BASE) for u, ts, a, m, t in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)


@SETTINGS
@given(rows=logs)
def test_keyed_run_equals_separate_runs(spark, rows):
    log = _log(spark, rows)
    keyed = Counter(tuple(r) for r in daily.daily_trend(log, AS_OF, 60, 7).collect())
    separate = Counter()
    for u in {u for u, *_ in rows}:
        part = daily.daily_trend(log.filter(log.user_id == u), AS_OF, 60, 7, keys=()).collect()
        separate.update((u, *tuple(r)) for r in part)
    assert keyed == separate
