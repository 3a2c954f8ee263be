"""The nine-row edge log: each row sits on a boundary of some report rule.

Report date 2024-03-10.  Rows are numbered by ``entry_id`` 1-9.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from studytally.schema import LOG_SCHEMA

AS_OF = dt.date(2024, 3, 10)


def _t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


ROWS = [
    (1, _t("2024-02-09 00:00:00"), "reading", 10, "none", None),
    (2, _t("2024-02-09 08:30:00"), "reading", 20, "grammar", None),
    (3, _t("2024-03-04 00:00:00"), "cards", 30, "vocabulary", None),
    (4, _t("2024-03-04 09:05:00"), "cards", 61, "vocabulary", "core deck"),
    (5, _t("2024-03-06 00:00:00"), "video", 45, "special case", None),
    (6, _t("2024-03-06 00:00:00.000001"), "video", 15, None, None),
    (7, _t("2024-03-09 23:59:00"), "reading", 240, "grammar", "long"),
    (8, _t("2024-03-10 09:40:00"), None, 5, "none", None),
    (9, _t("2024-03-12 18:00:00"), "podcast", 50, "none", None),
]


def edge_log(spark, user_id: int = 1, ids=None):
    """The edge log as a DataFrame with the log schema plus ``entry_id``."""
    rows = [
        (user_id, ts, act, mins, tag, com, _t("2024-03-12 20:00:00"), eid)
        for eid, ts, act, mins, tag, com in ROWS
        if ids is None or eid in ids
    ]
    schema = T.StructType([*LOG_SCHEMA.fields, T.StructField("entry_id", T.LongType())])
    return spark.createDataFrame(rows, schema)
