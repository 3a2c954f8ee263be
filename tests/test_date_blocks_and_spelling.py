"""Spans of days from blocks, and typing errors, against plain versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from studytally.operators.spelling import misspelt

DAY = dt.date(1970, 1, 1)


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_misspelt_labels_equal_comparing_all(spark):
    rng = random.Random(2)
    labels = {"".join(rng.choice("abé😀 ") for _ in range(rng.randint(0, 6))): rng.randint(1, 9) for _ in range(1500)} | {"x" * 3000: 1, "x" * 2999: 2}
    wanted = {}
    for a, n in labels.items():
        near = [(-m, b) for b, m in labels.items() if m > n and abs(len(a) - len(b)) < 2 and _one_edit(a, b)]
        if near:
            m, b = min(near)
            wanted[a] = (n, b, -m)
    found = misspelt(spark.createDataFrame([*labels.items(), (None, 5)], "activity string, entries long")).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == wanted and len(found) == len(wanted)
