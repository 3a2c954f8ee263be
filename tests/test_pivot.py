"""The widened hour profile against the long one it is built from."""

from __future__ import annotations
from studytally.plans import log_jobs


def test_pivot_can_be_saved(spark, odd, scratch):
    wide = log_jobs.pivot_hour_activity(spark, odd)
    wide.write.parquet(f"{scratch}/wide")
    assert spark.read.parquet(f"{scratch}/wide").columns == wide.columns
