"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = Sequence[str]


def key_cols(keys: Keys) -> list[Column]:
    return [F.col(k) for k in keys]


def summed(column: str = "minutes", alias: str = "minutes") -> Column:
    """Sum that skips nulls and gives 0, not null, when nothing is summed."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(alias)


def day_range(lo: Column, hi: Column) -> Column:
    """Array of every date from ``lo`` to ``hi``; empty when ``lo`` is after ``hi``.

    ``sequence`` would count down for a reversed range, so it is guarded.
    """
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def spread(df: DataFrame, keys: Keys) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into the session's shuffle partition count.

    Used on small tables just before a step that multiplies rows (a calendar
    or grid ``explode``) and the joins and windows on the same keys that
    follow.  An explicit count keeps adaptive execution from merging the small
    input into one task that would then do all of the multiplied work; the
    later joins and windows reuse this partitioning.  Without keys the table is
    returned unchanged.
    """
    if not keys:
        return df
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *[F.col(k) for k in keys])
