"""How many learners studied in a period, and how long their days were, from stored summaries.

A summary covers a block of days. It holds an exact count, a HyperLogLog sketch of the learners and a KLL
sketch of their minutes. All three can be merged, so any period is answered from the few blocks that make it
up, and the log is read once, however many periods are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytally.operators._common import spread
from studytally.operators.date_blocks import blocks_of_day, blocks_of_span
from studytally.operators.daily import daily_totals

#: Size of the sketch of learners, as a power of two; its standard error is 0.8 %.
LEARNERS_LOG_K = 14
#: Size of the sketch of minutes; a rank is off by less than 0.35 % of all days in 99 of 100 cases.
MINUTES_K = 800


def period_summaries(log: DataFrame) -> DataFrame:
    """``block``, ``days``, ``learners`` and ``minutes`` for every block of days that holds an entry.

    A day of a learner counts once, with all its minutes. Blocks are merged from the summaries of single
    days, so what is spread over the block lengths grows with the calendar and not with the log.
    """
    # Sketches are far larger than a learner's day. So the days are dealt by date, and each date is summarised in one task.
    single = spread(daily_totals(log), ("day",)).groupBy("day").agg(
        F.count("*").alias("days"),
        F.hll_sketch_agg("user_id", LEARNERS_LOG_K).alias("learners"),
        F.kll_sketch_agg_bigint("minutes", MINUTES_K).alias("minutes"),
    )
    return single.select(F.explode(blocks_of_day("day")).alias("block"), "days", "learners", "minutes").groupBy("block").agg(*_merged())


def _merged() -> list:
    return [F.sum("days").alias("days"), F.hll_union_agg("learners").alias("learners"), F.kll_merge_agg_bigint("minutes").alias("minutes")]


def period_estimates(periods: DataFrame, summaries: DataFrame, first: str = "date_min", last: str = "date_max") -> DataFrame:
    """``periods`` with the exact number of learners' ``days`` in them, ``learners_est``, ``p50`` and ``p90``.

    Both dates count. The percentiles are values that occur. A period without entries, or one that ends before it
    begins or lacks a date, has 0 days and learners and null percentiles. Equal periods are worked out once.

    The summaries, two for each day of the calendar at most, go to every task, where each period is merged on its
    own. So no sketches of periods are moved, however many are asked for.
    """
    spans = spread(periods.select(F.col(first).alias("_first"), F.col(last).alias("_last")), ("_first", "_last")).distinct()
    parts = spans.select("*", F.explode(blocks_of_span(F.col("_first"), F.col("_last"))).alias("block"))
    found = parts.join(F.broadcast(summaries), "block").groupBy("_first", "_last").agg(*_merged())
    figures = found.select(
        "_first",
        "_last",
        "days",
        F.hll_sketch_estimate("learners").cast("double").alias("learners_est"),
        *(F.kll_sketch_get_quantile_bigint("minutes", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))),
    )
    matched = periods.join(figures, (F.col(first) == F.col("_first")) & (F.col(last) == F.col("_last")), "left")
    return matched.select(*(periods[c] for c in periods.columns), F.coalesce("days", F.lit(0)).alias("days"), F.coalesce("learners_est", F.lit(0.0)).alias("learners_est"), "p50", "p90")
