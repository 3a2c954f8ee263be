"""Numbers without gaps for the rows of a table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studytally.llm.components import settle

#: Bits of a row's mark that count rows within a partition.
WITHIN = 33


def numbered(df: DataFrame, name: str) -> DataFrame:
    """The same rows with a column ``name`` that holds 0, 1, 2, ... in their order.

    The rows are written once, so their numbers stay the same if a task runs again. Only one count per
    partition is gathered and broadcast, never the rows.
    """
    held = settle(df.withColumn("_mark", F.monotonically_increasing_id()))
    counts = held.groupBy(F.shiftright("_mark", WITHIN).alias("_part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    inside = F.col("_mark") - F.shiftleft("_part", WITHIN)
    placed = held.withColumn("_part", F.shiftright("_mark", WITHIN)).join(F.broadcast(starts), "_part")
    return placed.withColumn(name, F.col("_start") + inside).select(*df.columns, name)
