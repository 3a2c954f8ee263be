"""Labels that look like typing errors of more common ones.

Every label is listed under what is left of it without one of its characters. Labels that differ in one character meet where
the same place was left out, and a label meets those that are one character longer where they lost it. Of
each such list only the most common label counts, so no two labels are ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def misspelt(labels: DataFrame) -> DataFrame:
    """``activity``, ``entries``, ``suggestion`` and ``suggestion_entries`` for labels one edit from a more common one.

    ``labels`` has each ``activity`` once, with its ``entries``. An edit inserts, deletes or replaces one code
    point. The most common neighbour is suggested; of equally common ones, the first by code point.
    """
    known = labels.where("activity IS NOT NULL").select("activity", "entries")
    places = F.when(F.length("activity") > 0, F.sequence(F.lit(1), F.length("activity"))).otherwise(F.array().cast("array<int>"))
    left_out = F.concat(F.expr("left(activity, place - 1)"), F.expr("substring(activity, place + 1)"))
    cut = known.select("*", F.explode(places).alias("place")).withColumn("rest", left_out)
    best = F.min(F.struct((-F.col("entries")).alias("rank"), F.col("activity").alias("suggestion"))).alias("best")

    replaced = cut.join(cut.groupBy("rest", "place").agg(best), ["rest", "place"])
    longer = known.join(cut.groupBy(F.col("rest").alias("activity")).agg(best), "activity")
    shorter = cut.join(known.select(F.col("activity").alias("rest"), F.struct((-F.col("entries")).alias("rank"), F.col("activity").alias("suggestion")).alias("best")), "rest")
    near = [found.select("activity", "entries", "best").where("-best.rank > entries") for found in (replaced, longer, shorter)]
    every = near[0].unionByName(near[1]).unionByName(near[2]).groupBy("activity", "entries").agg(F.min("best").alias("best"))
    return every.select("activity", "entries", "best.suggestion", (-F.col("best.rank")).alias("suggestion_entries"))
