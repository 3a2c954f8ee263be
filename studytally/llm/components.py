"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytally.sources.workspace import run_folder


def settle(df: DataFrame) -> DataFrame:
    """The same rows, computed once and written as a table below the checkpoint folder that all executors share."""
    path = run_folder(df.sparkSession, "settled")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of a link between different nodes.

    Each round links all nodes to their smallest neighbour, first the larger ones and then the smaller
    ones, until every component is a star. Rounds grow with the logarithm of a component's width, each is
    written to the checkpoint folder, and no node's neighbours are gathered in one place.
    """
    now = settle(_distinct(links.select(F.col(a).alias("a"), F.col(b).alias("b"))))
    before = None
    while (size := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = size
        both = now.unionByName(now.select(F.col("a").alias("b"), F.col("b").alias("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = _distinct(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        # Every link now leads from a larger node to a smaller one.
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        now = settle(_distinct(larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _distinct(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
