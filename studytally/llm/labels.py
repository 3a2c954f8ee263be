"""Choice of labelled documents that a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents a classifier is fitted on at most, unless the caller sets another bound.
SAMPLE = 20_000


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the fold that no classifier learns from: crc32 of the id as text, divisible by ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int = SAMPLE) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``most`` labelled documents outside the held-out fold.

    Documents are taken in the order of a hash of their id, so the choice is even and repeatable. The
    chosen ids, at most ``most``, are broadcast to the scan of the texts.
    """
    chosen = (
        labels.where(~held_out() & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label")
