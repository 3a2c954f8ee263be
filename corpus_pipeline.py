"""Preparation of a text corpus for training, stage by stage.

Each stage gets the documents that the one before it kept. Stages are written to the folder that the
cluster names in ``spark.checkpoint.dir``, so a lost executor costs no more than the stage it was lost in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytally.llm import ngram_join, packing, quality_rules, suffix_dedup, toxicity
from studytally.sources.workspace import run_folder


def _chosen(rows: DataFrame, keep: str) -> DataFrame:
    """The documents in ``doc_id`` (whole rows) for which ``keep`` holds.

    A filter would be pushed below the projection that works out its columns and repeat their expressions
    again and again; a list of one or no element is not.
    """
    return rows.select("doc_id", F.explode(F.when(F.expr(keep), F.array(F.lit(True))))).select("doc_id.*")


def _identified(docs: DataFrame) -> DataFrame:
    """``row`` (the whole document), ``text`` and ``id``: its id, or a hash of the row if it has none, so that equal rows share one."""
    kind = docs.schema["doc_id"].dataType
    return docs.select(F.struct("*").alias("row"), "text", F.coalesce("doc_id", F.xxhash64(*docs.columns).cast(kind)).alias("id"))


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that break no quality rule."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return _chosen(quality_rules.judge(rows, doc_id="row"), "kept")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score below one half for toxicity; the scores are learned from ``labels``."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return _chosen(toxicity.score(rows, model, doc_id="row"), "score < 0.5")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word shingles.

    Of equal rows one stays. Documents without an id are compared like the others.
    """
    rows = _identified(docs)
    linked = ngram_join.link_documents(rows, percent=80, size=5, doc_id="id")
    return rows.select("row", "id").join(linked.where("doc_id = component_id").select(F.col("doc_id").alias("id")), "id", "left_semi").distinct().select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of 100 bytes or more that an earlier one holds; emptied ones go.

    What a cut leaves of a character goes too. ``n_chars`` is the length of the new text.
    Of equal rows one stays. Documents without an id are cut like the others.
    """
    rows = _identified(docs)
    cut = suffix_dedup.kept_texts(suffix_dedup.remove_repeats(rows, doc_id="id")).where("text <> ''").withColumnRenamed("doc_id", "id").distinct()
    others = rows.select("id", F.col("row").dropFields("text", "n_chars").alias("row")).distinct()
    whole = others.join(cut, "id").select(F.col("row").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long")).alias("row"))
    return whole.select("row.*").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of the documents, packed into sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; the result is the packed sequences."""
    docs, folder = spark.read.parquet(f"{tables}/documents.parquet"), run_folder(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
