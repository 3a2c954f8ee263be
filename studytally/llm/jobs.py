"""Whole-table jobs: each reads its table below ``tables`` and applies one operator to every row.

Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names, unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytally.llm import byte_bpe, html_text, ngram_join, packing, quality_model, quality_rules, source_mix, suffix_dedup, term_search, toxicity, url_rules, vector_dedup, whitening
from studytally.llm.labels import held_out

#: Hosts and paths of pages to keep or leave out, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and back: their number, and digests of ids and decoded bytes."""
    ranks = _tokenizer(tokenizers, "byte_bpe_50k.tiktoken")
    coded = byte_bpe.decode(byte_bpe.encode(_read(spark, tables, "documents"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = _read(spark, tables, "documents")
    scored = quality_model.score(docs, quality_model.train(docs, _read(spark, tables, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from voters and the labels outside the held-out fold."""
    docs = _read(spark, tables, "documents")
    scored = toxicity.score(docs, toxicity.train(docs, _read(spark, tables, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judge_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path and verdict of every page's URL by URL_RULES; pages without a fitting rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_read(spark, tables, "pages"), rules)


def apply_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, broken rules and verdict of every document."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = quality_rules.judge(_read(spark, tables, "documents"))
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def pack_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of at most 2048 tokens, with a checksum of their ids."""
    packed = packing.pack(_read(spark, tables, "documents"), _tokenizer(tokenizers, "word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def link_similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and component of every embedding; the vector with the smallest id of each component is kept."""
    linked = vector_dedup.link_vectors(_read(spark, tables, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page, and its length in code points."""
    found = html_text.extract(_read(spark, tables, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def link_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group of every document by links between texts that share 85 % of their four-word shingles."""
    return ngram_join.link_documents(_read(spark, tables, "documents"))


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without passages of 100 bytes or more that start earlier in the corpus, as counts and a digest."""
    cut = suffix_dedup.remove_repeats(_read(spark, tables, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The leading 32 whitened components of every embedding, one row each."""
    found = whitening.whiten(_read(spark, tables, "embeddings"))
    each = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")))
    return each.select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"), "col.whitened", "col.explained", "identity_error"
    )


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix of all sources takes of every document, and its source's target."""
    docs, spans = source_mix.mix(_read(spark, tables, "documents"))
    taken = spans.groupBy("row").agg(F.sum("length").alias("taken"))
    return docs.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def search_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return term_search.search(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"))
