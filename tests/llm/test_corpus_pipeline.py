"""The stages of the corpus pipeline on repeated rows and rows without an id."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, n: int = 60) -> str:
    """Made-up prose that no quality rule rejects."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("aeionrst"), rng.integers(3, 9))) for _ in range(n)]
    return " ".join(word if k % 5 else f"the {word}" for k, word in enumerate(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


#: Copies that a stage leaves of a row that occurs three times.
COPIES = {"quality rules": 3, "toxicity": 3, "near duplicates": 1, "repeated passages": 1, "packing": 3}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_repeated_rows_and_rows_without_id(spark, tables, name, stage):
    texts = [_prose(k) for k in range(4)]
    rows = [(k, text, None, "web", len(text)) for k, text in zip((1, 2, None, None), texts, strict=True)]
    docs = spark.createDataFrame([rows[0], *rows, rows[0], rows[2], rows[2]], SCHEMA).repartition(3)
    found = stage(spark, docs, tables)
    if name == "packing":
        ids = Counter()
        for r in found.collect():
            ids[r.doc_id] += r.length / r.doc_tokens
        assert {k: round(n) for k, n in ids.items()} == {1: 3, 2: 1, None: 4}
    else:
        assert Counter(map(tuple, found.collect())) == {rows[0]: COPIES[name], rows[1]: 1, rows[2]: COPIES[name], rows[3]: 1}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:4])
def test_columns_with_names_of_the_stages_own_stay(spark, tables, name, stage):
    clashing = ["row", "id", "row_id", "key", "score", "kept", "node", "component"]
    docs = spark.createDataFrame([(1, _prose(1), "en", "web", 0, *clashing)], f"{SCHEMA}, " + ", ".join(f"{c} string" for c in clashing))
    found = stage(spark, docs, tables)
    assert found.columns == docs.columns and [found.first()[c] for c in clashing] == clashing


def test_whole_run(spark, tables, tmp_path):
    texts = [_prose(k) for k in range(5)]
    rows = [(1, texts[0]), (2, texts[1]), (3, texts[0]), (4, None), (5, ""), (None, texts[2]), (6, f"{texts[3]} {texts[1]}"), (6, f"{texts[3]} {texts[1]}")]
    docs = spark.createDataFrame([(key, text, None, "web", 0) for key, text in rows], SCHEMA)
    docs.withColumn("row_id", F.lit("mine")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 2, None, 6}
    assert sum(r.length for r in packed) == sum({r.doc_id: r.doc_tokens for r in packed}.values())


def test_passages_are_cut_from_documents_without_id(spark, tables):
    first, second = _prose(1), _prose(2)
    docs = spark.createDataFrame([(1, first, "en", "web", 0), (None, f"{second}{first}", "en", "web", 0)], SCHEMA)
    assert sum(len(r.text) for r in corpus_pipeline.cut_repeated_passages(spark, docs, tables).collect()) == len(first) + len(second)


def test_only_broken_characters_go_with_a_passage(spark, tables):
    # Made-up damaged text: replacement characters that were there before, and a cut through the é.
    passage = _prose(3)
    texts = [f"a\ufffdb è{passage}", f"c\ufffdd é{passage}", "no passage \ufffd here"]
    docs = spark.createDataFrame([(k, text, "en", "web", len(text)) for k, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, tables).collect()}
    assert found == {0: texts[0], 1: "c\ufffdd é", 2: texts[2]}
