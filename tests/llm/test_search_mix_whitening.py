"""Ranked search, source mixing and whitening, against plain versions of the same rules."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from studytally.llm import source_mix, term_search, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def _ranked(docs: list[tuple], item: str, most: int) -> list[tuple]:
    """Places, ids and scores of the best documents, by scoring every one."""
    split = [(key, Counter(terms), len(terms)) for key, text in docs if (terms := _terms(text))]
    n, length = len(split), sum(size for *_, size in split)
    holding = Counter(term for _, counts, _ in split for term in counts)
    found = []
    for key, counts, size in split:
        norm = 25 + 75 * size * n // length
        score = 0
        for term in _terms(item):
            tf = counts.get(term, 0)
            score += math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * norm))
        if score:
            found.append((-score, math.inf if key is None else key))
    return [(k + 1, None if key == math.inf else key, -score) for k, (score, key) in enumerate(sorted(found)[:most])]


def _texts(seed: int, n: int) -> list[str]:
    """Made-up texts of few different words, some frequent, with marks, capitals and letters beyond ASCII."""
    rng = np.random.default_rng(seed)
    words = [f"{w}{k}" for k in range(12) for w in ("a", "Bee", "é", "naïve", "日本", "x-y")]
    weights = 1 / np.arange(1, len(words) + 1)
    return [" ".join(rng.choice(words, rng.integers(1, 30), p=weights / weights.sum())) for _ in range(n)]


@pytest.mark.parametrize("leaf", [2, 32])
def test_search_finds_the_same_documents_as_scoring_all(spark, monkeypatch, leaf):
    monkeypatch.setattr(term_search, "LEAF", leaf)
    texts = _texts(1, 300)
    docs = [*enumerate(texts), (7, texts[7]), (None, texts[3]), (900, None), (901, ""), (902, "-- !"), *((1000 + k, texts[5]) for k in range(70)), (2000, "Bee1 " * 50_000)]
    items = [(1, texts[5]), (2, "Bee1 bee1 é3"), (3, None), (4, "unheard"), (5, ""), (6, texts[9] + " " + texts[10])]
    given = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("text", "body").selectExpr("*", "1 AS score", "2 AS n").repartition(3)
    found = term_search.search(given, spark.createDataFrame(items, "item_id long, text string"), most=5, text="body").collect()
    wanted = [(item, *row) for item, text in items for row in _ranked(docs, text or "", 5)]
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == wanted


def test_more_items_than_one_pass_takes(spark, monkeypatch):
    monkeypatch.setattr(term_search, "ITEM_CHARS", 200)
    docs, items = list(enumerate(_texts(2, 60))), list(enumerate(_texts(3, 12)))
    found = term_search.search(*(spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))))
    assert sorted(map(tuple, found.collect())) == [(item, *row) for item, text in items for row in _ranked(docs, text, 10)]


def test_search_over_nothing(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert term_search.search(docs, items).collect() == []
    assert term_search.search(items.toDF("doc_id", "text"), items.limit(0)).collect() == []


def test_targets_stop_at_three_times_a_source(spark):
    sizes = {"a": 10, "b": 1000, "c": 1, "d": 200, None: 30, "é": 0}
    found = {r.source: r.target for r in source_mix.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weight = dict(zip(["a", "b", "c", "d", "é", None], [5, 2, 1, 5, 2, 1], strict=True))
    full: set = set()
    while True:
        share = (1241 - sum(3 * sizes[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        over = {s for s, w in weight.items() if s not in full and w * share > 3 * sizes[s]}
        if not over:
            break
        full |= over
    assert found == pytest.approx({s: 3 * sizes[s] if s in full else w * share for s, w in weight.items()})


def test_permutation_uses_every_block_once(spark):
    for n in (1, 2, 7, 1000):
        found = spark.range(n).selectExpr("id", f"{n}L AS n").select(source_mix.permuted(*map(source_mix.F.col, ("id", "n")), source_mix.F.lit("key")).alias("p"))
        places = [r.p for r in found.collect()]
        assert sorted(places) == list(range(n))
        assert n < 1000 or places != sorted(places)


def test_mix_takes_whole_blocks_near_the_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "RUN", 50)
    rng = np.random.default_rng(4)
    # A null id, a repeated row, blank texts and one very long text among made-up documents.
    docs = [(k, " \n".join(["word"] * int(rng.integers(0, 90))), ["web", "books", "code", None][min(k % 7, 3)]) for k in range(400)]
    docs += [docs[3], (None, "one two", "web"), (500, None, "books"), (501, " \t", "empty"), (502, "w " * 40_000, "web")]
    given = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 AS size", "2 AS row")

    def run(parts: int) -> tuple[list, list]:
        listed, spans = source_mix.mix(given.repartition(parts), block=16, shard_blocks=500)
        return listed.collect(), spans.collect()

    listed, spans = run(3)
    assert Counter((r.doc_id, r.source) for r in listed) == Counter((key, source) for key, _, source in docs)
    taken: Counter = Counter()
    for s in spans:
        taken[s.row] += s.length
    assert all(taken[r.row] <= 3 * r.size and r.size == len((dict((d[0], d[1]) for d in docs)[r.doc_id] or "").split()) for r in listed)
    by_source = {r.source: [r.target, r.source_size, 0] for r in listed}
    for r in listed:
        by_source[r.source][2] += taken[r.row]
    assert all(abs(got - target) < 16 for target, _, got in by_source.values())
    slots = Counter((s.source, s.slot) for s in spans)
    lengths: Counter = Counter()
    for s in spans:
        lengths[s.source, s.slot] += s.length
    assert len(slots) == len(lengths) and max(lengths.values()) == 16 and sum(n < 16 for n in lengths.values()) <= 3 * len(by_source)
    shards = Counter(s.shard for s in spans)
    assert len(shards) > 5 and max(shards.values()) < 2 * min(shards.values())
    again = Counter((s.shard, s.source, s.slot, s.doc_id, s.first, s.length) for s in run(5)[1])
    assert again == Counter((s.shard, s.source, s.slot, s.doc_id, s.first, s.length) for s in spans)


def test_mix_of_nothing(spark):
    listed, spans = source_mix.mix(spark.createDataFrame([], "doc_id long, text string, source string"))
    assert listed.collect() == [] and spans.collect() == []


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(5)
    good = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    rows = [(k, v.tolist()) for k, v in enumerate(good)]
    odd = [(900, None), (901, []), (902, [math.nan] * 6), (903, [1.0] * 5 + [None]), (904, [math.inf] * 6), (905, [1.0, 2.0]), (906, [1e300] * 6)]
    rows += [rows[0], (None, rows[1][1])]
    given = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "'a' AS index", "1 AS n").repartition(3)
    found = whitening.whiten(given, components=4).collect()
    assert Counter(r.vec_id for r in found) == Counter(key for key, _ in rows)

    x = {key: np.floor(64 * np.array(v)).astype(int) + 1_000_000 for key, v in rows}
    every = np.array([x[key] for key, _ in rows])
    n, total = len(every), every.sum(0)
    centred = every - total / n
    variance = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    assert all(r.n == n and int(r.deviation) == int(((n * x[r.vec_id] - total) ** 2).sum()) for r in found)
    assert np.allclose(found[0].explained, variance[:4] / variance.sum(), rtol=1e-9)
    white = np.array([r.whitened for r in found])
    assert np.abs(white.T @ white / n - np.eye(4)).max() < 1e-9 and found[0].identity_error < 1e-9
    # Each component is a fixed direction: the same rows projected on the axis found by least squares.
    own = np.array([x[r.vec_id] - total / n for r in found])
    axes = np.linalg.lstsq(own, white, rcond=None)[0]
    assert np.allclose(own @ axes, white) and np.allclose(np.linalg.norm(axes, axis=0), 1 / np.sqrt(variance[:4]))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert [(r.vec_id, r.whitened, r.explained, int(r.deviation)) for r in found] == [(key, [], [], 0) for key, v in rows if v]
