"""Quality classifier: a generalised additive model with pairwise interactions.

Features are cut into bins. Boosting goes round the features, and for each fits a shallow tree to what the
model still gets wrong; the trees of one feature add up to a table with a value per bin. Pairs of features
that explain most of the rest get tables of two dimensions. A score is the sum of the values looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studytally.llm.arrow import arrow_type, text_blocks
from studytally.llm.labels import SAMPLE, training_texts

FEATURES = (
    "words", "chars_per_word", "distinct_words", "distinct_triples", "symbols", "pipes", "exclamations", "capitals",
    "digits", "stops_and_commas", "lines", "not_ascii", "distinct_lines",
)
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


def text_features(text: str) -> tuple[float, ...]:
    """The FEATURES of a whole text; ratios are per word or per byte, and 0 if there are none."""
    words, raw = text.split(), text.encode("utf-8", "surrogatepass")
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n, size, lines = max(len(words), 1), max(len(raw), 1), [line for line in text.split("\n") if line]
    return (
        np.log1p(len(words)),
        (len(text) - count[32] - count[10]) / n,
        len(set(words)) / n,
        len(set(zip(words, words[1:], words[2:], strict=False))) / max(len(words) - 2, 1),
        count[SYMBOLS].sum() / n,
        count[ord("|")] / n,
        count[ord("!")] / n,
        count[65:91].sum() / size,
        count[48:58].sum() / size,
        (count[ord(".")] + count[ord(",")]) / n,
        len(lines) / n,
        count[128:].sum() / size,
        len(set(lines)) / max(len(lines), 1),
    )


@dataclass
class AdditiveModel:
    """Bin edges and value tables; see ``fit``."""

    edges: list[np.ndarray]
    start: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    coarse: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        b = self.bins(x)
        total = self.start + self.tables[np.arange(b.shape[1]), b].sum(1)
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[self.coarse[i][b[:, i]], self.coarse[j][b[:, j]]]
        return 1 / (1 + np.exp(-total))


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Value per bin of a tree that splits the bins ``depth`` times where the loss falls most."""
    value = gradient.sum() / (weight.sum() + 1)
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        rest_g, rest_w = gradient.sum() - g, weight.sum() - w
        gain = np.where((w > 1) & (rest_w > 1), g**2 / (w + 1) + rest_g**2 / (rest_w + 1), -1)
        at = int(gain.argmax()) + 1
        if gain[at - 1] > gradient.sum() ** 2 / (weight.sum() + 1) + 1e-9:
            return np.concatenate([_leaves(gradient[:at], weight[:at], depth - 1), _leaves(gradient[at:], weight[at:], depth - 1)])
    return np.full(len(gradient), value)


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, cells: int = 8, rounds: int = 150, pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Fit on features ``x`` and labels ``y``; without rows, every score is a half."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    coarse = np.arange(bins + 1) * cells // (bins + 1) + np.zeros((len(edges), 1), int)
    mean = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    model = AdditiveModel(edges, float(np.log(mean / (1 - mean))), np.zeros((len(edges), bins + 1)), [], np.zeros((0, cells, cells)), coarse)
    if not len(y):
        return model
    b = model.bins(x)
    total = np.full(len(y), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for k in range(len(edges)):
            g, w = slopes()
            size = len(edges[k]) + 1
            step = rate * _leaves(np.bincount(b[:, k], g, size), np.bincount(b[:, k], w, size), 2)
            model.tables[k, :size] += step
            total += step[b[:, k]]
    small = np.stack([coarse[k][b[:, k]] for k in range(len(edges))], 1)
    g, w = slopes()
    sums = lambda i, j, v: np.bincount(small[:, i] * cells + small[:, j], v, cells * cells)
    gain = {(i, j): (sums(i, j, g) ** 2 / (sums(i, j, w) + 1)).sum() for i, j in combinations(range(len(edges)), 2)}
    model.pairs = sorted(gain, key=gain.get, reverse=True)[:pairs]
    model.pair_tables = np.zeros((len(model.pairs), cells, cells))
    for _ in range(rounds // 3):
        for k, (i, j) in enumerate(model.pairs):
            g, w = slopes()
            step = rate * sums(i, j, g) / (sums(i, j, w) + 1)
            model.pair_tables[k] += step.reshape(cells, cells)
            total += step[small[:, i] * cells + small[:, j]]
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE) -> AdditiveModel:
    """Fit on up to ``most`` labelled documents outside the held-out fold; only their features reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for y, texts in text_blocks(b.select(["label", "text"]) for b in batches):
            yield pa.RecordBatch.from_arrays([pa.array(y, pa.float64()), pa.array([list(map(float, text_features(t))) for t in texts], pa.list_(pa.float64()))], ["y", "x"])

    rows = training_texts(docs, labels, label, most).mapInArrow(run, "y double, x array<double>").toArrow().to_pydict()
    return fit(np.array(rows["x"], float).reshape(-1, len(FEATURES)), np.array(rows["y"], float))


def score(docs: DataFrame, model: AdditiveModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) per input row; null texts count as empty."""
    kind = docs.select(F.col(doc_id).alias("doc_id")).schema[0].dataType
    key = arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            scores = model.score(np.array([text_features(t) for t in texts], float))
            yield pa.RecordBatch.from_arrays([pa.array(ids, key), pa.array(scores)], ["doc_id", "score"])

    return docs.select(doc_id, text).mapInArrow(run, T.StructType([T.StructField("doc_id", kind), T.StructField("score", T.DoubleType())]))
