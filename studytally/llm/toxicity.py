"""Toxicity by weak supervision: many simple voters, a model of their worth, and a linear classifier.

Each voter looks for one word, word beginning or pattern and votes "toxic" or abstains; a human label is
one more voter, trusted more than others but not blindly. A generative model estimates how often each voter
fires on toxic and on other texts and how much voters repeat one another; correlated votes count less.
The posterior it gives each text is the label from which a linear classifier learns on the votes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studytally.llm.arrow import arrow_type, text_blocks
from studytally.llm.labels import SAMPLE, training_texts

#: Common insults of English, German, French and Spanish.
INSULTS = (
    "idiot", "idiots", "idiotic", "moron", "morons", "moronic", "stupid", "dumb", "dumbass", "fool", "loser", "losers", "scum",
    "scumbag", "trash", "garbage", "worthless", "pathetic", "disgusting", "clown", "clowns", "imbecile", "jerk", "bastard", "bitch",
    "asshole", "fuck", "fucking", "shit", "crap", "retard", "retarded", "freak", "vermin", "filth", "swine", "hate",
    "arschloch", "dummkopf", "trottel", "vollidiot", "abschaum", "drecksau", "hurensohn", "wichser", "fotze",
    "connard", "connasse", "salaud", "salope", "imbécile", "ordure", "enculé", "putain",
    "idiota", "estúpido", "estúpida", "imbécil", "pendejo", "cabrón", "basura", "mierda", "puta",
)
PATTERNS = {
    "you are": r"\b(?:you|u|you're|youre)\s+(?:are\s+)?(?:an?\s+|such\s+an?\s+|all\s+)?(?:idiot|moron|loser|stupid|dumb|trash|scum)",
    "go away": r"\b(?:shut\s+up|go\s+to\s+hell|drop\s+dead|kill\s+yourself|get\s+lost)\b",
    "masked": r"\b(?:f[*@#]+c?k\w*|sh[*@#!]+t|b[*@#!]+tch|a[*@#$]{2}hole|id[*!1]ot|m[*0]r[*0]n)\b",
}
WORD = re.compile(r"\w+")
#: Lengths of word beginnings that can vote; insults of inflected languages share their stems.
STEMS = (4, 5, 6, 7, 8)
#: Log odds by which a human label speaks for its side.
TRUST = 4.0


def marks(text: str) -> set[str]:
    """The distinct words of a lower-cased text and their beginnings, which end in ``*``."""
    words = set(WORD.findall(text))
    return words.union(*({word[:k] + "*" for word in words if len(word) > k} for k in STEMS))


@dataclass
class ToxicityModel:
    """Words and patterns that vote, and the weights of the linear classifier."""

    words: list[str]
    weights: np.ndarray

    def __post_init__(self) -> None:
        self.place = {word: k for k, word in enumerate(self.words)}
        self.patterns = [re.compile(p) for p in PATTERNS.values()]

    def votes(self, text: str) -> np.ndarray:
        """1 for each voter that fires on the text, words first, then patterns."""
        lower, out = text.lower(), np.zeros(len(self.words) + len(self.patterns))
        out[[self.place[w] for w in self.place.keys() & marks(lower)]] = 1
        out[len(self.words) :] = [p.search(lower) is not None for p in self.patterns]
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        return _logistic(_inputs(np.array([self.votes(t) for t in texts])) @ self.weights)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _inputs(votes: np.ndarray) -> np.ndarray:
    """Votes, whether any voter fires, and a constant."""
    return np.column_stack([votes, votes.any(1), np.ones(len(votes))])


def posterior(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each text is toxic, from the votes and its human label.

    Expectation-maximisation over the rates at which voters fire on either kind. A voter that often
    fires together with others of its kind tells less than it seems to; its evidence is divided
    by one plus the sum of its correlations within the kind.
    """
    prior = (labels.sum() + 1) / (len(labels) + 2)
    p = np.where(labels > 0, 0.95, 0.05)
    for _ in range(rounds):
        kinds = []
        for share in (p, 1 - p):
            rate = (share @ votes + 0.01) / (share.sum() + 1)
            centred = (votes - rate) * np.sqrt(share)[:, None]
            spread = centred.T @ centred / max(share.sum(), 1)
            scale = np.sqrt(np.maximum(np.diag(spread), 1e-9))
            kinds.append((rate, np.maximum(spread / np.outer(scale, scale) - np.eye(len(rate)), 0)))
        (fires, near), (errs, _) = kinds
        worth = 1 / (1 + np.where(near > 0.1, near, 0).sum(1))
        odds = np.log(prior / (1 - prior)) + TRUST * (2 * labels - 1) + votes @ (worth * np.log(fires / errs)) + (1 - votes) @ (worth * np.log((1 - fires) / (1 - errs)))
        p = _logistic(odds)
    return p


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = SAMPLE, learned: int = 400) -> ToxicityModel:
    """Fit on up to ``most`` labelled documents outside the held-out fold.

    Besides INSULTS, up to ``learned`` words and word beginnings vote: those in at least four toxic texts
    and one in two hundred, and at least eight times as common there as in others.
    """
    texts = training_texts(docs, labels, label, most).persist()
    totals = {row.label: row["count"] for row in texts.groupBy("label").count().collect()}
    toxic, other = totals.get(1.0, 0), totals.get(0.0, 0)

    def count(wanted: frozenset[str] | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter[str] = Counter()
            for _, part in text_blocks(b.select(["label", "text"]) for b in batches):
                for text in part:
                    seen = marks(text.lower())
                    found.update(seen if wanted is None else seen & wanted)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["mark", "n"])

        rows = texts.where(F.col("label") == float(wanted is None)).mapInArrow(run, "mark string, n long")
        return rows.groupBy("mark").agg(F.sum("n").alias("n"))

    common = {row.mark: row.n for row in count(None).where(F.col("n") >= max(4, toxic / 200)).collect()}
    elsewhere = {row.mark: row.n for row in count(frozenset(common)).collect()}
    lift = {mark: n / toxic / ((elsewhere.get(mark, 0) + 1) / (other + 1)) for mark, n in common.items()}
    found = sorted((mark for mark in common if lift[mark] >= 8), key=lambda mark: (-common[mark] * np.log(lift[mark]), mark))
    model = ToxicityModel(sorted({*INSULTS, *found[:learned]}), np.zeros(0))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for y, part in text_blocks(b.select(["label", "text"]) for b in batches):
            fired = [np.flatnonzero(model.votes(t)).tolist() for t in part]
            yield pa.RecordBatch.from_arrays([pa.array(y, pa.float64()), pa.array(fired, pa.list_(pa.int32()))], ["y", "fired"])

    rows = texts.mapInArrow(vote, "y double, fired array<int>").toArrow().to_pydict()
    texts.unpersist()
    votes = np.zeros((len(rows["y"]), len(model.words) + len(PATTERNS)))
    for k, places in enumerate(rows["fired"]):
        votes[k, places] = 1
    model.weights = linear(_inputs(votes), posterior(votes, np.array(rows["y"], float)))
    return model


def linear(x: np.ndarray, y: np.ndarray, rounds: int = 30, ridge: float = 0.05) -> np.ndarray:
    """Weights of a logistic regression on labels between 0 and 1, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(rounds if len(x) else 0):
        p = _logistic(x @ weights)
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights += np.linalg.solve(bend, x.T @ (y - p) - ridge * weights)
    return weights


def score(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) per input row; null texts count as empty."""
    kind = docs.select(F.col(doc_id).alias("doc_id")).schema[0].dataType
    key = arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids, key), pa.array(model.score(texts))], ["doc_id", "score"])

    return docs.select(doc_id, text).mapInArrow(run, T.StructType([T.StructField("doc_id", kind), T.StructField("score", T.DoubleType())]))
