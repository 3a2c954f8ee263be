"""Ranked lexical search: the best documents for each of many items, by the terms they share.

Documents are cut down to the terms that any item holds. In each task these vectors, in order of falling frequency, become
a tree in which documents that begin with the same terms share a path. A part of the tree knows the largest count
of each of its terms and its shortest document, which bounds what any document in it can score. The search
goes down depth first and leaves out a part for every item whose bound falls short of its best documents so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studytally.llm.components import settle

#: Characters of item texts that are searched for at once; more items take more passes over the documents.
ITEM_CHARS = 1 << 21
#: Documents in a tree, and in a part of it that is scored without going deeper.
TREE, LEAF = 1 << 14, 32
#: What parts terms becomes a space; A-Z become lower case. Bytes of characters beyond ASCII belong to terms.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text, in order."""
    return text.translate(FOLD).split()


@dataclass
class Items:
    """Item terms as flat arrays: for item k, ``term[start[k]:start[k + 1]]`` and the weights of one occurrence each."""

    start: np.ndarray
    term: np.ndarray
    weight: np.ndarray


@dataclass
class Vectors:
    """Documents as flat arrays: ``term`` and ``count`` of document k from ``start[k]`` on, and its length norm."""

    start: np.ndarray
    term: np.ndarray
    count: np.ndarray
    norm: np.ndarray


def gains(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to the score of a document."""
    return 1_000_000_000 * count // (1000 * count + 8 * norm)


def search_tree(docs: Vectors, items: Items, least: np.ndarray, vocabulary: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Items, places of documents and scores, as blocks: every document that may be among an item's best.

    ``docs`` are sorted by their terms. ``least`` holds the score that an item's documents must reach; the
    caller raises it between blocks.
    """
    gain = np.zeros((LEAF, vocabulary), np.int64)
    sizes = np.diff(docs.start)

    def scores(rows: int, active: np.ndarray) -> np.ndarray:
        """Scores of the first ``rows`` rows of ``gain`` for the active items."""
        lengths = items.start[active + 1] - items.start[active]
        begins = np.cumsum(lengths) - lengths
        at = np.repeat(items.start[active] - begins, lengths) + np.arange(lengths.sum())
        return np.add.reduceat(gain[:rows, items.term[at]] * items.weight[at], begins, axis=1)

    def bounded(low: int, high: int, active: np.ndarray) -> np.ndarray:
        span = slice(docs.start[low], docs.start[high])
        largest, terms = gain[0], docs.term[span]
        np.maximum.at(largest, terms, docs.count[span])
        seen = np.flatnonzero(largest)
        largest[seen] = gains(largest[seen], docs.norm[low:high].min())
        bound = scores(1, active)[0]
        largest[seen] = 0
        return active[(bound >= least[active]) & (bound > 0)]

    waiting = [(0, len(sizes), np.arange(len(items.start) - 1))]
    while waiting:
        low, high, active = waiting.pop()
        if high - low > 1:
            active = bounded(low, high, active)
        if not len(active):
            continue
        first, last = (docs.term[docs.start[k] : docs.start[k + 1]] for k in (low, high - 1))
        both = min(len(first), len(last))
        differ = np.flatnonzero(first[:both] != last[:both])
        depth = int(differ[0]) if len(differ) else both
        if high - low <= LEAF or depth == len(last):
            for at in range(low, high, LEAF):
                end = min(at + LEAF, high)
                span = slice(docs.start[at], docs.start[end])
                row = np.repeat(np.arange(end - at), sizes[at:end])
                gain[row, docs.term[span]] = gains(docs.count[span], np.repeat(docs.norm[at:end], sizes[at:end]))
                found = scores(end - at, active)
                gain[row, docs.term[span]] = 0
                yield active, np.arange(at, end), found
            continue
        # Documents that end here come first; the others part by their next term.
        ended = sizes[low:high] == depth
        following = np.where(ended, -1, docs.term[np.minimum(docs.start[low:high] + depth, len(docs.term) - 1)])
        edges = np.flatnonzero(np.diff(following)) + low + 1
        waiting.extend((a, b, active) for a, b in zip([low, *edges], [*edges, high], strict=True))


def _best(items: Items, vocabulary: int, most: int, trees: Iterator[tuple[np.ndarray, Vectors]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each item's best documents, best first; places without a document score 0."""
    n = len(items.start) - 1
    ids, best = np.full((n, most), np.iinfo(np.int64).max), np.zeros((n, most), np.int64)
    for names, docs in trees:
        least = best[:, -1].copy()
        for active, places, found in search_tree(docs, items, least, vocabulary):
            all_ids = np.concatenate([ids[active], np.broadcast_to(names[places], (len(active), len(places)))], axis=1)
            all_scores = np.concatenate([best[active], found.T], axis=1)
            order = np.lexsort((all_ids, -all_scores), axis=1)[:, :most]
            ids[active], best[active] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_scores, order, 1)
            least[active] = best[active, -1]
    return ids, best


def _vectors(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``id``, ``n`` (all terms), ``terms`` and ``counts`` (of known terms) of each document with a term."""
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sent.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                every = terms_of(text.as_py() or b"")
                found = Counter(map(number.get, every))
                found.pop(None, None)
                sizes.append(len(every))
                terms.append(np.fromiter(found.keys(), np.int32, len(found)))
                counts.append(np.fromiter(found.values(), np.int32, len(found)))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "counts"])

    return docs.mapInArrow(run, "id long, n long, terms array<int>, counts array<int>").where("n > 0")


def _weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _search(docs: DataFrame, texts: list[bytes], most: int) -> DataFrame:
    """``item`` (its place in ``texts``), ``doc_id`` and ``score``: the best documents of every task."""
    split = [terms_of(text) for text in texts]
    known = {term: k for k, term in enumerate(dict.fromkeys(t for terms in split for t in terms))}
    vectors = settle(_vectors(docs, known))
    n, length = vectors.agg(F.count("*"), F.sum("n")).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    # Terms are numbered anew, the most frequent first, so that many documents begin alike.
    rank = np.zeros(len(known) + 1, np.int64)
    rank[sorted(range(len(known)), key=lambda k: (-holding.get(k, 0), k))] = np.arange(len(known))
    own = [[known[t] for t in terms] for terms in split]
    weight = np.array([_weight(n, holding.get(k, 0)) for k in range(len(known))] or [0], np.int64)
    filled = [k for k, terms in enumerate(own) if terms]
    flat = np.array([t for terms in own for t in terms], np.int64)
    items = Items(np.cumsum([0, *(len(own[k]) for k in filled)]), rank[flat], weight[flat] if len(flat) else flat)
    sent = docs.sparkSession.sparkContext.broadcast((items, rank, filled))

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Vectors]]:
        for batch in batches:
            for at in range(0, batch.num_rows, TREE):
                ids, sizes, terms, counts = batch.slice(at, TREE).columns
                names = ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
                lengths = terms.value_lengths().to_numpy(zero_copy_only=False)
                term, count = sent.value[1][terms.flatten().to_numpy()], counts.flatten().to_numpy().astype(np.int64)
                order = np.lexsort((term, np.repeat(np.arange(len(lengths)), lengths)))
                term, count = term[order], count[order]
                start = np.concatenate([[0], np.cumsum(lengths)])
                keys = [term[a:b].astype(">u4").tobytes() for a, b in zip(start, start[1:], strict=False)]
                rows = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
                begins = np.cumsum(lengths[rows]) - lengths[rows]
                taken = np.repeat(start[rows] - begins, lengths[rows]) + np.arange(lengths.sum())
                norm = 25 + 75 * sizes.to_numpy()[rows] * n // length
                yield names[rows], Vectors(np.append(begins, lengths.sum()), term[taken], count[taken], norm)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, rank, filled = sent.value
        if not filled:
            return
        ids, best = _best(items, len(rank), most, trees(batches))
        item, place = np.nonzero(best)
        found = ids[item, place]
        columns = [pa.array(np.array(filled)[item], pa.int64()), pa.array(found, pa.int64(), mask=found == np.iinfo(np.int64).max), pa.array(best[item, place])]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return vectors.mapInArrow(run, "item long, doc_id long, score long")


def search(
    docs: DataFrame, items: DataFrame, most: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``most`` best documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are runs of letters and digits, without regard to the case of A-Z; all characters beyond ASCII count as letters. A
    term adds more the rarer it is, the more often the document holds it and the shorter the document is; terms that an item
    repeats add each time. Documents that share no term of weight with the item are left out. Equal
    scores are in the order of ``doc_id`` (whole numbers), null last. Null texts hold no terms. Repeated documents are ranked each.
    Equal rows of ``items`` are one item; different texts under one id are ranked each on its own.

    Items are searched for in groups of about ITEM_CHARS characters, each with one pass over the documents.
    """
    wanted = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("binary").alias("text")).where("text IS NOT NULL").distinct()
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    groups = max(1, -(-(wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS))
    kind = wanted.schema["item_id"].dataType
    result = None
    for k in range(groups):
        rows = wanted.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == k).orderBy("item_id", "text").toArrow()
        found = _search(texts, rows.column("text").to_pylist(), most)
        names = docs.sparkSession.createDataFrame(
            list(enumerate(rows.column("item_id").to_pylist())), T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", kind)])
        )
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())))
        part = ranked.where(F.col("rank") <= most).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        result = part if result is None else result.unionByName(part)
    return result
