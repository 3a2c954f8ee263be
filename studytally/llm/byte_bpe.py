"""Byte-level BPE encoding and decoding with the ranks of a ``.tiktoken`` file.

Each match of the split pattern is encoded by itself. A segment tree over its byte positions holds the
rank of the pair that starts at each position; the root names the leftmost pair of least rank. A merge
changes three leaves (the merged position, the one it swallowed and its live neighbour to the left), each
updated along one path to the root. Numpy does this for many pieces at once, one merge of each per step.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studytally.llm.arrow import arrow_type, text_blocks

#: White space as Unicode has it; the class ``\s`` of Python's engines holds four more characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: The split pattern of the vocabulary, with ``\s`` spelled out.
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

#: Words whose ids a worker remembers; then it starts afresh.
REMEMBERED = 600_000
NONE = np.iinfo(np.int64).max


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in the order of their ranks; the process that calls this reads the file."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in (x.split() for x in lines if x.strip()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


class Encoder:
    """Encodes pieces by the merge ranks of ``tokens``."""

    def __init__(self, tokens: list[bytes]):
        self.rank = {token: rank for rank, token in enumerate(tokens)}
        self.size = len(tokens)
        self.byte = np.array([self.rank.get(bytes([b]), -1) for b in range(256)], np.int64)
        if (self.byte < 0).any():
            raise ValueError("every single byte must be a token")
        pairs = {
            self.rank[token[:i]] * self.size + self.rank[token[i:]]: rank
            for rank, token in enumerate(tokens)
            for i in range(1, len(token))
            if token[:i] in self.rank and token[i:] in self.rank
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)
        self.known: dict[str, bytes] = {}
        self.find = regex.compile(PATTERN).findall

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of tokens makes, or NONE."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.merged[at], NONE)

    def merge(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        """Ids of pieces of 2 to ``width`` bytes; ``width`` is a power of two."""
        n, lengths = len(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))
        cells = np.arange(width) < lengths[:, None]
        # Column ``width`` stands for "no neighbour"; its token is always -1.
        token = np.full((n, width + 1), -1, np.int64)
        token[:, :width][cells] = self.byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.minimum(np.arange(1, width + 2), width) + np.zeros((n, 1), np.int64)
        after[np.arange(n), lengths - 1] = width
        before = np.arange(-1, width) + np.zeros((n, 1), np.int64)
        before[:, 0] = width
        tree = np.full((n, 2 * width), NONE, np.int64)
        rank = self.pair_rank(token[:, :-1], token[:, 1:])
        tree[:, width:] = np.where(rank < NONE, rank * width + np.arange(width), NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone, left = after[rows, at], before[rows, at]
            right = after[rows, gone]
            token[rows, at], token[rows, gone] = rank, -1
            after[rows, at] = right
            before[rows, right] = at
            before[rows, width] = after[rows, width] = width
            new, old = self.pair_rank(rank, token[rows, right]), self.pair_rank(token[rows, left], rank)
            tree[rows, width + gone] = NONE
            tree[rows, width + at] = np.where(new < NONE, new * width + at, NONE)
            near = left < width
            tree[rows[near], width + left[near]] = np.where(old[near] < NONE, old[near] * width + left[near], NONE)
            every = np.concatenate([rows, rows, rows[near]])
            node = np.concatenate([gone, at, left[near]]) + width
            while node[0] > 1:
                node = node >> 1
                tree[every, node] = np.minimum(tree[every, 2 * node], tree[every, 2 * node + 1])
            rows = rows[tree[rows, 1] < NONE]
        return np.split(token[token >= 0], np.cumsum((token >= 0).sum(1))[:-1])

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Little-endian 32-bit ids of each piece; pieces of like length are merged together."""
        done: dict[str, bytes] = {}
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "surrogatepass")
            if (whole := self.rank.get(raw)) is not None:
                done[piece] = whole.to_bytes(4, "little")
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append((piece, raw))
        for width, group in by_width.items():
            some = max(1, 500_000 // width)
            for k in range(0, len(group), some):
                part = group[k : k + some]
                for (piece, _), ids in zip(part, self.merge([raw for _, raw in part], width), strict=True):
                    done[piece] = ids.astype("<u4").tobytes()
        return done

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each whole text, as unsigned 32-bit numbers.

        A single space between two words always starts a piece, so the ids of a space with the word
        after it are remembered. A text with more white space beside a space is split by the pattern
        as a whole.
        """
        if len(self.known) > REMEMBERED:
            self.known.clear()
        parts = [(k, part, part.split(" ")) for k, text in enumerate(texts) for part in cut(text)]
        new, spaced = {}, set()
        firsts = [words.pop(0) for _, _, words in parts]
        for word in set().union(*(words for _, _, words in parts)) - self.known.keys():
            if not word or word[0].isspace() or word[-1].isspace():
                spaced.add(word)
            else:
                new[word] = self.find(" " + word)
        begun = []
        for (_, part, words), first in zip(parts, firsts, strict=True):
            whole = not spaced.isdisjoint(words)
            begun.append((self.find(part if whole else first), whole))
        ids = self.encode_pieces({piece for pieces in new.values() for piece in pieces} | {piece for pieces, _ in begun for piece in pieces})
        self.known.update((word, b"".join(map(ids.__getitem__, pieces))) for word, pieces in new.items())
        out: list[list[bytes]] = [[] for _ in texts]
        for (k, _, words), (pieces, whole) in zip(parts, begun, strict=True):
            out[k] += map(ids.__getitem__, pieces)
            if not whole:
                out[k] += map(self.known.__getitem__, words)
        return [np.frombuffer(b"".join(found), "<u4") for found in out]


def cut(text: str, most: int = 1_000_000) -> Iterator[str]:
    """The text in parts of about ``most`` characters, cut before single spaces between words only."""
    start = 0
    while len(text) - start > most:
        at = text.find(" ", start + most)
        while 0 < at < len(text) - 1 and (text[at - 1].isspace() or text[at + 1].isspace()):
            at = text.find(" ", at + 1)
        if not 0 < at < len(text) - 1:
            break
        yield text[start:at]
        start = at
    yield text[start:]


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*values, np.zeros(0, np.int32)]).astype(np.int32), kind))


def encode(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) per input row; null and empty texts give no ids.

    ``ranks`` is the path of the rank file. Special tokens are ordinary text.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))
    kind = docs.select(F.col(doc_id).alias("doc_id")).schema[0].dataType
    key = arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokens.value)
        for ids, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids, key), _lists(encoder.encode(texts), pa.int32())], ["doc_id", "token_ids"])

    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return docs.select(doc_id, text).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its ``token_ids`` stand for."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part: Callable[[int], bytes] = tokens.value.__getitem__
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                some = batch.slice(k, 500)
                texts = [b"".join(map(part, ids or ())) for ids in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.binary())], ["doc_id", "token_ids", "decoded"])

    schema = T.StructType([*encoded.select("doc_id", "token_ids").schema, T.StructField("decoded", T.BinaryType())])
    return encoded.select("doc_id", "token_ids").mapInArrow(run, schema)
