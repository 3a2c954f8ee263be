"""Packing of tokenised documents into training sequences of a fixed length.

Sum-of-squares packing: a level array counts the open windows of each fill level. A document goes to the
level at which the sum of the squared counts becomes least, so no level gathers many half-filled windows.
Each task packs its own documents as they come; nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from studytally.llm.arrow import arrow_type, release_memory, text_blocks

#: Words whose ids a task remembers; then it starts afresh.
REMEMBERED = 300_000
#: Words that the tokenizer gets at once, as what it returns takes a hundred times their size, and characters of text worked on at once.
NEW_WORDS, CHARS = 2000, 500_000
#: Sequences that one task can number.
PER_TASK = 1 << 40
#: White space to ``str.split`` but not to the tokenizer.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Usual characters of European texts. None joins another when normalised, and Python and the tokenizer agree on their classes and lower case.
USUAL = "\t\n\r" + "".join(map(chr, [*range(0x20, 0x7F), *range(0xA1, 0x130), *range(0x131, 0x180), *range(0x2010, 0x2028), 0x20AC]))
UNUSUAL = re.compile(f"[^{re.escape(USUAL)}]")
#: Change of the sum of squares that no choice can have.
NEVER = 1 << 60


@dataclass
class Piece:
    """Ids ``start`` to ``start + len(ids)`` of one document."""

    doc: tuple
    start: int
    ids: np.ndarray


@dataclass
class Packer:
    """Places token ids into windows of ``size``; finished ones are in ``done`` as lists of pieces.

    With n open windows at a level, the sum of squares falls by 2n - 1 when one leaves it and rises by
    2n + 1 when one joins it. ``leave`` and ``join`` hold these changes for every level.
    """

    size: int
    open: dict[int, list[list[Piece]]] = field(default_factory=lambda: defaultdict(list))
    done: list[list[Piece]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.leave = np.full(self.size + 1, NEVER)
        self.join = np.ones(self.size + 1, np.int64)
        self.leave[0] = self.join[self.size] = 0

    def level_for(self, length: int) -> int:
        """The fill level to add ``length`` ids to; 0 opens a window. Of equal levels the fullest wins."""
        change = self.leave[: self.size - length + 1] + self.join[length:]
        return self.size - length - int(change[::-1].argmin())

    def _count(self, level: int) -> None:
        n = len(self.open[level])
        self.leave[level], self.join[level] = 1 - 2 * n if n else NEVER, 2 * n + 1

    def add(self, doc: tuple, ids: np.ndarray) -> None:
        """Whole windows first, then the rest of the document as one piece."""
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self.done.append([Piece(doc, start, ids[start : start + self.size])])
        if rest := len(ids) - whole:
            level = self.level_for(rest)
            window = []
            if level:
                window = self.open[level].pop()
                self._count(level)
            window.append(Piece(doc, whole, ids[whole:]))
            self._put(window, level + rest)

    def _put(self, window: list[Piece], level: int) -> None:
        if level == self.size:
            self.done.append(window)
        else:
            self.open[level].append(window)
            self._count(level)

    def close(self) -> None:
        """Fill the fullest open windows with cuts from the emptiest.

        The one window that stays unfilled is cut into windows whose lengths are powers of two.
        """
        left = [(level, window) for level in sorted(self.open) for window in self.open[level]]
        spare: list[Piece] = []
        low = 0
        while low < len(left):
            level, window = left.pop()
            while level < self.size and (spare or low < len(left)):
                if not spare:
                    spare = left[low][1]
                    low += 1
                level += self._move(spare, window, self.size - level)
            if level == self.size:
                self.done.append(window)
            else:
                spare = window
        while rest := sum(len(piece.ids) for piece in spare):
            window, most = [], min(self.size, 1 << (rest.bit_length() - 1))
            while most:
                most -= self._move(spare, window, most)
            self.done.append(window)
        self.open.clear()
        self.__post_init__()

    @staticmethod
    def _move(source: list[Piece], target: list[Piece], most: int) -> int:
        """Move the last piece of ``source``, or its first ``most`` ids, to ``target``."""
        piece = source.pop()
        if len(piece.ids) > most:
            source.append(Piece(piece.doc, piece.start + most, piece.ids[most:]))
            piece = Piece(piece.doc, piece.start, piece.ids[:most])
        target.append(piece)
        return len(piece.ids)


def piece_splitter(definition: dict) -> Callable[[str], list[str]] | None:
    """What parts a text of usual characters into the pieces that the model of this tokenizer gets, before their bytes are spelled out.

    None if the tokenizer does more than to lower the case and to part texts by one pattern.
    """
    def steps(part: str, inner: str) -> list[dict]:
        step = definition.get(part) or {"type": "Sequence", inner: []}
        return step[inner] if step["type"] == "Sequence" else [step]

    changes = steps("normalizer", "normalizers")
    spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    if any(step != spaces and step["type"] not in ("NFC", "Lowercase") for step in changes) or not all(t["special"] for t in definition["added_tokens"]):
        return None
    match steps("pre_tokenizer", "pretokenizers"):
        case [
            {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            for kind in "LN":
                members = "".join(c for c in USUAL if unicodedata.category(c)[0] == kind)
                pattern = pattern.replace(f"\\p{{{kind}}}", members)
            if re.search(r"\\[^s]|\(", pattern):
                return None
            find = re.compile(pattern).findall
            return (lambda text: find(text.lower())) if any(step["type"] == "Lowercase" for step in changes) else find
    return None


class Pieces(dict):
    """Little-endian unsigned 32-bit ids of pieces that go to the tokenizer's model whole, worked out when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model, self.spell = tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, piece: str) -> bytes:
        ids = [token.id for token in self.model.tokenize(piece if piece.isascii() else self.spell(piece)[0][0])]
        found = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return found


class WordEncoder:
    """Token ids of whole texts from the remembered ids of their pieces or words.

    Texts of usual characters are parted by the tokenizer's own pattern, and only new pieces go to its model. Of other texts,
    new words go through the whole tokenizer. It never joins what white space parts, so the ids of a text are those of its words.
    """

    def __init__(self, definition: str):
        # A task has one core. Further threads cost time and memory that the other tasks need.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.split, self.pieces = piece_splitter(json.loads(definition)), Pieces(self.tokenizer)

    def _ids(self, texts: list[str]) -> list[bytes]:
        ids = []
        for k in range(0, len(texts), NEW_WORDS):
            found = self.tokenizer.encode_batch_fast(texts[k : k + NEW_WORDS], add_special_tokens=False)
            ids += [np.array(x.ids, "<u4").tobytes() for x in found]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        usual = [self.split is not None and not UNUSUAL.search(text) for text in texts]
        others = iter(self._by_words([text for text, ok in zip(texts, usual, strict=True) if not ok]))
        return [b"".join(map(self.pieces.__getitem__, self.split(text))) if ok else next(others) for text, ok in zip(texts, usual, strict=True)]

    def _by_words(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        plain = [not any(c in text for c in SEPARATORS) for text in texts]
        words = [text.split() if ok else [] for text, ok in zip(texts, plain, strict=True)]
        found = [list(map(self.known.get, x)) for x in words]
        missing = [k for k, ids in enumerate(found) if None in ids]
        new = list({word for k in missing for word, ids in zip(words[k], found[k], strict=True) if ids is None})
        self.known.update(zip(new, self._ids(new), strict=True))
        for k in missing:
            found[k] = map(self.known.__getitem__, words[k])
        return [b"".join(ids) if ok else self._ids([text])[0] for text, ids, ok in zip(texts, found, plain, strict=True)]


def pack(
    docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document; each token id of the input is in exactly one piece.

    A document's ids are those of its text (none if null or empty), without special tokens, then
    ``end_id``. Columns: ``doc_id``; ``start``: the document's ids before the piece; ``length``;
    ``token_ids``: the piece as little-endian unsigned 32-bit numbers; ``doc_tokens``: ids of the whole
    document; ``sequence_id``; ``offset``: where the piece lies in its sequence. Sequences are full, but
    for up to one of each power of two below ``size`` per task. ``tokenizer`` is the path of a file of
    the tokenizers library whose pre-tokenizer parts text at white space. Repeated rows are packed again.
    """
    with open(tokenizer, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())
    kind = docs.select(F.col(doc_id).alias("doc_id")).schema[0].dataType
    schema = T.StructType.fromDDL(
        "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    )
    schema = T.StructType([T.StructField("doc_id", kind), *schema])
    names, key = schema.names, arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(definition.value), Packer(size)
        sequence = TaskContext.get().partitionId() * PER_TASK

        def finished() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for window in packer.done:
                offset = 0
                for piece in window:
                    rows.append((piece.doc[0], piece.start, len(piece.ids), piece.ids.tobytes(), piece.doc[1], sequence, offset))
                    offset += len(piece.ids)
                sequence += 1
            packer.done.clear()
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            kinds = [key, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        end = np.array([end_id], "<u4").tobytes()
        for keys, texts in text_blocks(batches, CHARS):
            for doc, raw in zip(keys, encoder.encode(texts), strict=True):
                ids = np.frombuffer(raw + end, "<u4")
                packer.add((doc, len(ids)), ids)
            yield finished()
        del encoder
        packer.close()
        yield finished()
        release_memory()

    return docs.select(doc_id, text).mapInArrow(run, schema)
