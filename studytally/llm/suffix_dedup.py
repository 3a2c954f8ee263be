"""Removal of passages that occur earlier in the corpus, down to the byte.

A suffix array of all documents would bring equal passages together, but it is as large as the corpus times
the width of a position. Here, every window of 100 bytes names its anchor: the least hash of a
32-byte string in it. Equal windows have equal anchors, so only suffixes that hang on an anchor seen twice
can repeat, and the anchor says where they meet. There they are sorted deep-shallow: a multikey sort, eight
bytes at a time, to a shallow depth, then blind tries for those that still agree. What lands on an
occupied leaf repeats the earlier one. The anchor's own bytes are neither sent nor sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studytally.llm.arrow import arrow_type, text_blocks
from studytally.llm.shingles import mix

#: Bytes of an anchor; a power of two.
ANCHOR = 32
#: Words of eight bytes that the multikey sort looks at before tries take over.
SHALLOW = 4
#: Suffixes that are sorted at once, and contexts that a task remembers to spot its own repeats.
SORTED, REMEMBERED = 400_000, 200_000
#: Characters hashed at once; the arrays then fit a core's cache.
HASHED = 250_000
BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64 - 1, 256, np.uint64)


def anchored_runs(texts: list[bytes], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text, its windows of ``width`` bytes in runs of one anchor.

    Arrays of: first start, number of windows, place of the anchor, hash of the anchor.
    """
    data = np.frombuffer(b"".join(texts) + bytes(width), np.uint8)
    # Hashes of 1, 2, 4 ... bytes from every place on.
    value, size = BYTE[data], 1
    while size < ANCHOR:
        value = value[:-size] * np.uint64(0x9E3779B97F4A7C15) + value[size:]
        value ^= value >> np.uint64(29)
        size *= 2
    value = mix(value)
    # The least hash in every window, with its place; of equal ones the first.
    least = (value & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(value), dtype=np.uint64)
    places, span = width - ANCHOR + 1, 1
    while 2 * span <= places:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < places:
        least = np.minimum(least[: len(least) - (places - span)], least[places - span :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begin = 0
    for text in texts:
        own = anchor[begin : begin + max(len(text) - width + 1, 0)]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        yield first, np.diff(first, append=len(own)), own[first] - begin, value[own[first]].view(np.int64)
        begin += len(text)


class BlindTrie:
    """Tells strings with a long common prefix apart by the few bytes at which they branch."""

    def __init__(self) -> None:
        self.root: bytes | tuple[int, dict] | None = None

    def add(self, text: bytes) -> bool:
        """False if an equal text is there already. All texts have one length."""
        if self.root is None:
            self.root = text
            return True
        at, path = self.root, []
        while isinstance(at, tuple):
            path.append(at)
            at = at[1].get(text[at[0]]) or next(iter(at[1].values()))
        if at == text:
            return False
        depth = next(k for k, (x, y) in enumerate(zip(at, text, strict=True)) if x != y)
        above, below = None, self.root
        for branch in path:
            if branch[0] >= depth:
                break
            above, below = branch, branch[1].get(text[branch[0]])
        if isinstance(below, tuple) and below[0] == depth:
            below[1][text[depth]] = text
        elif below is None:
            above[1][text[above[0]]] = text
        else:
            new = (depth, {at[depth]: below, text[depth]: text})
            if above is None:
                self.root = new
            else:
                above[1][text[above[0]]] = new
        return True


def repeated_suffixes(contexts: list[bytes], anchors: list[int], groups: list[int], width: int) -> np.ndarray:
    """Which windows of the contexts equal an earlier one of their group, as places in the row of all windows.

    ``contexts`` lack their anchors, which were at ``anchors``; so do their windows, of which ``width`` bytes
    are left. Equal windows have had the anchor at the same place. Contexts of a group stand together, in order.
    """
    text = b"".join(contexts) + bytes(8 * SHALLOW)
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts))
    windows = sizes - width + 1
    rows = np.arange(windows.sum())
    inside = rows - np.repeat(np.cumsum(windows) - windows, windows)
    start = inside + np.repeat(np.cumsum(sizes) - sizes, windows)
    group = np.cumsum(np.diff(np.array(groups, np.int64), prepend=groups[0]) != 0)
    alike = np.repeat(group * (width + 1) + np.array(anchors), windows) - inside
    words = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    for depth in range(0, 8 * SHALLOW, 8):
        key = words[start[rows] + depth].astype(np.uint64)
        order = np.lexsort((key, alike))
        rows, key, alike = rows[order], key[order], alike[order]
        new = np.ones(len(rows) + 1, bool)
        new[1:-1] = (key[1:] != key[:-1]) | (alike[1:] != alike[:-1])
        more = ~(new[:-1] & new[1:])
        alike, rows = np.cumsum(new[:-1])[more], rows[more]
    found = []
    bounds = np.flatnonzero(np.diff(alike, prepend=-1, append=-1)).tolist()
    places, rows = start[rows].tolist(), rows.tolist()
    for low, high in pairwise(bounds):
        trie = BlindTrie()
        found += [rows[k] for k in range(low, high) if not trie.add(text[places[k] : places[k] + width])]
    return np.sort(np.array(found, np.int64))


def _spans(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Bytes covered by windows at sorted ``starts``, as (start, end)."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > width)
    return list(zip(starts[np.r_[0, breaks + 1]].tolist(), (starts[np.r_[breaks, len(starts) - 1]] + width).tolist(), strict=True))


def readable(kept: bytes, spans: list[dict[str, int]]) -> str:
    """The text in ``kept``, without what is left of characters at the edges of the removed ``spans``."""
    parts, at, gone = [], 0, 0
    for span in spans:
        parts.append(kept[at : span["start"] - gone])
        at = span["start"] - gone
        gone += span["end"] - span["start"]
    return "".join(part.decode("utf-8", "ignore") for part in [*parts, kept[at:]])


def kept_texts(cut: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` for each row that ``remove_repeats`` returned; texts without spans are as they were."""
    kind = cut.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [readable(kept.as_py(), spans.as_py()) for spans, kept in zip(batch.column(1), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return cut.select("doc_id", "spans", "kept").mapInArrow(run, T.StructType([T.StructField("doc_id", kind), T.StructField("text", T.StringType())]))


def remove_repeats(docs: DataFrame, width: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    ``spans`` (``start``, ``end``) are the bytes of the UTF-8 text that lie in a string of ``width`` bytes which
    also starts earlier: in a document with a smaller id, or before in the same one. Overlaps count, and
    strings are judged on the input. ``kept`` holds the other bytes. Null and empty texts keep nothing and
    lose nothing, as do texts without an id. Rows that share an id must be copies and are treated alike.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType
    key = arrow_type(kind)
    of_doc = T.StructField("doc_id", kind)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches, HASHED):
            found = [own for *_, own in anchored_runs([t.encode("utf-8", "surrogatepass") for t in texts], width)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(ids, key), pa.ListArray.from_arrays(ends, np.concatenate(found))], ["doc_id", "anchors"])

    named = docs.mapInArrow(anchors, T.StructType([of_doc, *T.StructType.fromDDL("anchors array<long>")]))
    # The count and the join read one shuffle of the anchors, as both take the same rows and columns of it.
    named = named.select("doc_id", F.explode("anchors").alias("anchor")).where("doc_id IS NOT NULL AND anchor IS NOT NULL").repartition("anchor")
    twice = named.groupBy("anchor").agg(F.count("doc_id").alias("count")).where("count > 1").select("anchor")
    shared = named.join(twice, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple] = {}
        for keys, texts in text_blocks(batches, HASHED):
            raw = [t.encode("utf-8", "surrogatepass") if k["anchors"] else b"" for k, t in zip(keys, texts, strict=True)]
            rows = []
            for at, whole, (starts, counts, places, own) in zip(keys, raw, anchored_runs(raw, width), strict=True):
                if not whole:
                    continue
                hit = np.isin(own, np.array(at["anchors"], np.int64))
                for start, n, gap, anchor in zip(*(x[hit].tolist() for x in (starts, counts, places, own)), strict=True):
                    end, place = start + n + width - 1, (at["doc_id"], start)
                    context = whole[start:end]
                    first = seen.get(context)
                    if first is not None and first < place:
                        # Settled here; such rows go anywhere, so that a frequent passage fills no task.
                        rows.append((crc32(repr(place).encode()), *place, end, None, None))
                    else:
                        if len(seen) >= REMEMBERED:
                            seen.clear()
                        seen[context] = place
                        rows.append((anchor, *place, None, gap - start, whole[start:gap] + whole[gap + ANCHOR : end]))
            columns = zip(*rows, strict=True) if rows else [()] * 6
            kinds = [pa.int64(), key, pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    names = ["anchor", "doc_id", "start", "end", "gap", "context"]
    fields = [T.StructField("anchor", T.LongType()), of_doc, *T.StructType.fromDDL("start long, end long, gap int, context binary")]
    # Both joins with the texts read the same shuffle of them.
    hung = docs.join(shared, "doc_id", "left").select(F.struct("doc_id", "anchors").alias("key"), "text").mapInArrow(contexts, T.StructType(fields))
    dealt = hung.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, now, group, rest = 0, None, {}, width - ANCHOR

        def close() -> None:
            """Contexts of one anchor can share windows only if there are two of them."""
            nonlocal size
            if len(group) > 1:
                held.extend((now, place, context) for context, place in group.items())
                size += sum(len(context) - rest + 1 for _, context in group)
            group.clear()

        def sort() -> list[tuple]:
            nonlocal size
            found = []
            if held:
                again = repeated_suffixes([c for *_, (_, c) in held], [gap for *_, (gap, _) in held], [a for a, *_ in held], rest)
                ends = np.cumsum([len(c) - rest + 1 for *_, (_, c) in held])
                cuts = np.searchsorted(again, ends)
                for (_, (doc, start), (_, context)), low, high, end in zip(held, np.r_[0, cuts[:-1]].tolist(), cuts.tolist(), ends.tolist(), strict=True):
                    if low < high:
                        base = start - (end - (len(context) - rest + 1))
                        found += [(doc, a, b) for a, b in _spans(again[low:high] + base, width)]
            held.clear()
            size = 0
            return found

        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [key, pa.int64(), pa.int64()], strict=True)], ["doc_id", "start", "end"])

        for batch in batches:
            rows = []
            for anchor, doc, start, end, gap, context in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if context is None:
                    rows.append((doc, start, end))
                    continue
                if anchor != now:
                    close()
                    now = anchor
                    if size > SORTED:
                        rows += sort()
                if group.setdefault((gap, context), (doc, start)) != (doc, start):
                    rows.append((doc, start, start + len(context) + ANCHOR))
            yield out(rows)
        close()
        yield out(sort())

    spans = dealt.mapInArrow(compare, T.StructType([of_doc, *T.StructType.fromDDL("start long, end long")]))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_blocks(batches):
            rows = []
            for at, value in zip(keys, texts, strict=True):
                raw, merged, kept, done = value.encode("utf-8", "surrogatepass"), [], [], 0
                for span in sorted((s["start"], s["end"]) for s in at["spans"] or ()):
                    if merged and span[0] <= merged[-1][1]:
                        merged[-1] = (merged[-1][0], max(span[1], merged[-1][1]))
                    else:
                        merged.append(span)
                for start, end in merged:
                    kept.append(raw[done:start])
                    done = end
                rows.append((at["doc_id"], len(raw), [{"start": a, "end": b} for a, b in merged], b"".join([*kept, raw[done:]])))
            kinds = [key, pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "n_bytes", "spans", "kept"])

    schema = T.StructType([of_doc, *T.StructType.fromDDL("n_bytes long, spans array<struct<start: long, end: long>>, kept binary")])
    return docs.join(spans, "doc_id", "left").select(F.struct("doc_id", "spans").alias("key"), "text").mapInArrow(cut, schema)
