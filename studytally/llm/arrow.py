"""Helpers for functions that run on Arrow batches inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Characters of text that are worked on at once; a longer single text is a block of its own.
BLOCK_CHARS = 2_000_000


def release_memory() -> None:
    """Give memory that is no longer used back to the machine, as Python workers stay and wait for further tasks."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library holds freed memory back, and only it has this function.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_blocks(batches: Iterable[pa.RecordBatch], most: int = BLOCK_CHARS) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts (null as empty) of whole rows, in blocks of about ``most`` characters."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py() or ""
            ids.append(key)
            texts.append(text)
            size += len(text)
            if size >= most:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts
    release_memory()


def arrow_type(kind: T.DataType) -> pa.DataType:
    """The Arrow type in which Spark hands over a column of this type."""
    return to_arrow_type(kind)
