"""Sets of hashed word shingles, for many texts at once."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
BYTE = _RANDOM.integers(1, 2**64 - 1, 256, np.uint64)
BYTE[[32, *range(9, 14)]] = 0
WORD = _RANDOM.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
BREAK = np.zeros(256, bool)
BREAK[[32, *range(9, 14)]] = True
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (A-Z lower-cased) in order, and the place of each word's text."""
    raw = [text.encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b"\n" + b"\n".join(raw).translate(LOWER) + b"\n", np.uint8)
    gap = BREAK[data]
    start = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # A word's hash is the sum of its letters' numbers, each times a number that stands for its place.
    span = np.diff(start, append=len(data))
    place = np.arange(start[0], len(data)) - np.repeat(start, span)
    factors = mix(np.arange(1, span.max() + 1, dtype=np.uint64)) | np.uint64(1)
    out = mix(np.add.reduceat(BYTE[data[start[0] :]] * factors[place], start - start[0]))
    begins = np.cumsum([1, *(len(r) + 1 for r in raw)])
    return out, np.searchsorted(begins, start, side="right") - 1


def shingle_sets(texts: list[str], size: int = 4) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one run, an empty one none."""
    words, text = word_hashes(texts)
    counts = np.bincount(text, minlength=len(texts))
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        runs += words[k : len(words) - size + 1 + k] * WORD[k] if len(runs) else runs
    runs = mix(runs)
    out, at = [], 0
    for n in counts.tolist():
        if n >= size:
            out.append(np.unique(runs[at : at + n - size + 1]))
        elif n:
            out.append(mix((words[at : at + n] * WORD[size : size + n]).sum(keepdims=True) + np.uint64(n)))
        else:
            out.append(np.zeros(0, np.uint64))
        at += n
    return out
