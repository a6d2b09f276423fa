"""Hashed words and word shingles of many texts at once, computed with numpy inside a task.

A word is a maximal run of bytes other than space and the control characters 9 to 13. Texts come as one
Arrow array, so words are found and hashed for a whole batch without a Python loop over them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MUL = np.uint64(0x9E3779B97F4A7C15)
_MUL2 = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(32)
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
# Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    h = (h ^ (h >> _SHIFT)) * _MUL2
    h = (h ^ (h >> _SHIFT)) * _MUL
    return h ^ (h >> _SHIFT)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) of consecutive slices of a text column, NULL as empty text."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + slice_bytes, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts with eight zeros behind them, and offsets: text i has bytes [offsets[i], offsets[i + 1])."""
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    data = np.zeros(size + 8, dtype=np.uint8)
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, stop), read eight bytes at a time; ``data`` is as ``text_bytes`` returns it."""
    eight = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=data.data, strides=(1,))
    left = stops - starts
    hashes = left.astype(np.uint64) * _MUL
    at, rest = np.arange(len(starts)), left
    place = starts
    while len(at):
        short = np.minimum(rest, 8).astype(np.uint64)
        part = eight[place] & (_FULL >> (np.uint64(64) - short * np.uint64(8)))
        hashes[at] = mix(hashes[at] ^ part)
        more = rest > 8
        at, place, rest = at[more], place[more] + 8, rest[more] - 8
    return hashes


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and offsets: text i has words [offsets[i], offsets[i + 1])."""
    data, bounds = text_bytes(texts)
    size = int(bounds[-1])
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    if lower:
        data = _LOWER[data]
    word = _IS_WORD[data[:size]]
    edge = np.zeros(size + 1, dtype=bool)
    edge[bounds] = True
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1] | edge[1:size]
    last[:-1] &= ~word[1:] | edge[1:size]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    return hash_spans(data, starts, stops), np.searchsorted(starts, bounds).astype(np.int64)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; the last ``width - 1`` places have none."""
    count = max(0, len(hashes) - width + 1)
    out = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        out = out * _MUL + hashes[k:k + count]
    return mix(out)


def shingle_sets(texts: pa.Array, width: int, lower: bool = True) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words has its whole sequence as one."""
    hashes, offsets = hash_words(texts, lower)
    runs = shingles(hashes, width)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1])
        else:
            yield shingles(hashes[a:b], b - a) if b > a else np.empty(0, np.uint64)
