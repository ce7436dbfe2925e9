"""Word and shingle hashing over Arrow text columns, vectorised on the raw bytes.

Words are runs of non-white-space bytes, with A-Z lower-cased. A document's
shingle set holds one 64-bit hash for each distinct run of ``width``
consecutive words; a shorter document has its whole word sequence as its one
shingle, and a document without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time, which bounds a task's memory.
CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_EXACT = np.arange(1, 257, dtype=np.uint64)
_FOLD = _EXACT.copy()
_FOLD[0x41:0x5B] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, CHUNK_BYTES + 1)
_DOWN = _powers(_INVERSE, CHUNK_BYTES + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    filled = column.fill_null("")
    if pa.types.is_large_string(filled.type):
        kind = np.int64
    else:
        filled, kind = filled.cast(pa.string()), np.int32
    offsets = np.frombuffer(filled.buffers()[1], dtype=kind)[filled.offset : filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets.astype(np.int64)


def _words(data: np.ndarray, edges: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the bytes of the words in ``data``, to be mixed, and their start positions; no word crosses an edge."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = edges[edges < len(data)]
    begins[edges] = inside[edges]
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:-1] = inside[:-1] & (~inside[1:] | begins[1:])
    ends[-1] = inside[-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * _UP[: len(data)], out=sums[1:])
    return (sums[end] - sums[start]) * _DOWN[start], start


def hashed_words(column: pa.Array, fold: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, row after the last, word hashes, word counts by row); without ``fold``, A-Z keep their case."""
    values = _FOLD if fold else _EXACT
    data, offsets = text_buffers(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), rows)
        begin, end = int(offsets[first]), int(offsets[last])
        if end - begin <= CHUNK_BYTES:
            sums, start = _words(data[begin:end], offsets[first:last] - begin, values)
            cuts = np.searchsorted(start, offsets[first : last + 1] - begin)
            yield first, last, mix(sums), np.diff(cuts)
        else:
            hashes = mix(_long_text_words(data[begin:end], values))
            yield first, last, hashes, np.array([len(hashes)])
        first = last


def _long_text_words(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the words of one very long text, taken in pieces; a word that goes on in the next piece stays one."""
    parts = [np.zeros(0, np.uint64)]
    begun = 0
    for at in range(0, len(data), CHUNK_BYTES):
        sums, start = _words(data[at : at + CHUNK_BYTES], np.zeros(1, np.int64), values)
        if at and not _SPACE[data[at - 1]] and not _SPACE[data[at]]:
            parts[-1][-1:] += sums[:1] * np.uint64(pow(_BASE, at - begun, 1 << 64))
            sums, start = sums[1:], start[1:]
        if len(sums):
            parts.append(sums)
            begun = at + int(start[-1])
    return np.concatenate(parts)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, row after the last, sorted distinct shingles, set sizes by row)."""
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for first, last, words, counts in hashed_words(column):
        ends = np.cumsum(counts)
        starts = ends - counts
        padded = np.concatenate([words, np.zeros(width, np.uint64)])
        joined = np.zeros(len(words), np.uint64)
        for k in range(width):
            joined += padded[k : k + len(words)] * factors[k]
        keep = np.ones(len(words), dtype=bool)
        for k in range(1, width):  # no shingle begins in a text's last words ...
            tail = ends[counts >= k] - k
            keep[tail] = False
        for row in np.flatnonzero((counts > 0) & (counts < width)):  # ... unless it has no more
            own = words[starts[row] : ends[row]]
            keep[starts[row]] = True
            joined[starts[row]] = (own * factors[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
        sizes = np.where(counts < width, np.minimum(counts, 1), counts - width + 1)
        values = mix(joined[keep])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            values[a:b].sort()
        fresh = np.ones(len(values), dtype=bool)
        fresh[1:] = values[1:] != values[:-1]
        fresh[bounds[:-1][sizes > 0]] = True
        kept = np.concatenate([[0], np.cumsum(fresh)])
        yield first, last, values[fresh], np.diff(kept[bounds])
