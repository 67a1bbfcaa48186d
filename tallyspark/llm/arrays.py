"""Whole texts as flat byte arrays, for Arrow batches inside Spark tasks.

A batch's string column is already one byte buffer with offsets; these helpers
find words, hash them and hash word n-grams over the whole buffer at once, so
no Python string is made per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_PART_BYTES = 8 << 20
_PAD = 16

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHITE = np.zeros(256, dtype=bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_C1, _C2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x * _C1
    x ^= x >> np.uint64(32)
    x *= _C2
    x ^= x >> np.uint64(29)
    x *= _C1
    x ^= x >> np.uint64(32)
    return x


def text_parts(column: pa.Array, part_bytes: int = _PART_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of consecutive rows, about ``part_bytes`` each.

    A single text is never cut, so a part can be larger.  Null texts are empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    n = len(column)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1] if n else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + part_bytes, "right")) - 1)
        yield row, end, flat[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run never crosses a text's end."""
    if not inside.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    cuts = np.unique(offsets[(offsets > 0) & (offsets < inside.size)])
    cuts = cuts[inside[cuts] & inside[cuts - 1]]  # runs that a text's end parts
    edges = np.concatenate([np.arange(int(inside[0])), edges, cuts, cuts, np.full(int(inside[-1]), inside.size)])
    if cuts.size:
        edges.sort()
    return np.ascontiguousarray(edges[::2]), np.ascontiguousarray(edges[1::2])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(_PAD, np.uint8)])
    eights = np.ndarray((data.size + 8,), "<u8", buffer=padded, strides=(1,))
    length = ends - starts
    out = mix((eights[starts] & _MASKS[np.minimum(length, 8)]) + length.astype(np.uint64) * _C2)
    rest, k = np.flatnonzero(length > 8), 8
    while rest.size:
        out[rest] = mix(out[rest] ^ (eights[starts[rest] + k] & _MASKS[np.minimum(length[rest] - k, 8)]))
        k += 8
        rest = rest[length[rest] > k]
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased (A-Z) words, and where each text's words begin.

    A word is a run of bytes other than ASCII white space.
    """
    lower = LOWER[data]
    starts, ends = spans(~WHITE[lower], offsets)
    return hash_spans(lower, starts, ends), np.searchsorted(starts, offsets)


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words of each text, and where each text's begin.

    A text with some words, but fewer than ``n``, has its whole sequence as one.
    """
    count = np.diff(bounds)
    multipliers = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    size = np.where(count >= n, count - n + 1, count > 0)
    out_bounds = np.concatenate([[0], np.cumsum(size)])
    total = np.zeros(max(0, words.size - n + 1), np.uint64)
    for j in range(n):
        total += words[j:j + total.size] * multipliers[j]
    full = count >= n
    kept = np.zeros(total.size + 1, np.int32)
    np.add.at(kept, bounds[:-1][full], 1)
    np.add.at(kept, bounds[1:][full] - n + 1, -1)
    out = np.empty(out_bounds[-1], np.uint64)
    is_full = np.repeat(full, size)
    out[is_full] = total[np.cumsum(kept[:-1]).astype(bool)] + np.uint64(n)
    for row in np.flatnonzero((count > 0) & ~full):
        own = words[bounds[row]:bounds[row + 1]]
        out[out_bounds[row]] = (own * multipliers[:own.size]).sum() + np.uint64(own.size)
    return mix(out), out_bounds


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in rising order, and where each text's begin."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a > 1:
            values[a:b].sort()
    new = np.ones(values.size, bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][bounds[:-1] < values.size]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]
