"""Benchmark passages in a corpus, found by the q-gram lemma and verified by alignment.

A passage of length m that occurs with at most e edits shares at least
m - q + 1 - q * e of its q-grams with the text, and they lie within e diagonals
(text position minus passage position).  Shared q-grams are counted in
overlapping bands of diagonals; bands that reach the bound are aligned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .alignment import banded_distances
from .arrays import LOWER, text_parts

Q = 8
_PART_BYTES = 2 << 20
_BITS = 20
_SHIFT = np.uint64(64 - _BITS)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INK = np.zeros(256, bool)
_INK[48:58] = _INK[97:123] = _INK[128:] = True

MATCHES = "array<struct<item_id:bigint,start:bigint,length:bigint,edits:int>>"
_MATCH_TYPE = pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("edits", pa.int32())])


def normalised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased letters and digits, runs of other bytes as one space.

    Also returns the texts' new offsets and each kept byte's old position.
    """
    lower = LOWER[data]
    ink = _INK[lower]
    keep = ink.copy()
    keep[1:] |= ink[:-1]
    at = np.flatnonzero(keep)
    out = np.where(ink[at], lower[at], 32).astype(np.uint8)
    return out, np.searchsorted(at, offsets), at


@dataclass(frozen=True)
class PassageIndex:
    """Normalised benchmark passages and their q-grams."""

    ids: np.ndarray
    passages: list[bytes]
    edits: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[int, str]], edit_rate: float) -> PassageIndex:
        """Passages too short to hold one q-gram are left out."""
        kept = []
        for item_id, text in rows:
            raw = np.frombuffer((text or "").encode(), np.uint8)
            passage = normalised(raw, np.array([0, raw.size]))[0].tobytes().strip()
            if len(passage) >= Q and item_id is not None:
                kept.append((item_id, passage))
        sizes = np.array([len(p) for _, p in kept], np.int64)
        edits = np.minimum((sizes * edit_rate).astype(np.int64), (sizes - Q) // Q)
        grams = [np.ndarray((len(p) - Q + 1,), "<u8", buffer=p + bytes(Q), strides=(1,)) for _, p in kept]
        owner = np.repeat(np.arange(len(kept)), sizes - Q + 1)
        place = np.concatenate([np.arange(len(g)) for g in grams]) if kept else np.zeros(0, np.int64)
        flat = np.concatenate(grams) if kept else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        return cls(np.array([i for i, _ in kept], np.int64), [p for _, p in kept], edits, flat[order], owner[order], place[order])

    def search(self, text: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """``(row, passage, start, length, edits)`` of every verified match in normalised texts."""
        if text.size < Q or not self.passages:
            return []
        values = np.ndarray((text.size - Q + 1,), "<u8", buffer=text, strides=(1,))
        table = np.zeros(1 << _BITS, bool)
        table[(self.grams * _MULTIPLIER) >> _SHIFT] = True
        at = np.flatnonzero(table[(values * _MULTIPLIER) >> _SHIFT])
        low = np.searchsorted(self.grams, values[at], "left")
        count = np.searchsorted(self.grams, values[at], "right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        posting = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        at = np.repeat(at, count)
        owner, row = self.owner[posting], np.searchsorted(offsets, at, "right") - 1
        sizes = np.array([len(p) for p in self.passages])
        need = np.maximum(1, sizes - Q + 1 - Q * self.edits)
        pair = row * len(sizes) + owner
        keep = np.bincount(pair)[pair] >= need[owner]  # over all diagonals, which is cheaper to count
        at, row, owner, pair, posting = at[keep], row[keep], owner[keep], pair[keep], posting[keep]
        diagonal = at - self.place[posting] - offsets[row] + sizes[owner]  # at least 1
        width = self.edits[owner] + 1
        bands = int(text.size + 2 * sizes.max()) + 2
        found = []
        for half in (0, 1):  # bands of 2 * width diagonals, every width diagonals
            key, count = np.unique(pair * bands + (diagonal + half * width) // (2 * width), return_counts=True)
            (r, p), b = np.divmod(key // bands, len(sizes)), key % bands
            enough = count >= need[p]
            r, p, b = r[enough], p[enough], b[enough]
            found.append(np.stack([r, p, (2 * b - half) * (self.edits[p] + 1) - sizes[p]]))
        regions = np.unique(np.concatenate(found, axis=1), axis=1)
        return self._verify(text, offsets, regions)

    def _verify(self, text: np.ndarray, offsets: np.ndarray, regions: np.ndarray) -> list[tuple]:
        raw, best = text.tobytes(), {}
        open_pairs = []
        for row, p, start in regions.T.tolist():
            passage, k = self.passages[p], int(self.edits[p])
            a, b = int(offsets[row]), int(offsets[row + 1])
            left, right = max(a, a + start), min(b, a + start + len(passage) + 3 * k + 2)
            exact = raw.find(passage, left, right)
            if exact >= 0:
                best[row, p, exact - a] = 0
            elif k:
                open_pairs.append((row, p, left - a, text[left:right], min(k + (2 + k) // 2 + 1, len(passage))))
        if open_pairs:
            bands = np.array([x[4] for x in open_pairs])
            edits = banded_distances([np.frombuffer(self.passages[x[1]], np.uint8) for x in open_pairs], [x[3] for x in open_pairs], bands, free_ends=True)
            for (row, p, start, _, _), d in zip(open_pairs, edits.tolist()):
                if d <= self.edits[p]:
                    best[row, p, start] = d
        out, last = [], None
        for (row, p, start), d in sorted(best.items()):
            if last and last[:2] == (row, p) and start < last[2] + len(self.passages[p]) // 2:
                if d < last[4]:
                    out[-1] = last = (row, p, start, len(self.passages[p]), d)
                continue
            last = (row, p, start, len(self.passages[p]), d)
            out.append(last)
        return out

    def find(self, text: Column) -> Column:
        """Matches in a text, as an array of ``item_id``, ``start`` and ``length`` in bytes, and ``edits``.

        Null and empty texts have none.  The start of an inexact match is that
        of the region in which it was aligned.
        """
        index = self

        @F.arrow_udf(MATCHES)
        def benchmark_matches(texts: pa.Array) -> pa.Array:
            out: list[list] = [[] for _ in range(len(texts))]
            for first, _, data, offsets in text_parts(texts, _PART_BYTES):
                clean, bounds, at = normalised(data, offsets)
                for row, p, start, length, edits in index.search(clean, bounds):
                    a = int(bounds[row]) + start
                    b = min(a + length, int(bounds[row + 1])) - 1
                    out[first + row].append({
                        "item_id": int(index.ids[p]), "start": int(at[a] - offsets[row]),
                        "length": int(at[b] - at[a]) + 1, "edits": edits})
            return pa.array(out, pa.list_(_MATCH_TYPE))

        return benchmark_matches(text)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, items_at_once: int = 20_000) -> DataFrame:
    """``documents`` with ``matches``: the benchmark passages (``item_id``, ``text``) that each text holds.

    A passage matches with edits of up to ``edit_rate`` of its length, and fewer
    for short ones, so that the q-gram bound always asks for a shared q-gram.
    Case, punctuation and white space do not count.  ``items_at_once`` passages
    are shipped to the tasks at a time; a larger benchmark adds further columns
    of work, never a larger broadcast.
    """
    found, rows = F.array().cast(MATCHES), []

    def add(found: Column, rows: list) -> Column:
        return F.concat(found, PassageIndex.build(rows, edit_rate).find(F.col("text")))

    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        rows.append((row[0], row[1]))
        if len(rows) == items_at_once:
            found, rows = add(found, rows), []
    return documents.withColumn("matches", add(found, rows) if rows else found)
