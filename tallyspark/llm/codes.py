"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Vectors become integers and are cut into equal parts, and every part position
learns a codebook from all vectors.  The nearest entry is found with a geometric
near-neighbour access tree (GNAT): each node stores how far its split points lie
from the entries below every other split point, so that a few distances rule out
whole subtrees.  A subtree goes only if all its entries are strictly farther than
the best so far; exact integer distances decide between the rest.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Integer components are held within this, so that sums of squares fit 64 bits.
LARGEST = 1 << 24
_SPLITS = 6
#: More than the relative error of a square root and a sum of two in double precision.
_ROUNDING = 1e-12


class Tree:
    """A GNAT over the entries of one codebook."""

    def __init__(self, entries: np.ndarray, own: np.ndarray | None = None):
        self.entries = entries
        own = np.arange(len(entries)) if own is None else own
        splits = [0]
        nearest = self._squares(own, own[0])
        while len(splits) < min(_SPLITS, own.size) and nearest.max() > 0:  # the farthest from those chosen
            splits.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, self._squares(own, own[splits[-1]]))
        self.splits = own[splits]
        squares = np.stack([self._squares(own, s) for s in self.splits])
        below = squares.argmin(axis=0)
        below[splits] = -1
        distances = np.sqrt(squares.astype(float))
        kinds = [k for k in range(len(splits)) if (below == k).any()]
        self.nearest = np.stack([distances[:, below == k].min(axis=1) for k in kinds]) * (1 - _ROUNDING) if kinds else None
        self.farthest = np.stack([distances[:, below == k].max(axis=1) for k in kinds]) * (1 + _ROUNDING) if kinds else None
        self.children = [Tree(entries, own[below == k]) for k in kinds]

    def _squares(self, own: np.ndarray, entry: int) -> np.ndarray:
        difference = self.entries[own] - self.entries[entry]
        return (difference * difference).sum(axis=1)

    def search(self, points: np.ndarray, rows: np.ndarray, best: np.ndarray, square: np.ndarray) -> None:
        """Improve ``best`` (entry) and ``square`` (its squared distance) of ``rows`` of ``points``."""
        distances = np.empty((self.splits.size, rows.size))
        for i, entry in enumerate(self.splits.tolist()):
            difference = points[rows] - self.entries[entry]
            own = (difference * difference).sum(axis=1)
            better = (own < square[rows]) | ((own == square[rows]) & (entry < best[rows]))
            best[rows[better]], square[rows[better]] = entry, own[better]
            distances[i] = np.sqrt(own.astype(float))
        for child, nearest, farthest in zip(self.children, self.nearest if self.children else (), self.farthest if self.children else ()):
            reach = np.sqrt(square[rows].astype(float))
            slack = (reach + distances) * _ROUNDING
            beyond = (distances - reach > farthest[:, None] + slack) | (distances + reach < nearest[:, None] - slack)
            left = rows[~beyond.any(axis=0)]
            if left.size:
                child.search(points, left, best, square)


def _assign(trees: list[Tree], parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part (vectors, parts, width), and its squared distance; ties to the lower index."""
    best = np.full(parts.shape[:2], ENTRIES, np.int64)
    square = np.full(parts.shape[:2], np.iinfo(np.int64).max)
    for k, tree in enumerate(trees):
        own, distance = best[:, k].copy(), square[:, k].copy()
        tree.search(np.ascontiguousarray(parts[:, k]), np.arange(len(parts)), own, distance)
        best[:, k], square[:, k] = own, distance
    return best, square


def _integer_parts(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    whole = np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(vectors), parts, -1)


@dataclass(frozen=True)
class Codebooks:
    """The entries of every part position: integers, ``(parts, entries, width)``."""

    entries: np.ndarray
    scale: int

    def encode(self, vector: Column) -> Column:
        """A struct of ``code`` (a byte for each part) and ``error`` (squared distances, summed over parts).

        Null for a null vector and for one of another length than the codebooks.
        """
        entries, scale = self.entries, self.scale
        length = entries.shape[0] * entries.shape[2]

        @F.arrow_udf("code binary, error long")
        def nearest_entries(vectors: pa.Array) -> pa.Array:
            fits = np.array(pa.compute.fill_null(pa.compute.equal(pa.compute.list_value_length(vectors), length), False))
            codes, errors = np.full(len(vectors), None, object), np.zeros(len(vectors), np.int64)
            if fits.any():
                best, square = _assign([Tree(e) for e in entries], _integer_parts(vectors.filter(pa.array(fits)), len(entries), scale))
                codes[fits] = [row.tobytes() for row in best.astype(np.uint8)]
                errors[fits] = square.sum(axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(codes, pa.binary()), pa.array(errors)], ["code", "error"], mask=pa.array(~fits))

        return nearest_entries(vector)

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> Codebooks | None:
    """Codebooks of all rows of ``vectors`` (``vec_id``, ``vector`` of finite numbers).

    Components become ``floor(scale * x)``, held within 2**24.  Each codebook
    starts with the parts of the ``entries`` smallest ids (equal ids by vector)
    and takes the floored mean of its parts in every round; an entry that no
    part is nearest to stays.  The first vector sets the length: vectors of
    another length take no part.  Without vectors there are no codebooks; a
    length that ``parts`` does not divide is refused.  At most 256 entries.

    Each task adds up its own parts, and only sums for each entry reach the
    driver, whatever the number of vectors.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    first = [r["vector"] for r in vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(1).collect()]
    if not first:
        return None
    if not first[0] or len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components cannot be cut into {parts} equal parts")
    same = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(F.size("vector") == len(first[0]))
    seeds = [r["vector"] for r in same.orderBy("vec_id", "vector").limit(entries).collect()]
    books = _integer_parts(pa.array(seeds, pa.list_(pa.float64())), parts, scale).transpose(1, 0, 2).copy()

    for _ in range(rounds):
        def add_up(batches, books=books):
            trees = [Tree(e) for e in books]
            totals, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            part = np.arange(len(books))
            for batch in batches:
                own = _integer_parts(batch.column("vector"), len(books), scale)
                best, _ = _assign(trees, own)
                np.add.at(totals, (part, best), own)
                np.add.at(counts, (part, best), 1)
            used = np.flatnonzero(np.repeat(counts, books.shape[2]))
            yield pa.RecordBatch.from_pydict({
                "place": used, "total": totals.ravel()[used], "n": np.repeat(counts, books.shape[2])[used]})

        sums = same.select("vector").mapInArrow(add_up, "place long, total long, n long").groupBy("place").agg(F.sum("total"), F.sum("n"))
        books = books.copy()
        for place, total, n in sums.collect():
            books.flat[place] = total // n
    return Codebooks(books, scale)
