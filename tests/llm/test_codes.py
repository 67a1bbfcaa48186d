"""Vector codes against a search through every codebook entry."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm.codes import Tree, fit_codebooks

SCHEMA = "vec_id long, vector array<float>, code string"


def test_tree_finds_the_nearest_entry_with_ties_to_the_lower_index():
    rng = np.random.default_rng(2)
    for spread in (1, 3, 40, 1 << 24):
        entries = rng.integers(-spread, spread + 1, (64, 4))
        points = np.concatenate([rng.integers(-2 * spread, 2 * spread + 1, (500, 4)), entries])
        squares = ((points[:, None] - entries) ** 2).sum(axis=2)
        best, square = np.full(len(points), 64), np.full(len(points), np.iinfo(np.int64).max)
        Tree(entries).search(points, np.arange(len(points)), best, square)
        assert (best == squares.argmin(axis=1)).all() and (square == squares.min(axis=1)).all()


def test_codes_follow_the_rounds(spark):
    rng = np.random.default_rng(4)
    table = np.round(rng.normal(0, 0.2, (400, 8)), 3).astype(np.float32)
    table[50:90] = table[7]
    rows = [(int(i), v.tolist(), "an unused column") for i, v in enumerate(table)]
    books = fit_codebooks(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5), parts=4, entries=16)
    whole = np.floor(table.astype(float) * 256).astype(int).reshape(400, 4, 2)
    entries = whole[:16].transpose(1, 0, 2).copy()
    for again in range(3):
        squares = ((whole[:, :, None] - entries) ** 2).sum(axis=3)
        best = squares.argmin(axis=2)
        for part, entry in np.ndindex(4, 16) if again < 2 else ():
            own = whole[best[:, part] == entry, part]
            if len(own):
                entries[part, entry] = own.sum(axis=0) // len(own)
    assert (books.entries == entries).all()
    assert books.digest() == hashlib.sha256(",".join(str(x) for x in entries.ravel()).encode()).hexdigest()
    asked = spark.createDataFrame([*rows, (-1, None, ""), (-2, [0.5], ""), (-3, [1e30] * 8, "")], SCHEMA)
    got = {r.vec_id: r.found for r in asked.select("vec_id", books.encode(F.col("vector")).alias("found")).collect()}
    assert got[-1] is None and got[-2] is None and got[-3].error > 1 << 40
    assert all((list(got[i].code), got[i].error) == (best[i].tolist(), squares[i].min(axis=1).sum()) for i in range(400))


def test_codebooks_without_vectors_or_with_odd_lengths(spark):
    assert fit_codebooks(spark.createDataFrame([], SCHEMA)) is None
    with pytest.raises(ValueError):
        fit_codebooks(spark.createDataFrame([(1, [0.1] * 5, "")], SCHEMA), parts=4)
    few = fit_codebooks(spark.createDataFrame([(1, [0.1] * 4, ""), (1, [0.1] * 4, ""), (2, [0.3] * 3, "")], SCHEMA), parts=4)
    assert few.entries.shape == (4, 2, 1)
