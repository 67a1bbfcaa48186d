"""Periodic runs against a search at every word for every period."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tallyspark.llm.periods import find_runs, periodic_runs, strongest


def all_runs(words) -> list[tuple]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng, n: int, kinds: int) -> np.ndarray:
    words = rng.integers(0, kinds, n)
    for _ in range(int(rng.integers(0, 4))):
        start, period = int(rng.integers(0, n)), int(rng.integers(1, 25))
        for i in range(start, int(rng.integers(start, n + 1))):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_equal_a_full_search():
    rng = np.random.default_rng(1)
    for _ in range(300):
        words = looping(rng, int(rng.integers(1, 220)), int(rng.integers(1, 6)))
        assert [tuple(r) for r in find_runs(words, words.size).tolist()] == all_runs(words.tolist())


def test_a_very_long_loop_is_one_run():
    assert find_runs(np.tile(np.arange(3), 200_000), 600_000).tolist() == [[0, 600_000, 3]]


def test_texts_collapse_to_one_period(spark):
    rng = np.random.default_rng(3)
    texts = ["\n ".join(f"w{x}" for x in looping(rng, int(rng.integers(1, 300)), 4)) for _ in range(200)]
    texts += [None, "", " \t\n", "word", "na " * 40, " é É" * 30 + "\x0b", "A a " * 11, texts[0]]
    table = spark.createDataFrame([(i, t, "an unused column") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    got = table.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*", strongest(F.col("found.runs")).alias("best"))
    for row in got.collect():
        words = (texts[row.doc_id] or "").split()
        runs = all_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        assert row.best == min(row.runs, key=lambda r: (-r.length / r.period, r.start, r.period), default=None)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert table.limit(0).select(periodic_runs(F.col("text"))).count() == 0
