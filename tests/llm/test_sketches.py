"""Sketched groups against a comparison of all pairs of texts."""

from __future__ import annotations

import numpy as np

from tallyspark.llm.sketches import estimated_similarity, registers, sketch_groups

SCHEMA = "doc_id long, text string, component_id string"


def words(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(n)]


def shingles(text: str | None) -> frozenset:
    own = (text or "").lower().split()
    return frozenset(tuple(own[i:i + 3]) for i in range(max(1, len(own) - 2))) if own else frozenset()


def expected(rows: list[tuple]) -> dict:
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and group[j] < group[i] and 100 * len(a & b) >= 85 * len(a | b):
                    group[i], changed = group[j], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def check(spark, rows: list[tuple]) -> None:
    table = spark.createDataFrame([(i, t, "an unused column") for i, t in rows], SCHEMA).repartition(3)
    got = sketch_groups(table).collect()
    assert len(got) == len(rows)
    want = expected(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_small_large_and_odd_texts(spark):
    rows = [(900, None), (901, ""), (902, " \n\t"), (903, "one two"), (904, "One  TWO"), (905, "one"), (906, "é ñ"), (906, "é ñ")]
    for k, size in enumerate([5, 8, 9, 14, 20, 30, 50, 80, 120, 400, 20_000]):
        base = words(k, size)
        rows += [(10 * k, " ".join(base)), (10 * k + 1, " ".join([*base, "end"])), (10 * k + 2, " ".join(base[1:])),
                 (10 * k + 3, " ".join([*base[:size // 2], "new", *base[size // 2 + 1:]])), (10 * k + 4, " ".join(base).upper())]
    check(spark, rows)


def test_a_crowded_group_near_the_limit_loses_no_link(spark):
    """Variants of one text, many of them just under the limit from each other."""
    base, rng, rows = words(50, 150), np.random.default_rng(7), []
    for i in range(330):
        own = [*base]
        for at in rng.choice(150, int(rng.integers(0, 8)), replace=False):
            own[at] = f"w{i}x{at}"
        rows.append((i, " ".join(own)))
    check(spark, rows)


def test_no_texts(spark):
    assert sketch_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_estimates_lie_near_the_true_similarity():
    rng = np.random.default_rng(1)
    for size in (2_000, 1_000_000):
        shared, own = rng.integers(0, 1 << 64, size, np.uint64), rng.integers(0, 1 << 64, size // 5, np.uint64)
        both = np.concatenate([shared, shared, own])
        a, b = registers(both, np.array([0, size, both.size]))
        similarity, used = estimated_similarity(a, b, np.array(size))
        assert used == 96 and abs(similarity - 1 / 1.2) < 0.16
        c, d = registers(np.concatenate([own, shared]), np.array([0, own.size, own.size + size]))
        assert abs(estimated_similarity(c, d, np.array(size))[0]) < 0.05
