"""Runs of words that repeat with a period, such as a stuttering page or a looping generation.

The words of many texts are compressed into one run-length grammar by
recompression: blocks of equal symbols and pairs of neighbours become new symbols
in turn.  Equal stretches get equal symbols, so the grammar tells in a few steps
how far two places agree.  A run with period ``q`` agrees with itself ``q`` words on,
over a stretch that holds a point of a grid whose steps grow with ``q``; asking the
grammar at those points finds every run, without sorting suffixes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .arrays import WHITE, hash_spans, mix, spans, text_parts

WORDS, REPEATS = 24, 3
_PART_BYTES = 4 << 20


class Grammar:
    """Symbols of every level in one table, ordered by level and place.

    Symbols that occur once in a level agree with nothing and are left out of
    the levels above it, which end when no two of the rest are neighbours.
    """

    def __init__(self, text: np.ndarray):
        self.size = text.size + 1
        symbols, starts, ends = text.astype(np.int64), np.arange(text.size), np.arange(1, text.size + 1)
        levels = []
        while True:
            first, last = _blocks(symbols, starts, ends)
            count = last - first + 1
            levels.append((symbols, starts, ends, np.repeat(starts[first], count), np.repeat(ends[last], count)))
            often = np.bincount(symbols)[symbols] > 1 if symbols.size else np.zeros(0, bool)
            if not (often[1:] & often[:-1] & (starts[1:] == ends[:-1])).any():
                break
            names, _ = pd.factorize(symbols[first] * (int(count.max()) + 1) + count)
            often = often[first]
            symbols, starts, ends = _merge_pairs(names[often].astype(np.int64), starts[first][often], ends[last][often], len(levels))
        level = np.repeat(np.arange(len(levels)), [own[0].size for own in levels]) * self.size
        self.symbols, starts, ends, self.block_starts, self.block_ends = (np.concatenate(x) for x in zip(*levels))
        self.starts, self.ends = level + starts, level + ends
        self.levels = len(levels)

    def agree(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many symbols are equal from ``a`` and ``b`` on (``step`` 1), or before them (``step`` -1)."""
        places, limits = (self.starts, self.block_ends) if step > 0 else (self.ends, self.block_starts)
        total, level, open_ = np.zeros(a.size, np.int64), np.zeros(a.size, np.int64), np.arange(a.size)
        while open_.size:
            own, moved = level[open_], step * total[open_]
            x, y = a[open_] + moved, b[open_] + moved
            i, j = (np.minimum(np.searchsorted(places, own * self.size + z), places.size - 1) for z in (x, y))
            equal = (places[i] == own * self.size + x) & (places[j] == own * self.size + y) & (self.symbols[i] == self.symbols[j])
            rest = np.minimum(np.abs(limits[i] - x), np.abs(limits[j] - y))  # the equal symbols left in both blocks
            total[open_] += np.where(equal, rest, 0)
            level[open_] = np.where(equal, np.minimum(own + 1, self.levels - 1), own - 1)
            open_ = open_[level[open_] >= 0]
        return total


def _blocks(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last index of each block of equal neighbours."""
    new = np.ones(symbols.size, bool)
    new[1:] = (symbols[1:] != symbols[:-1]) | (starts[1:] != ends[:-1])
    first = np.flatnonzero(new)
    return first, np.append(first[1:], symbols.size) - 1


def _merge_pairs(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int):
    """One symbol for each pair whose first symbol falls in one half of all symbols and whose second in the other."""
    half = (mix(np.arange(int(symbols.max()) + 1, dtype=np.uint64) + np.uint64(seed << 40)) >> np.uint64(63)).astype(bool)[symbols]
    touch = starts[1:] == ends[:-1]
    forward, back = touch & ~half[:-1] & half[1:], touch & half[:-1] & ~half[1:]
    left = np.flatnonzero(forward if forward.sum() >= back.sum() else back)
    kept = np.ones(symbols.size, bool)
    kept[left + 1] = False
    second = np.zeros(symbols.size, np.int64)
    second[left] = symbols[left + 1] + 1
    ends = ends.copy()
    ends[left] = ends[left + 1]
    names, _ = pd.factorize(symbols[kept] * (int(symbols.max()) + 2) + second[kept])
    return names.astype(np.int64), starts[kept], ends[kept]


def find_runs(text: np.ndarray, longest: int, least: int = WORDS, repeats: int = REPEATS) -> np.ndarray:
    """``(start, length, period)`` of every run in ``text``, by start, then period.

    A run has its smallest period at least ``repeats`` times and ``least``
    symbols, and no neighbour extends it.  ``longest`` bounds a run's length.
    """
    found = [np.zeros((0, 3), np.int64)]
    if longest < least:
        return found[0]
    grammar = Grammar(text)
    run_end, run_period = np.zeros(text.size, np.int64), np.ones(text.size, np.int64)
    low = 1
    while low * repeats <= longest:
        period = np.arange(low, min(2 * low, longest // repeats + 1))
        step = np.maximum((repeats - 1) * period, least - period)
        points = np.maximum(0, -(-(text.size - period) // step))
        at = (np.arange(points.sum()) - np.repeat(np.cumsum(points) - points, points)) * np.repeat(step, points)
        period = np.repeat(period, points)
        equal = text[at] == text[at + period]
        at, period = at[equal], period[equal]
        known = (at + period < run_end[at]) & (period % run_period[at] == 0)  # a multiple of a run's period finds that run again
        at, period = at[~known], period[~known]
        start = at - grammar.agree(at, at + period, -1)
        length = at + period + grammar.agree(at, at + period, 1) - start
        runs = np.unique(np.stack([start, length, period], axis=1)[length >= np.maximum(least, repeats * period)], axis=0)
        found.append(runs)
        inside = np.repeat(runs[:, 0] - np.cumsum(runs[:, 1]) + runs[:, 1], runs[:, 1]) + np.arange(runs[:, 1].sum())
        run_end[inside], run_period[inside] = np.repeat(runs[:, 0] + runs[:, 1], runs[:, 1]), np.repeat(runs[:, 2], runs[:, 1])
        low *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, dropped: np.ndarray) -> pa.Array:
    """Every text's words that are not dropped, joined by one space."""
    word = np.flatnonzero(~dropped)
    last = np.ones(word.size, bool)
    row = np.searchsorted(bounds, word, "right")
    last[:-1] = row[1:] != row[:-1]
    data, kept = data.copy(), ~WHITE[data]
    gone = np.flatnonzero(dropped)
    size = ends[gone] - starts[gone]
    kept[np.repeat(starts[gone] - np.cumsum(size) + size, size) + np.arange(size.sum())] = False
    data[ends[word[~last]]] = 32
    kept[ends[word[~last]]] = True
    size = np.concatenate([[0], np.cumsum(kept)])[offsets]
    return pa.LargeStringArray.from_buffers(offsets.size - 1, pa.py_buffer(size.astype(np.int64)), pa.py_buffer(data[kept])).cast(pa.string())


def _repeating(names: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The texts in which a stretch of 16 words occurs twice, as it does in every run.

    A run of 24 words and three periods agrees with itself, one period on, for
    two thirds of its length at least.
    """
    gram = mix(names.astype(np.uint64))
    for width in (1, 2, 4, 8):
        gram = mix(gram[:-width] * np.uint64(3) + gram[width:])
    inside = np.flatnonzero(row[:gram.size] == row[row.size - gram.size:])
    again = pd.Series(gram[inside] + mix(row[inside].astype(np.uint64))).duplicated().to_numpy()
    return np.unique(row[inside[again]])


def _text_runs(names: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run's text, and its ``(first word in the part, length, period)``."""
    texts = _repeating(names, np.repeat(np.arange(bounds.size - 1), np.diff(bounds)))
    size = np.diff(bounds)[texts]
    begin = np.cumsum(size + 1) - size - 1
    symbols = np.repeat(names.max(initial=0) + 1 + np.arange(texts.size), size + 1)  # one of its own ends every text
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    symbols[at + np.repeat(begin, size)] = names[at + np.repeat(bounds[texts], size)]
    runs = find_runs(symbols, int(size.max(initial=0)))
    of = np.searchsorted(begin, runs[:, 0], "right") - 1
    runs[:, 0] += bounds[texts][of] - begin[of]
    return texts[of], runs


def _runs_and_rest(texts: pa.Array) -> pa.Array:
    parts = []
    for first, end, data, offsets in text_parts(texts, _PART_BYTES):
        starts, ends = spans(~WHITE[data], offsets)
        bounds = np.searchsorted(starts, offsets)
        names, _ = pd.factorize(hash_spans(data, starts, ends))
        of, runs = _text_runs(names, bounds)
        change = np.zeros(names.size + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        collapsed = _collapse(data, offsets, starts, ends, bounds, np.cumsum(change[:-1]) > 0)
        fields = [pa.array(x) for x in (runs[:, 0] - bounds[of], runs[:, 1], runs[:, 2])]
        lists = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(of, np.arange(end - first + 1)).astype(np.int32)), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        parts.append(pa.StructArray.from_arrays([lists, collapsed], ["runs", "collapsed"]))
    kind = pa.struct([("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), ("collapsed", pa.string())])
    return pa.concat_arrays([p.cast(kind) for p in parts]) if parts else pa.array([], kind)


def periodic_runs(text: Column) -> Column:
    """A struct of a text's periodic ``runs`` and of the text ``collapsed`` to one period of each.

    Words are runs of bytes other than ASCII white space, compared as 64-bit
    hashes and numbered from 0.  A run is a stretch with smallest period ``period``,
    at least three periods and 24 words long, that neither neighbour extends;
    runs are in order of start, then period.  ``collapsed`` leaves out every word
    that lies in a run after its first period, and joins the others by one space.
    A null, empty or blank text has no runs and collapses to an empty one.
    """
    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def runs_of(texts: pa.Array) -> pa.Array:
        return _runs_and_rest(texts)

    return runs_of(text)


def strongest(runs: Column) -> Column:
    """The run with the most repeats of its period; ties go to the earlier start, then the shorter period.  Null without runs."""
    def order(a: Column, b: Column) -> Column:
        more = (b["length"] * a["period"]) - (a["length"] * b["period"])
        return F.when(more != 0, F.signum(more)).otherwise(F.lit(0.0)).cast("int")

    return F.try_element_at(F.array_sort(runs, order), F.lit(1))
