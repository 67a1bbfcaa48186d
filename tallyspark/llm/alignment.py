"""Banded edit distances of many pairs of sequences at once."""

from __future__ import annotations

import numpy as np

_CELLS = 1 << 19
#: Rows after which settled and hopeless pairs are looked for.
_LOOK = 8


def banded_distances(lefts: list[np.ndarray], rights: list[np.ndarray], band: np.ndarray, free_ends: bool = False) -> np.ndarray:
    """Edit distance of each pair, or ``band + 1`` where it is larger than the pair's ``band``.

    With ``free_ends``, ``lefts`` are aligned anywhere inside ``rights``: what
    lies before and after the match costs nothing.  A match may then begin at
    any of the first ``2 * band + 1`` places.
    """
    out = np.zeros(len(lefts), np.int64)
    order = np.argsort([len(a) * 4096 + int(k) for a, k in zip(lefts, band)], kind="stable")
    at = 0
    while at < order.size:
        width = 2 * int(band[order[at]]) + 1
        own = order[at:at + max(1, _CELLS // width // 8)]
        at += own.size
        out[own] = _distances([lefts[i] for i in own], [rights[i] for i in own], band[own], free_ends)
    return np.minimum(out, band + 1)


def _matrix(strings: list[np.ndarray], before: int, width: int, fill: int) -> np.ndarray:
    out = np.full((len(strings), width), fill, np.int32)
    for row, string in enumerate(strings):
        own = string[:width - before]
        out[row, before:before + own.size] = own
    return out


def _distances(lefts: list[np.ndarray], rights: list[np.ndarray], band: np.ndarray, free_ends: bool) -> np.ndarray:
    """Row ``i`` of the table holds the columns ``i - k`` to ``i + k`` (``i`` to ``i + 2k`` with free ends), for the widest band k.

    The least value of a row never falls from row to row, so a pair whose whole
    row exceeds its band is given up.
    """
    k = int(band.max())
    height, width = max(map(len, lefts)), 2 * k + 1
    shift = 0 if free_ends else k
    lengths = np.array([len(a) for a in lefts])
    right_lengths = np.array([len(b) for b in rights])
    a = _matrix(lefts, 0, height + 1, -1)
    b = _matrix(rights, shift, height + width + 1, -2)
    place = np.arange(width, dtype=np.int32)
    far = np.int32(1 << 30)
    column = place - shift
    row = np.where(column < 0, far, 0 if free_ends else column).astype(np.int32)
    row = np.where(column[None, :] > right_lengths[:, None], far, row[None, :]).astype(np.int32)
    out, pair = np.full(len(lefts), int(far)), np.arange(len(lefts))

    def finish(i, row):
        done = np.flatnonzero(lengths == i)
        if done.size:
            if free_ends:
                out[pair[done]] = row[done].min(axis=1)
            else:
                last = right_lengths[done] - i + k
                inside = (last >= 0) & (last < width)
                out[pair[done[inside]]] = row[done[inside], last[inside]]

    finish(0, row)
    for i in range(1, height + 1):
        new = row + (b[:, i - 1:i - 1 + width] != a[:, i - 1:i])
        new[:, :-1] = np.minimum(new[:, :-1], row[:, 1:] + 1)
        column = place + (i - shift)
        new[:, column < 0] = far
        new = np.where(column[None, :] > right_lengths[:, None], far, new).astype(np.int32)
        new = np.minimum.accumulate(new - place, axis=1) + place
        row = np.minimum(new, far).astype(np.int32)
        finish(i, row)
        if i % _LOOK == 0:
            going = (lengths > i) & (row.min(axis=1) <= band)
            if not going.any():
                break
            if going.mean() < 0.75:
                a, b, row, lengths, right_lengths, band, pair = (x[going] for x in (a, b, row, lengths, right_lengths, band, pair))
    return out
