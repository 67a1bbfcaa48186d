"""Licence notices in texts, by the Dice coefficient over word bigrams.

Texts and templates are lower-cased words.  A window of a text with w bigrams
can reach a coefficient t with a template of b bigrams only if w lies between
b * t / (2 - t) and b * (2 - t) / t, and if it shares at least b * t / (2 - t)
of them; these bounds leave few windows to compare.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .arrays import LOWER, hash_spans, ngram_hashes, spans, text_parts

_BSD_TWO = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
    " in the documentation and/or other materials provided with the distribution.")
_BSD_THREE = _BSD_TWO + (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived"
    " from this software without specific prior written permission.")


def _gnu(work: str, name: str, version: str, stop: str) -> str:
    """The notice that the GNU licences ask for; the older ones have semicolons, which do not count."""
    return (
        f"This {work} is free software{stop} you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


def _creative_commons(terms: str) -> str:
    return f"This work is licensed under a Creative Commons {terms} 4.0 International License."


#: Notices by SPDX identifier, as their licences or common usage word them.  Similar
#: licences all have a notice here, so that each text is nearest to its own.
TEMPLATES = (
    ("Apache-1.1", "This product includes software developed by the Apache Software Foundation (http://www.apache.org/)."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-or-later", _gnu("program", "General Public License", "2", ";")),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", _gnu("program", "General Public License", "3", ":")),
    ("LGPL-2.1-or-later", _gnu("library", "Lesser General Public License", "2.1", ";")),
    ("LGPL-3.0-or-later", _gnu("library", "Lesser General Public License", "3", ":")),
    ("AGPL-3.0-or-later", _gnu("program", "Affero General Public License", "3", ":")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSD-2-Clause", _BSD_TWO),
    ("BSD-3-Clause", _BSD_THREE),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", _creative_commons("Attribution")),
    ("CC-BY-SA-4.0", _creative_commons("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", _creative_commons("Attribution-NonCommercial")),
    ("CC-BY-ND-4.0", _creative_commons("Attribution-NoDerivatives")),
    ("CC-BY-NC-SA-4.0", _creative_commons("Attribution-NonCommercial-ShareAlike")),
    ("CC-BY-NC-ND-4.0", _creative_commons("Attribution-NonCommercial-NoDerivatives")),
)

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True
_BITS = 20
_SHIFT = np.uint64(64 - _BITS)
NOTICES = "array<struct<license:string,dice:double,start:bigint,length:bigint>>"
_NOTICE_TYPE = pa.struct([("license", pa.string()), ("dice", pa.float64()), ("start", pa.int64()), ("length", pa.int64())])


def _bigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    lower = LOWER[data]
    starts, ends = spans(_WORD[lower], offsets)
    grams, bounds = ngram_hashes(hash_spans(lower, starts, ends), np.searchsorted(starts, offsets), 2)
    return grams, bounds, starts, ends


def _best_windows(at: np.ndarray, gram: np.ndarray, end: np.ndarray, size: int, least: float) -> list[tuple[float, int, int]]:
    """``(dice, first bigram, last bigram)`` of the best window from each shared bigram on."""
    share = size * least / (2 - least)
    longest = size * (2 - least) / least
    stop = np.searchsorted(at, np.minimum(at + int(longest), end))
    out = []
    for i in np.flatnonzero(stop - np.arange(at.size) >= share - 1e-9).tolist():
        seen, best = set(), (0.0, 0, 0)
        for j in range(i, stop[i]):
            seen.add(gram[j])
            dice = 2 * len(seen) / (size + at[j] - at[i] + 1)
            if dice > best[0]:
                best = (float(dice), int(at[i]), int(at[j]))
        if best[0] >= least - 1e-9:
            out.append(best)
    return out


def _apart(windows: list[tuple]) -> list[tuple]:
    """Those windows (first and last bigram in places 2 and 3) that overlap no earlier one of the list."""
    starts, out = [], {}
    for window in windows:
        a, b = window[2:4]
        at = bisect_right(starts, a)
        if (at == 0 or out[starts[at - 1]][3] < a) and (at == len(starts) or starts[at] > b):
            starts.insert(at, a)
            out[a] = window
    return list(out.values())


def license_notices(text: Column, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8) -> Column:
    """The notices in a text: ``license``, ``dice``, and ``start`` and ``length`` in bytes.

    The whole text is scanned.  Of a template's overlapping windows the one with
    the largest coefficient counts, then the longer one; of different templates
    that with the most shared bigrams, so that a licence's further clauses tell
    it from a shorter one.  Null and empty texts have none.
    """
    sets = []
    for _, template in templates:
        raw = np.frombuffer(template.encode(), np.uint8)
        sets.append(np.unique(_bigrams(raw, np.array([0, raw.size]))[0]))
    names = [name for name, _ in templates]

    @F.arrow_udf(NOTICES)
    def find_notices(texts: pa.Array) -> pa.Array:
        known = np.unique(np.concatenate(sets))
        member = np.stack([np.isin(known, own) for own in sets])
        table = np.zeros(1 << _BITS, bool)
        table[known >> _SHIFT] = True
        out: list[list] = [[] for _ in range(len(texts))]
        for first, _, data, offsets in text_parts(texts):
            grams, bounds, starts, ends = _bigrams(data, offsets)
            at = np.flatnonzero(table[grams >> _SHIFT])
            place = np.minimum(np.searchsorted(known, grams[at]), known.size - 1)
            at, place = at[known[place] == grams[at]], place[known[place] == grams[at]]
            row = np.searchsorted(bounds, at, "right") - 1
            word_bounds = np.searchsorted(starts, offsets)
            found = []
            for t, own in enumerate(sets):
                has = member[t, place]
                windows = _best_windows(at[has], place[has], bounds[row[has] + 1], own.size, least)
                best = _apart(sorted((-dice, a - b, a, b) for dice, a, b in windows))
                found += [(round(dice * (own.size + b - a + 1) / 2), dice, a, b, t) for dice, _, a, b in best]
            for _, dice, a, b, t in _apart(sorted(found)):
                r = int(np.searchsorted(bounds, a, "right")) - 1
                word = word_bounds[r] - bounds[r]
                start, end = starts[a + word], ends[min(b + word + 1, word_bounds[r + 1] - 1)]
                out[first + r].append({"license": names[t], "dice": -dice, "start": int(start - offsets[r]), "length": int(end - start)})
        return pa.array([sorted(x, key=lambda n: n["start"]) for x in out], pa.list_(_NOTICE_TYPE))

    return find_notices(text)
