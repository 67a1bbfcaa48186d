"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  An n-gram's vector binds
its letters' vectors by multiplication, each permuted by its place; a text's
vector is the sum over its n-grams.  A language's prototype is the sum of its
labelled texts' directions, and a text belongs to the prototype with the
largest cosine.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import mix, text_parts

TRAIN_ROWS = 20_000
UNDETERMINED = "und"
_PART_BYTES = 1 << 20
_GRAMS = 4096
_SPACE = 0


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, its lower-case letter's code point, or 0 if it is no letter, and whether it is a mark."""
    table, marks = np.zeros(0x110000, np.uint32), np.zeros(0x110000, bool)
    for code in range(0x110000):
        char = chr(code)
        marks[code] = unicodedata.category(char)[0] == "M"
        if char.isalpha() or marks[code]:
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table, marks


def _text_letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts, 0 for other characters, and where each text starts.

    A mark is a letter only after one: those of emoji are not.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    char = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    table, marks = _letters()
    letter, mark = table[codes], np.flatnonzero(marks[codes])
    if mark.size:
        before = np.maximum.accumulate(np.where(marks[codes], -1, np.arange(codes.size)))[mark]
        start = char[np.searchsorted(char, mark, "right") - 1]
        letter[mark[(before < start) | (letter[before] == _SPACE)]] = _SPACE
    return letter, char


def _letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """One row of +1 and -1 for each code point, always the same for a code point."""
    blocks = np.arange(-(-dimensions // 64), dtype=np.uint64)
    bits = mix(mix(letters.astype(np.uint64) + np.uint64(1))[:, None] + blocks)
    return (np.unpackbits(bits.view(np.uint8), axis=1)[:, :dimensions].astype(np.int8) << 1) - 1


def _text_vectors(data: np.ndarray, offsets: np.ndarray, dimensions: int, n: int) -> np.ndarray:
    """The bundled n-gram vectors of each text; a text without letters has zeros.

    Every word has a space on both sides, also at the ends of a text.
    """
    rows = offsets.size - 1
    letter, char = _text_letters(data, offsets)
    row = np.repeat(np.arange(rows), np.diff(char) + 2)
    letter = np.insert(letter, np.concatenate([char[:-1], char[1:]]), _SPACE)
    keep = letter != _SPACE
    keep[1:] |= letter[:-1] != _SPACE
    keep[char[:-1] + 2 * np.arange(rows)] = True
    letter, row = letter[keep], row[keep]
    code, alphabet = pd.factorize(letter)
    vectors = _letter_vectors(np.asarray(alphabet), dimensions)
    size = letter.size - n + 1
    out = np.zeros((rows, dimensions), np.float32)
    if size <= 0:
        return out
    gram = np.zeros(size, np.int64)
    for j in range(n):
        gram = gram * len(alphabet) + code[j:j + size]
    whole = row[:size] == row[n - 1:]
    kind, grams = pd.factorize(gram[whole])
    cell = kind * rows + row[:size][whole]
    order = np.argsort(kind // _GRAMS, kind="stable") if len(grams) > _GRAMS else slice(None)
    cell = cell[order]
    for start in range(0, len(grams), _GRAMS):
        own = np.asarray(grams[start:start + _GRAMS])
        a, b = np.searchsorted(cell // rows // _GRAMS, [start // _GRAMS, start // _GRAMS + 1]) if len(grams) > _GRAMS else (0, cell.size)
        counts = np.bincount(cell[a:b] - start * rows, minlength=own.size * rows).reshape(own.size, rows)
        bound = np.ones((own.size, dimensions), np.int8)
        for j in range(n):
            place = own // len(alphabet) ** (n - 1 - j) % len(alphabet)
            bound *= np.roll(vectors, n - 1 - j, axis=1)[place]
        out += counts.T.astype(np.float32) @ bound.astype(np.float32)
    has_letter = np.bincount(row[letter != _SPACE], minlength=rows) > 0
    out[~has_letter] = 0
    return out


def _directions(vectors: np.ndarray) -> np.ndarray:
    length = np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return vectors / np.where(length > 0, length, 1)


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    letter, char = _text_letters(data, offsets)
    return np.diff(np.concatenate([[0], np.cumsum(letter != _SPACE)])[char]) > 0


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype direction for each learned language."""

    languages: list[str]
    prototypes: np.ndarray
    n: int

    def identify(self, text: Column) -> Column:
        """A struct of ``lang_pred`` and ``score`` (the cosine, 0 at least).

        A null text, a text without any letter and every text of a model
        without languages get ``und`` and 0.  Of equal cosines the language
        that sorts first wins.
        """
        languages, prototypes, n = self.languages, self.prototypes, self.n

        @F.arrow_udf("lang_pred string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            for first, end, data, offsets in text_parts(texts, _PART_BYTES) if languages else ():
                cosines = _directions(_text_vectors(data, offsets, prototypes.shape[1], n)) @ prototypes.T
                best[first:end] = np.where(_has_letter(data, offsets), cosines.argmax(axis=1), -1)
                score[first:end] = np.where(best[first:end] >= 0, cosines.max(axis=1), 0)
            names = pa.array([*languages, UNDETERMINED]).take(pa.array(np.where(best < 0, len(languages), best)))
            return pa.StructArray.from_arrays([names, pa.array(np.clip(score, 0, 1))], ["lang_pred", "score"])

        return identify_language(text)


def fit_languages(documents: DataFrame, rows: int = TRAIN_ROWS, dimensions: int = 512, n: int = 3) -> LanguageProfiles:
    """Prototypes from at most ``rows`` documents (``doc_id``, ``text``, ``lang``) with a language.

    The rows are picked by a hash of their id.  Each task bundles its own
    texts, and Spark adds the bundles up, so only one vector for each language
    reaches the driver.
    """
    picked = (
        documents.where("lang is not null and doc_id is not null").select("doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()
    )
    sample = documents.where("lang is not null").select("doc_id", "lang", "text").join(F.broadcast(picked), "doc_id")

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            code, names = pd.factorize(batch.column("lang").to_pandas())
            for first, end, data, offsets in text_parts(batch.column("text"), _PART_BYTES):
                directions = _directions(_text_vectors(data, offsets, dimensions, n))
                for k in np.unique(code[first:end]):
                    sums[names[k]] = sums.get(names[k], 0) + directions[code[first:end] == k].sum(axis=0)
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([name] * dimensions), "place": np.arange(dimensions, dtype=np.int32), "value": total.astype(float)})

    found = (
        sample.select("lang", "text").mapInArrow(bundle, "lang string, place int, value double")
        .groupBy("lang", "place").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("prototype"))
        .orderBy("lang").collect()
    )
    prototypes = np.array([r["prototype"] for r in found], np.float32).reshape(len(found), dimensions)
    return LanguageProfiles([r["lang"] for r in found], _directions(prototypes), n)
