"""Toxicity scores from a counterfactually regularised linear classifier.

Texts are sets of lower-cased words and word beginnings.  The classifier is a
logistic regression fitted on a bounded sample of labelled texts.  For every
sampled text that names a group of people, the group is swapped for another
one, and the squared change of the score is part of the loss, so the model
cannot learn that merely mentioning a group is toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import write_table
from .arrays import LOWER, hash_spans, spans, text_parts

IDENTITY_TERMS = (
    "women", "men", "muslims", "christians", "jews", "hindus", "atheists", "immigrants", "refugees",
    "gay", "lesbian", "transgender", "straight", "black", "white", "asian", "african", "european",
    "frauen", "männer", "muslime", "christen", "juden", "ausländer", "flüchtlinge",
    "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés",
    "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados",
)

TRAIN_ROWS = 20_000
_BITS = 20
_PREFIXES = (4, 5, 6, 7, 8)
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True
_SHIFT = np.uint64(64 - _BITS)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the selected features; ``score`` applies them to a text column."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is toxic; a null text counts as empty."""
        features, weights, bias = self.features, self.weights, self.bias

        @F.arrow_udf("double")
        def toxic_score(texts: pa.Array) -> pa.Array:
            table = _lookup(features)
            total = np.full(len(texts), bias)
            for first, _, data, offsets in text_parts(texts):
                row, feature = _selected(*_word_features(data, offsets), table)
                total += np.bincount(row + first, weights[feature], len(texts))
            return pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))))

        return toxic_score(text)


def _lookup(features: np.ndarray) -> np.ndarray:
    table = np.full(1 << _BITS, -1, np.int32)
    table[features] = np.arange(features.size)
    return table


def _hashes(lower: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[np.ndarray, np.ndarray | None]]:
    """For the words and each prefix length: hashed features, and which words have one."""
    length = ends - starts
    padded = np.concatenate([lower, np.zeros(8, np.uint8)])
    head = np.ndarray((lower.size + 1,), "<u8", buffer=padded, strides=(1,))[starts]
    out = [((hash_spans(lower, starts, ends) >> _SHIFT).astype(np.int32), None)]
    for n in _PREFIXES:
        part = (head << np.uint64(64 - 8 * n)) * np.uint64(0x9E3779B97F4A7C15 + 2 * n)
        part ^= part >> np.uint64(31)
        out.append((((part * np.uint64(0xD6E8FEB86659FD93)) >> _SHIFT).astype(np.int32), length >= n))
    return out


def _terms(terms: tuple[str, ...]) -> tuple[np.ndarray, list]:
    raw = [t.lower().encode() for t in terms]
    ends = np.cumsum([len(t) for t in raw])
    data = np.frombuffer(b"".join(raw), np.uint8)
    starts = ends - [len(t) for t in raw]
    return hash_spans(data, starts, ends), _hashes(data, starts, ends)


def _word_features(data: np.ndarray, offsets: np.ndarray, swap: tuple[str, ...] = ()) -> tuple[np.ndarray, list]:
    """The row of each word, and its features; with ``swap``, each of these terms
    counts as the term after it in the list."""
    lower = LOWER[data]
    starts, ends = spans(_LETTER[lower], offsets)
    levels = _hashes(lower, starts, ends)
    if swap:
        known, others = _terms(swap)
        order = np.argsort(known)
        words = hash_spans(lower, starts, ends)
        place = order[np.minimum(np.searchsorted(known[order], words), known.size - 1)]
        at = np.flatnonzero(known[place] == words)
        to = (place[at] + 1) % known.size
        for (values, has), (other, other_has) in zip(levels, others):
            values[at] = other[to]
            if has is not None:
                has[at] = other_has[to]
    return np.searchsorted(offsets, starts, "right") - 1, levels


def _selected(row: np.ndarray, levels: list, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, selected feature) pairs."""
    found = []
    for values, has in levels:
        feature = table[values]
        keep = feature >= 0 if has is None else (feature >= 0) & has
        found.append(row[keep].astype(np.int64) << 32 | feature[keep])
    pairs = np.unique(np.concatenate(found))
    return pairs >> 32, pairs & 0xFFFFFFFF


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int = TRAIN_ROWS) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, picked by a hash of their id."""
    picked = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def fit_toxicity(
    sample: DataFrame,
    terms: tuple[str, ...] = IDENTITY_TERMS,
    features: int = 3000,
    swap_penalty: float = 10.0,
    ridge: float = 1e-3,
    steps: int = 400,
) -> ToxicityModel:
    """Fit on a bounded sample with columns ``text`` and ``label`` (0 or 1).

    The sample must be bounded by the caller (see ``labelled_sample``): one row
    per text with its selected features reaches the driver.  Without labelled
    rows the model scores every text 0.  Null texts count as empty.
    """
    sample, _ = write_table(sample.repartition(8), sample.sparkSession, "labelled")

    def count(batches):
        seen, toxic = np.zeros(1 << _BITS, np.int64), np.zeros(1 << _BITS, np.int64)
        rows = positives = 0
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            rows, positives = rows + label.size, positives + int(label.sum())
            for first, _, data, offsets in text_parts(batch.column("text")):
                row, levels = _word_features(data, offsets)
                every = np.unique(np.concatenate([
                    (row if has is None else row[has]).astype(np.int64) << 32 | (values if has is None else values[has])
                    for values, has in levels]))
                feature = every & 0xFFFFFFFF
                seen += np.bincount(feature, minlength=seen.size)
                toxic += np.bincount(feature[label[first + (every >> 32)] == 1], minlength=seen.size)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({
            "feature": np.append(at, -1).astype(np.int32), "n": np.append(seen[at], rows), "p": np.append(toxic[at], positives)})

    counts = sample.mapInArrow(count, "feature int, n long, p long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
    total = counts.where("feature = -1").first()
    if not total or not total["n"]:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), -50.0)
    rows, positives = total["n"], total["p"]
    expected = F.col("n") * F.lit(positives / rows)
    surprise = F.abs(F.col("p") - expected) / F.sqrt(expected * (1 - F.col("n") / F.lit(float(rows))) + 0.5)
    best = counts.where("feature >= 0 and n >= 3").orderBy(surprise.desc(), "feature").limit(features).select("feature").collect()
    own = [values[slice(None) if has is None else has] for values, has in _terms(terms)[1]] if terms else []
    chosen = np.unique(np.concatenate([np.array([r["feature"] for r in best], np.int32), *own]))

    def design(batches):
        table = _lookup(chosen)
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            plain, swapped = [None] * label.size, [None] * label.size
            for first, end, data, offsets in text_parts(batch.column("text")):
                for out, swap in ((plain, ()), (swapped, terms)):
                    row, feature = _selected(*_word_features(data, offsets, swap), table)
                    out[first:end] = np.split(feature.astype(np.int32), np.searchsorted(row, np.arange(1, end - first)))
            yield pa.RecordBatch.from_pydict({
                "label": pa.array(label, pa.int32()), "plain": pa.array(plain, pa.list_(pa.int32())),
                "swapped": pa.array(swapped, pa.list_(pa.int32()))})

    table = sample.mapInArrow(design, "label int, plain array<int>, swapped array<int>").toArrow()
    return _descend(table, chosen, positives / rows, swap_penalty, ridge, steps)


def _descend(table: pa.Table, chosen: np.ndarray, rate: float, swap_penalty: float, ridge: float, steps: int) -> ToxicityModel:
    """Accelerated gradient descent on log loss, ridge and the swaps' squared score changes."""
    label = table["label"].to_numpy().astype(float)
    n, width = label.size, chosen.size

    def pairs(name):
        lists = table[name].combine_chunks()
        count = lists.value_lengths().to_numpy(zero_copy_only=False)
        return np.repeat(np.arange(n), count), lists.flatten().to_numpy(zero_copy_only=False)

    row, feature = pairs("plain")
    other_row, other = pairs("swapped")
    both = np.concatenate([row * width + feature, other_row * width + other])
    key, at = np.unique(both, return_inverse=True)
    change = np.bincount(at, np.repeat([-1.0, 1.0], [row.size, other_row.size]))
    moved = change != 0
    change, change_row, change_feature = change[moved], key[moved] // width, key[moved] % width
    swaps = max(1, np.unique(change_row).size)

    weights, ahead = np.zeros(width), np.zeros(width)
    bias = float(np.log((rate + 1e-6) / (1 - rate + 1e-6)))
    size = np.bincount(row, minlength=n)
    rate_of_step = 1 / (0.25 * max(1.0, size.mean()) + ridge + swap_penalty * 16)
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, ahead[feature], n) + bias, -50, 50)))
        error = (p - label) / n
        slope = np.bincount(feature, error[row], width) + ridge * ahead
        if change.size:
            shift = np.bincount(change_row, change * ahead[change_feature], n)
            slope += swap_penalty / swaps * np.bincount(change_feature, change * shift[change_row], width)
        new = ahead - rate_of_step * slope
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
        bias -= error.sum()
    return ToxicityModel(chosen, weights, bias)
