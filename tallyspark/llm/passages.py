"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes belongs to the smallest hash among the short
grams inside it, so equal strings always belong to the same one.  Consecutive
strings of the same smallest hash form a run.  Repeats are found by refining:

1. A run whose smallest hash is found once in the corpus is unique: most of the
   corpus stops here.
2. A run that occurs again as a whole is a repeat as a whole.
3. The other runs are compared with all runs of their smallest hash, string by
   string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import write_table
from .arrays import hash_spans, mix, text_parts
from .components import KeyFilter

LENGTH = 200
_GRAM = 32
_PART_BYTES = 2 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The smallest (or largest) of every ``width`` consecutive values, by block-wise running bests."""
    size = values.size - width + 1
    blocks = np.resize(values, (-(-values.size // width), width))
    ahead = best.accumulate(blocks, axis=1).ravel()
    back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:size], ahead[width - 1:width - 1 + size])


def _runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Of each run: row, first start, end of the last string, smallest hash, own hash, and whether that smallest hash comes twice."""
    empty = np.zeros(0, np.int64)
    size = data.size - length + 1
    if size <= 0:
        return (empty,) * 5 + (empty.astype(bool),)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((data.size - 7,), "<u8", buffer=padded, strides=(1,))
    grams = np.zeros(data.size - _GRAM + 1, np.uint64)
    for k in range(0, _GRAM, 8):
        grams = (grams ^ eights[k:k + grams.size]) * _STEP
        grams ^= grams >> np.uint64(32)
    width = length - _GRAM + 1
    least = _sliding(grams, width, np.minimum)
    # a smallest gram that comes twice: its strings may repeat within one run
    margin = np.zeros(width - 1, np.uint64)
    chosen = grams[grams == _sliding(np.concatenate([margin, least, margin]), width, np.maximum)]
    value, times = np.unique(chosen, return_counts=True)
    inside = np.zeros(data.size + 1, np.int32)
    has = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][has], 1)
    np.add.at(inside, offsets[1:][has] - length + 1, -1)
    inside = np.cumsum(inside[:size]).astype(bool)
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    new[offsets[:-1][has]] = True
    start = np.flatnonzero(new)
    last = inside.copy()
    last[:-1] &= new[1:] | ~inside[1:]
    end = np.flatnonzero(last) + length
    return (np.searchsorted(offsets, start, "right") - 1, start, end, least[start].view(np.int64),
            hash_spans(data, start, end).view(np.int64), np.isin(least[start], value[times > 1]))


def _new_texts(batches, length: int):
    """Runs of the texts that a task has not seen before, with the texts' keys."""
    seen: set[int] = set()
    for batch in batches:
        for first, end, data, offsets in text_parts(batch.column("text"), _PART_BYTES):
            texts = batch.column("text_key").slice(first, end - first).to_numpy(zero_copy_only=False)
            fresh = np.array([t not in seen and not seen.add(t) for t in texts.tolist()], bool)
            row, *runs = _runs(data, offsets, length)
            keep = fresh[row]
            start, stop, least, own, inner = (x[keep] for x in runs)
            yield data, texts[row[keep]], start, stop, start - offsets[row[keep]], least, own, inner


def _scan(length: int):
    def emit(batches):
        for _, texts, start, stop, place, least, own, inner in _new_texts(batches, length):
            yield pa.RecordBatch.from_pydict({
                "least": least, "own": own, "text_key": texts, "start": place, "size": (stop - start).astype(np.int32), "inner": inner})

    return emit


def _contexts(unsettled: KeyFilter, length: int):
    def emit(batches):
        seen: set[int] = set()
        for data, texts, start, stop, place, least, own, _ in _new_texts(batches, length):
            at = [i for i in np.flatnonzero(unsettled.may_hold(least)).tolist() if own[i] not in seen and not seen.add(own[i])]
            raw = data.tobytes()
            yield pa.RecordBatch.from_pydict({
                "least": least[at], "text_key": texts[at], "start": place[at],
                "bytes": pa.array([raw[a:b] for a, b in zip(start[at].tolist(), stop[at].tolist())], pa.binary())})

    return emit


def _repeats(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Maximal stretches of strings that occur at least twice in ``rows``."""
    sizes = np.array([len(x) for x in rows["bytes"].to_pylist()], np.int64)
    data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
    power = np.cumprod(np.full(data.size + 1, _STEP, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * power[:-1])])
    back = np.cumprod(np.full(data.size + 1, _BACK, np.uint64))
    count = sizes - length + 1
    offset = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(sizes.size), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = offset[row] + place
    strings = (sums[at + length] - sums[at]) * back[at]
    order = np.argsort(strings)
    same = strings[order[1:]] == strings[order[:-1]]
    again = np.zeros(strings.size, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edge = again.copy()
    edge[1:] &= ~again[:-1] | (place[1:] == 0)
    last = again.copy()
    last[:-1] &= ~again[1:] | (place[1:] == 0)
    first, final = np.flatnonzero(edge), np.flatnonzero(last)
    owner = row[first]
    start = rows["start"].to_numpy()[owner] + place[first]
    return pa.RecordBatch.from_pydict({
        "text_key": rows["text_key"].to_numpy()[owner], "start": start, "size": (place[final] - place[first] + length).astype(np.int32)})


def _refine(length: int):
    def emit(batches):
        held: pa.Table | None = None  # rows of a smallest hash that may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            least = table["least"].to_numpy()
            cut = int(np.searchsorted(least, least[-1])) if least.size else 0
            if cut:
                yield _repeats(table.slice(0, cut), length)
            held = table.slice(cut)
        if held is not None and held.num_rows:
            yield _repeats(held, length)

    return emit


def repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` with ``passages``: the byte ranges (``start``, ``size``) that repeat, by text.

    A byte repeats if a string of ``length`` bytes around it starts anywhere
    else too, in the same text or another; a null text is empty.  Ranges may
    overlap.  The text of a repeated row is one range.  A column ``passages`` of
    the input is replaced.
    """
    spark = documents.sparkSession
    kept = [F.col(f"row.`{name}`") for name in documents.columns if name != "passages"]
    keyed = documents.select(F.struct("*").alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    texts = documents.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), F.col("text")).where(F.octet_length("text") >= length)
    runs = texts.mapInArrow(_scan(length), "least long, own long, text_key long, start long, size int, inner boolean")
    of_hash, of_run = Window.partitionBy("least"), Window.partitionBy("least", "own")
    runs = runs.withColumns({"runs": F.count(F.lit(1)).over(of_hash), "same": F.count(F.lit(1)).over(of_run)}).where("runs > 1 or inner")
    runs, _ = write_table(runs, spark, "runs")

    unsettled = KeyFilter(runs.where("same = 1").select("least").distinct(), "least")
    contexts = texts.mapInArrow(_contexts(unsettled, length), "least long, text_key long, start long, bytes binary")
    refined = contexts.repartition("least").sortWithinPartitions("least").mapInArrow(_refine(length), "text_key long, start long, size int")

    copies = texts.groupBy("text_key").agg(F.count(F.lit(1)).alias("n"), F.first(F.octet_length("text")).alias("size")).where("n > 1")
    found = (
        runs.where("same > 1").select("text_key", "start", "size").unionByName(refined)
        .unionByName(copies.select("text_key", F.lit(0).cast("long").alias("start"), F.col("size").cast("int")))
        .groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("start", "size"))).alias("passages"))
    )
    found, _ = write_table(found, spark, "passages")
    return keyed.join(found, "text_key", "left").select(*kept, "passages")


def cut_passages(text: Column, passages: Column) -> Column:
    """``n_bytes`` of a text, ``n_removed`` of them in ``n_spans`` separate stretches, and the ``kept`` bytes."""

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut_ranges(texts: pa.Array, passages: pa.Array) -> pa.Array:
        rows = []
        for text, ranges in zip(texts.cast(pa.large_binary()).to_pylist(), passages.to_pylist()):
            text, kept, end, removed, spans = text or b"", [], 0, 0, 0
            for found in ranges or ():
                start, stop = found["start"], found["start"] + found["size"]
                if start > end or not spans:
                    kept.append(text[end:start])
                    spans += 1
                    end = start
                removed += max(0, stop - end)
                end = max(end, stop)
            rows.append({"n_bytes": len(text), "n_removed": removed, "n_spans": spans, "kept": b"".join([*kept, text[end:]])})
        kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
        return pa.array(rows, kind)

    return cut_ranges(text, passages)
