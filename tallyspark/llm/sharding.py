"""Sharding by histogram sort: shards of equal bytes after a single exchange.

Documents are ordered by a hash of their text and then by id.  The cut points
of that order are found by counting the exact bytes below candidate keys in all
partitions at once, and refining only the intervals that hold a cut, digit by
digit, until every cut is close enough to its target.  The documents themselves
then move once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import write_table

_TOP = 1 << 63
_PROBES = 1 << 18  # candidate boundaries counted in one round, for all cuts together


def _unsigned_digit(key: Column, shift: int) -> Column:
    """The leading ``64 - shift`` bits of a signed key, so that digits sort as keys do."""
    return F.shiftright(key, shift)


def find_cuts(keys: DataFrame, targets: np.ndarray, whole_group: float) -> list[tuple[int, int, int, int]]:
    """For each rising target, the cut ``(hash, id, bytes below, rows below)`` nearest to it.

    ``keys`` has ``hash``, ``id`` and ``size``.  A group of equal hashes stays
    on one side of a cut unless it is larger than ``whole_group`` bytes.
    """
    cuts: list = [None] * len(targets)
    # an open interval: (hash if it is fixed, digits so far) -> bytes below, rows below, targets inside
    open_at = {(None, None): (0, 0, list(range(len(targets))))}
    shift = 64
    while open_at:
        in_groups = next(iter(open_at))[0] is not None
        step = int(np.clip(np.log2(_PROBES / len(open_at)), 1, 12))
        last, shift = shift, max(0, shift - step)
        digit = _unsigned_digit(F.col("id" if in_groups else "hash"), shift)
        rows = keys.withColumn("digit", digit)
        rows = rows.withColumn("above", F.shiftright("digit", last - shift) if last < 64 else F.lit(0).cast("long"))
        if not in_groups:
            rows = rows.withColumn("hash", F.lit(0).cast("long"))
        if last < 64 or in_groups:
            wanted = keys.sparkSession.createDataFrame(
                [(h or 0, above or 0) for h, above in open_at], "hash long, above long")
            rows = rows.join(F.broadcast(wanted), ["hash", "above"], "left_semi")
        counted = rows.groupBy("hash", "above", "digit").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        found: dict = {}
        for h, above, d, size, n in counted.orderBy("hash", "above", "digit").collect():
            found.setdefault((h if in_groups else None, above if last < 64 else None), []).append((d, size, n))
        deeper: dict = {}
        for at, (below, rows_below, inside) in open_at.items():
            bins = found.get(at, [])
            ends = below + np.cumsum([b[1] for b in bins])
            row_ends = rows_below + np.cumsum([b[2] for b in bins])
            for t in inside:
                i = min(int(np.searchsorted(ends, targets[t])), len(bins) - 1)
                d, size, n = bins[i]
                start, row_start = int(ends[i]) - size, int(row_ends[i]) - n
                if shift == 0 or n == 1:
                    if not in_groups and shift == 0 and size > whole_group and n > 1:
                        deeper.setdefault((d, None), (start, row_start, []))[2].append(t)
                        continue
                    up = ends[i] - targets[t] < targets[t] - start
                    key = (d << shift) + (1 << shift) * bool(up)
                    cut = (at[0], key) if in_groups else (key, -_TOP)
                    cuts[t] = (*cut, int(ends[i]) if up else start, int(row_ends[i]) if up else row_start)
                else:
                    deeper.setdefault((at[0], d), (start, row_start, []))[2].append(t)
        # groups that must be split wait until all hashes are settled, then restart on ids
        waiting = {k: v for k, v in deeper.items() if k[1] is None}
        open_at = {k: v for k, v in deeper.items() if k[1] is not None}
        if waiting and not open_at:
            open_at, shift = waiting, 64
    return cuts


def _range_of(hashes: Column, ids: Column, cuts: list[tuple]) -> Column:
    """How many cuts lie at or below a key."""
    cut_hash = np.array([min(c[0], _TOP - 1) for c in cuts], np.int64)
    cut_id = np.array([min(c[1], _TOP - 1) for c in cuts], np.int64)

    @F.arrow_udf("int")
    def key_range(hashes: pa.Array, ids: pa.Array) -> pa.Array:
        h, d = hashes.to_numpy(zero_copy_only=False), ids.to_numpy(zero_copy_only=False)
        low, high = np.searchsorted(cut_hash, h, "left"), np.searchsorted(cut_hash, h, "right")
        split = np.flatnonzero(high > low)
        for value in np.unique(low[split]):
            own = split[low[split] == value]
            low[own] += np.searchsorted(cut_id[value:high[own[0]]], d[own], "right")
        return pa.array(low.astype(np.int32))

    return key_range(hashes, ids)


def shard_documents(documents: DataFrame, shards: int, range_bytes: int = 128 << 20, group_share: float = 0.05) -> DataFrame:
    """``documents`` with ``size``, ``shard`` and ``slot``, in shards of nearly equal bytes.

    ``size`` is the text's UTF-8 bytes (0 if null) plus 16.  Equal texts share
    a shard unless together they exceed ``group_share`` of one.  Slots count
    from 0 without gaps; they are numbered in ranges of about ``range_bytes``,
    so no task sorts a whole shard.  Columns of these names are replaced.
    Rows equal in text and id stay together.
    """
    keyed = documents.withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16,
        "_hash": F.xxhash64("text"), "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-_TOP))})
    keys, _ = write_table(keyed.select(F.col("_hash").alias("hash"), F.col("_id").alias("id"), "size"), documents.sparkSession, "keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    if not total:
        return keyed.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).drop("_hash", "_id")
    finer = max(1, -(-total // (shards * range_bytes)))
    ends = find_cuts(keys, total / shards * np.arange(1, shards), total / shards * group_share)
    inner = find_cuts(keys, total / shards / finer * np.arange(1, shards * finer), 0) if finer > 1 else []
    cuts = sorted({*ends, *inner})
    first_rows = np.array([0, *(c[3] for c in cuts)])
    shard_of = np.concatenate([[0], np.searchsorted(np.array([e[3] for e in ends]), first_rows[1:], "right")])
    shard_start = np.array([0, *(e[3] for e in ends)])[shard_of]
    ranges = documents.sparkSession.createDataFrame(
        [(i, int(s), int(a - b)) for i, (s, a, b) in enumerate(zip(shard_of, first_rows, shard_start))],
        "_range int, shard int, _before long")
    placed = keyed.drop("shard", "slot").withColumn("_range", _range_of(F.col("_hash"), F.col("_id"), cuts))
    order = Window.partitionBy("_range").orderBy("_hash", "_id")
    return (
        placed.withColumn("slot", F.row_number().over(order).cast("long") - 1)
        .join(F.broadcast(ranges), "_range").withColumn("slot", F.col("slot") + F.col("_before"))
        .drop("_range", "_before", "_hash", "_id")
    )
