"""Connected components of an edge table, and a bounded filter for keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node's larger neighbours
    are tied to its smallest one, then so are its smaller neighbours.  Edges
    never multiply, each round is written to the shared folder, and no node's
    neighbours are gathered in one place.
    """
    spark, before = edges.sparkSession, None
    pairs, _ = write_table(edges.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), spark, "edges")
    while True:
        both = pairs.unionByName(pairs.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").selectExpr("b a", "m b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").selectExpr("b a", "m b")
        pairs, _ = write_table(smaller.unionByName(least.selectExpr("a", "m b")).distinct(), spark, "edges")
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return pairs.selectExpr("a node", "b component").unionByName(pairs.selectExpr("b node", "b component").distinct())


def _key_bits(bits: int):
    def emit(batches):
        held = np.zeros(1 << bits, bool)
        for batch in batches:
            held[batch.column("key").drop_null().to_numpy() & ((1 << bits) - 1)] = True
        blocks = np.packbits(held, bitorder="little").reshape(-1, 4096)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "bits": pa.array([block.tobytes() for block in blocks[used]], pa.binary())})

    return emit


class KeyFilter:
    """A bit for each hashed key: says "no" only for keys that are not in the table.

    Its size is fixed, whatever the number of keys; with very many keys it lets
    more through, and the join that follows decides.
    """

    BITS = 26

    def __init__(self, keys: DataFrame, column: str):
        rows = (
            keys.select(F.col(column).alias("key")).mapInArrow(_key_bits(self.BITS), "bucket int, bits binary")
            .groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits")).collect()
        )
        self.bits = np.zeros(1 << (self.BITS - 3), np.uint8)
        for bucket, bits in rows:
            own = np.frombuffer(bits, np.uint8)
            self.bits[bucket * 4096:bucket * 4096 + own.size] = own

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        at = keys.astype(np.uint64) & np.uint64((1 << self.BITS) - 1)
        return (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
