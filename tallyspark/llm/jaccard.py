"""Exact groups of near-copies: a Jaccard join over word shingles in metric space.

Two texts link when their shingle sets have a Jaccard similarity of at least
3/4, a distance of at most 1/4.  The join first brings together what could
link, then partitions each such cluster with pivots:

1. A set's shingles are put in one order for the whole corpus (very common
   ones last, else by hash).  Linked sets always share two shingles that are
   neighbours in both orders, within the first half of either.  Sets that share
   such a pair are in one cluster, so no link crosses clusters.
2. In a cluster, pivots create Voronoi regions: a set belongs to its nearest
   pivot's region and is copied to every region whose pivot is at most twice the
   link distance farther.  By the triangle inequality both ends of a link then
   meet in a region.  Regions are partitioned again until they are small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import write_table
from .arrays import distinct, mix, ngram_hashes, text_parts, word_hashes
from .components import KeyFilter, connected_components

WORDS = 5
_COMMON = 100_000
_LEAF = 64
_PIVOTS = 8


def _sets(column: pa.Array):
    """``(first row, end row, shingles, bounds, set key)`` for parts of a text column."""
    for first, end, data, offsets in text_parts(column):
        values, bounds = distinct(*ngram_hashes(*word_hashes(data, offsets), WORDS))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)))])[bounds]
        yield first, end, values, bounds, mix(np.diff(total) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _scan(batches):
    """A row for each text (its set's key and size) and for each shingle that is common in a part."""
    for batch in batches:
        ids = batch.column("doc_id")
        for first, end, values, bounds, keys in _sets(batch.column("text")):
            yield pa.RecordBatch.from_pydict({
                "common": pa.array([False] * (end - first), pa.bool_()), "doc_id": ids.slice(first, end - first).cast(pa.int64()),
                "key": keys, "n": np.diff(bounds).astype(np.int64)})
            shingle, count = np.unique(values, return_counts=True)
            often = count >= max(3, (end - first) // 1000)
            yield pa.RecordBatch.from_pydict({
                "common": pa.array([True] * int(often.sum()), pa.bool_()), "doc_id": pa.nulls(int(often.sum()), pa.int64()),
                "key": shingle[often].view(np.int64), "n": count[often].astype(np.int64)})


def _neighbour_pairs(common: np.ndarray):
    """For each distinct set of a task, the hashed pairs of neighbours in the first half of its order."""

    def emit(batches):
        seen: set[int] = set()
        for batch in batches:
            for _, _, values, bounds, keys in _sets(batch.column("text")):
                place = np.minimum(np.searchsorted(common, values), max(0, common.size - 1))
                late = common[place] == values if common.size else np.zeros(values.size, bool)
                row = np.repeat(np.arange(keys.size), np.diff(bounds))
                order = np.argsort(row * 2 + late, kind="stable")
                values = values[order]
                pairs = mix(values[:-1] * np.uint64(0x2545F4914F6CDD1D) + values[1:])
                size = np.diff(bounds)
                new = np.array([k not in seen and not seen.add(k) for k in keys.tolist()], bool)
                take = np.where(new, np.minimum(size - 1, size // 2 + 1), 0).clip(0)
                at = np.repeat(bounds[:-1] - (np.cumsum(take) - take), take) + np.arange(take.sum())
                yield pa.RecordBatch.from_pydict({"pair": pairs[at].view(np.int64), "key": np.repeat(keys, take)})

    return emit


def _active_sets(active: KeyFilter):
    def emit(batches):
        seen: set[int] = set()
        for batch in batches:
            for _, _, values, bounds, keys in _sets(batch.column("text")):
                rows = [i for i in np.flatnonzero(active.may_hold(keys)).tolist() if keys[i] not in seen and not seen.add(keys[i])]
                yield pa.RecordBatch.from_pydict({
                    "key": keys[rows], "shingles": pa.array([values[bounds[i]:bounds[i + 1]].tobytes() for i in rows], pa.binary())})

    return emit


class Cluster:
    """Shingle sets that may link, and the groups found so far."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([s.size for s in sets])
        self.codes, _ = pd.factorize(np.concatenate(sets))
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        self.parent = np.arange(len(sets))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, members: np.ndarray) -> None:
        """Find all links among ``members``."""
        if members.size < 2 or len({self.root(i) for i in members.tolist()}) == 1:
            return
        rows = np.repeat(np.arange(members.size), self.sizes[members])
        own = np.concatenate([self.codes[self.bounds[i]:self.bounds[i + 1]] for i in members.tolist()])
        order = np.argsort(own, kind="stable")
        postings, starts = rows[order], np.searchsorted(own[order], np.arange(own.max() + 2))
        sizes = self.sizes[members]

        def shared(i: int) -> np.ndarray:
            """How many shingles member ``i`` shares with each member; links are noted."""
            codes = self.codes[self.bounds[members[i]]:self.bounds[members[i] + 1]]
            count = starts[codes + 1] - starts[codes]
            at = np.repeat(starts[codes] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            both = np.bincount(postings[at], minlength=members.size)
            for j in np.flatnonzero(100 * both >= 75 * (sizes + sizes[i] - both)).tolist():
                a, b = self.root(members[i]), self.root(members[j])
                self.parent[max(a, b)] = min(a, b)
            return both

        if members.size > _LEAF:
            pivots = np.linspace(0, members.size - 1, _PIVOTS).astype(int)
            both = np.stack([shared(p) for p in pivots], axis=1)
            distance = 1 - both / (sizes[:, None] + sizes[pivots] - both)
            regions = distance <= distance.min(axis=1, keepdims=True) + 0.5 + 1e-9
            if regions.sum() < 2 * members.size:
                for region in regions.T:
                    self.join(members[region])
                return
        for i in range(members.size):
            shared(i)


def _cluster_links(table: pa.Table) -> pa.Table:
    keys = table["key"].to_numpy()
    cluster = Cluster([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()])
    cluster.join(np.arange(keys.size))
    roots = np.array([cluster.root(i) for i in range(keys.size)])
    return pa.table({"key": keys, "group": keys[roots]})


def near_copies(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents`` (``doc_id``, ``text``).

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A text of fewer than five words has its whole sequence as its one
    shingle; a null text or one without words has none and links with nothing.
    ``component_id`` is the smallest ``doc_id`` of the linked group.
    """
    spark, texts = documents.sparkSession, documents.select("text")
    scanned, _ = write_table(
        documents.select("doc_id", "text").mapInArrow(_scan, "common boolean, doc_id long, key long, n long"), spark, "shingle-sets")
    common = scanned.where("common").groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "key").limit(_COMMON)
    common = np.sort(np.array([r["key"] for r in common.select("key").collect()], np.int64).view(np.uint64))

    pairs = texts.mapInArrow(_neighbour_pairs(common), "pair long, key long")
    first = F.min("key").over(Window.partitionBy("pair"))
    edges = pairs.select(F.col("key").alias("a"), first.alias("b")).where("a <> b")
    clusters, _ = write_table(connected_components(edges), spark, "clusters")

    sets = texts.mapInArrow(_active_sets(KeyFilter(clusters, "node")), "key long, shingles binary").dropDuplicates(["key"])
    members = sets.join(clusters, F.col("key") == F.col("node")).select("component", "key", "shingles")
    groups = members.groupBy("component").applyInArrow(_cluster_links, "key long, group long").where("key <> group")

    rows = scanned.where("not common").join(groups, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("group", "key")).alias("group"))
    rows, _ = write_table(rows, spark, "grouped")
    smallest = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    return rows.join(smallest.where("n > 1"), "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
