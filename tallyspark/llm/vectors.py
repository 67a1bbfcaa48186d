"""Exact top-k inner products by term-at-a-time accumulation.

Vectors are stored in blocks, by term (component).  For a block of queries and
a block of candidates, each term's postings are scattered, weighted, into a
dense array of scores; a partition selection keeps the best of every query, and
Spark merges the bests of all blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = 4096
_QUERIES = 512
_SPARSE = 0.5


def quantised(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, computed in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows of ``vec_id`` and integer ``vector`` in blocks sorted by id: ids, dimensions, components by term."""

    def pack(batches):
        for batch in batches:
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            lists = batch.column("vector")
            lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(lengths) - lengths
            order = np.argsort(ids, kind="stable")
            for a in range(0, ids.size, size):
                own = order[a:a + size]
                terms = np.zeros((int(lengths[own].max()), own.size), np.int64)
                for k in range(terms.shape[0]):
                    has = lengths[own] > k
                    terms[k, has] = flat[starts[own[has]] + k]
                narrow = np.abs(terms).max(initial=0) < 1 << 15
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([ids[own].astype("<i8").tobytes()]), "terms": pa.array([len(terms)], pa.int32()),
                    "weights": pa.array([terms.astype("<i2" if narrow else "<i8").tobytes()])})

    return rows.select("vec_id", "vector").mapInArrow(pack, "ids binary, terms int, weights binary")


def _unpack(ids: bytes, terms: int, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "<i8")
    kind = "<i2" if len(weights) == 2 * terms * ids.size else "<i8"
    return ids, np.frombuffer(weights, kind).reshape(terms, ids.size).astype(np.int64)


def _accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of every query against every candidate, one term after the other."""
    shared = min(len(queries), len(candidates))
    bound = sum(int(np.abs(queries[t]).max()) * int(np.abs(candidates[t]).max()) for t in range(shared))
    kind = np.int32 if bound < 1 << 31 else np.int64
    queries, candidates = queries.astype(kind), candidates.astype(kind)
    scores = np.zeros((queries.shape[1], candidates.shape[1]), kind)
    scratch = np.empty_like(scores)
    for t in range(shared):
        rows, postings = np.flatnonzero(queries[t]), np.flatnonzero(candidates[t])
        if rows.size * postings.size > _SPARSE * scores.size:
            np.multiply.outer(queries[t], candidates[t], out=scratch)
            scores += scratch
        elif rows.size and postings.size:
            scores[np.ix_(rows, postings)] += np.multiply.outer(queries[t, rows], candidates[t, postings])
    return scores


def top_products(vectors: DataFrame, queries: DataFrame, k: int, lanes: int | None = None) -> DataFrame:
    """Each query's ``k`` vectors of largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``; rows of the
    query's own id are no candidates, ties go to the smaller id, and missing
    trailing components count as 0.  Scores are exact below 2**63.  A query
    stored twice is asked once, a vector stored twice is two candidates.  Query
    blocks are copied to ``lanes`` groups of candidate blocks, never broadcast.
    """
    lanes = lanes or vectors.sparkSession.sparkContext.defaultParallelism
    asked = _blocks(queries.select("vec_id", "vector").distinct(), _QUERIES).select(
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
        F.col("ids").alias("q_ids"), F.col("terms").alias("q_terms"), F.col("weights").alias("q_weights"))
    stored = _blocks(vectors, _BLOCK).withColumn("lane", (F.abs(F.hash("ids")) % lanes).cast("int"))

    def score(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                own = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                q_ids, asked_terms = _unpack(own["q_ids"], own["q_terms"], own["q_weights"])
                ids, terms = _unpack(own["ids"], own["terms"], own["weights"])
                scores = _accumulate(asked_terms, terms).astype(np.int64)
                least = np.iinfo(np.int64).min
                at = np.searchsorted(ids, q_ids, "left"), np.searchsorted(ids, q_ids, "right")
                for i in np.flatnonzero(at[1] > at[0]):
                    scores[i, at[0][i]:at[1][i]] = least
                bits = int(ids.size).bit_length()
                fits = np.abs(np.where(scores == least, 0, scores)).max(initial=0) < 1 << (62 - bits)
                if fits:  # one number orders by score, then by id
                    keys = np.where(scores == least, least, (scores << bits) - np.arange(ids.size))
                    best = np.argpartition(-1 - keys, min(k, ids.size) - 1, axis=1)[:, :k]
                else:
                    best = np.argsort(-1 - scores, axis=1, kind="stable")[:, :k]
                row_of, best = np.repeat(np.arange(q_ids.size), best.shape[1]), best.ravel()
                real = scores[row_of, best] != least
                row_of, best = row_of[real], best[real]
                yield pa.RecordBatch.from_pydict({"query_id": q_ids[row_of], "vec_id": ids[best], "score": scores[row_of, best]})

    found = asked.join(stored, "lane").drop("lane").mapInArrow(score, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
