"""Groups of near-copies by HyperMinHash sketches of word shingles.

Two texts link when their shingle sets have a Jaccard similarity of at least
0.85.  A set's shingles are dealt by hash to registers; each register keeps the
smallest hash, as a count of leading zeros and ten bits after them.

1. Bands of neighbouring registers are compared.  Small sets have fewer and
   wider bands than differences allowed, so one band is always equal; of larger
   sets at the limit, fewer than one pair in ten million shares no band.
2. Every set of a band is compared with the band's first set: the registers give
   an estimate of the similarity, corrected for registers that are equal by
   chance, and the full sets decide about pairs that it does not rule out.
3. Where a band's sets are still in several groups, those outside its largest
   group are compared with all others, in blocks of bounded size.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import write_table
from .arrays import distinct, mix, ngram_hashes, text_parts, word_hashes
from .components import KeyFilter, connected_components

WORDS = 3
PERCENT = 85
REGISTERS = 96
_BITS = 52
_MANTISSA = 10
_BAND_COUNTS = np.array([2, 3, 4, 6, 8, 12, 16, 24])
#: A band with at most so many sets has them paired.
_FEW = 16
#: A block holds so many sets and shingles, or about twice as many.
_BLOCK, _BLOCK_SHINGLES = 1024, 1 << 20
_COLUMNS = 1024
#: Standard deviations by which an estimate may miss before a pair is ruled out.
_DOUBT = 6


def _sets(column: pa.Array):
    """``(shingles, bounds, key of each set, first row, end row)`` for parts of a text column."""
    for first, end, data, offsets in text_parts(column):
        values, bounds = distinct(*ngram_hashes(*word_hashes(data, offsets), WORDS))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0xA24BAED4963EE407)))])[bounds]
        yield values, bounds, mix(np.diff(total) + np.diff(bounds).astype(np.uint64)).view(np.int64), first, end


def registers(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``REGISTERS`` numbers of 16 bits for each set of 64-bit hashes; 0 for a register without any."""
    rows = bounds.size - 1
    own = ((values >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    least = np.full(rows * REGISTERS, 1 << _BITS, np.int64)
    cell = np.repeat(np.arange(rows), np.diff(bounds)) * REGISTERS + own.astype(np.int64)
    np.minimum.at(least, cell, (mix(values) >> np.uint64(64 - _BITS)).astype(np.int64))
    length = np.frexp(least.astype(float))[1].astype(np.int64)
    after = (least << (_BITS + 1 - length)) & ((1 << _BITS) - 1)
    packed = ((_BITS - length) << _MANTISSA | after >> (_BITS - _MANTISSA)) + 1
    return np.where(least == 1 << _BITS, 0, packed).astype("<u2").reshape(rows, REGISTERS)


def _sketch(batches):
    for batch in batches:
        for values, bounds, keys, first, end in _sets(batch.column("text")):
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(first, end - first).cast(pa.int64()), "key": keys,
                "n_shingles": np.diff(bounds).astype(np.int64),
                "registers": pa.array([row.tobytes() for row in registers(values, bounds)], pa.binary())})


def _new(keys: np.ndarray, seen: set[int]) -> np.ndarray:
    return np.array([k not in seen and not seen.add(k) for k in keys.tolist()], bool)


def _band_count(smallest: np.ndarray) -> np.ndarray:
    """How many bands two linked sets are compared in, if the smaller one has ``smallest`` shingles; 0 if they must be equal.

    They differ in at most ``edits`` shingles, so of more bands than that one is equal.
    """
    edits = smallest * (100 - PERCENT) // PERCENT
    return np.where(edits > 0, _BAND_COUNTS[np.minimum(np.searchsorted(_BAND_COUNTS, edits, "right"), _BAND_COUNTS.size - 1)], 0)


def _bands(batches):
    """The hashed bands of every distinct set of a task."""
    seen: set[int] = set()
    for batch in batches:
        keys, size = batch.column("key").to_numpy(), batch.column("n_shingles").to_numpy()
        new = np.flatnonzero(_new(keys, seen))
        if not new.size:
            continue
        keys, size = keys[new], size[new]
        rows = np.frombuffer(b"".join(batch.column("registers").take(pa.array(new)).to_pylist()), "<u2").reshape(-1, REGISTERS)
        place = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(16)
        mixed = np.where(rows > 0, mix(rows + place + np.uint64(1)), np.uint64(0))
        own, partner = _band_count(size), _band_count(-(-size * PERCENT // 100))
        for count in _BAND_COUNTS.tolist():
            at = np.flatnonzero((own == count) | (partner == count))
            bands = mixed[at].reshape(at.size, count, REGISTERS // count).sum(axis=2)
            used = bands > 0
            yield pa.RecordBatch.from_pydict({
                "band": mix(bands + np.uint64(count))[used].view(np.int64), "key": np.repeat(keys[at], count).reshape(at.size, count)[used]})


@cache
def _chance(log_size: int) -> float:
    """The probability that a register of two sets of ``2**log_size`` shingles without a common one is equal."""
    edges = np.concatenate([[0.0], np.ldexp(1 + np.arange(1 << _MANTISSA) / (1 << _MANTISSA), -np.arange(_BITS, 0, -1)[:, None]).ravel(), [1.0]])
    return float((np.diff(-np.exp(-(2.0 ** log_size) / REGISTERS * edges)) ** 2).sum())


def estimated_similarity(a: np.ndarray, b: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity by registers (last axis), less the matches expected by chance, and how many registers count."""
    used = ((a | b) > 0).sum(axis=-1)
    equal = ((a == b) & (a > 0)).sum(axis=-1)
    logs = np.log2(np.maximum(size, 1)).round().astype(int)
    classes, kind = np.unique(logs, return_inverse=True)
    by_chance = np.array([_chance(int(k)) for k in classes])[kind].reshape(logs.shape)
    return (equal - used * by_chance) / np.maximum(used, 1), used


def _may_link(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray) -> np.ndarray:
    limit = PERCENT / 100
    similarity, used = estimated_similarity(a, b, np.maximum(a_size, b_size))
    near = similarity >= limit - _DOUBT * np.sqrt(limit * (1 - limit) / np.maximum(used, 1))
    return near & (100 * np.minimum(a_size, b_size) >= PERCENT * np.maximum(a_size, b_size))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, REGISTERS)


def _promising(batches):
    for batch in batches:
        near = _may_link(*(_matrix(batch.column(c)) for c in ("a_registers", "b_registers")), *(batch.column(c).to_numpy() for c in ("a_n", "b_n")))
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _linked(batches):
    for batch in batches:
        links = []
        for a, b in zip(batch.column("a_shingles").to_pylist(), batch.column("b_shingles").to_pylist()):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = np.intersect1d(a, b, assume_unique=True).size
            links.append(100 * both >= PERCENT * (a.size + b.size - both))
        yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))


def _with_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key`` and ``shingles`` of the sets that ``wanted`` (``key``) names, and of a few others."""
    chosen = KeyFilter(wanted, "key")

    def emit(batches):
        seen: set[int] = set()
        for batch in batches:
            for values, bounds, keys, _, _ in _sets(batch.column("text")):
                rows = np.flatnonzero(chosen.may_hold(keys))
                rows = rows[_new(keys[rows], seen)]
                yield pa.RecordBatch.from_pydict({
                    "key": keys[rows], "shingles": pa.array([values[bounds[i]:bounds[i + 1]].tobytes() for i in rows], pa.binary())})

    return documents.select("text").mapInArrow(emit, "key long, shingles binary").dropDuplicates(["key"])


def _pair(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with every column of ``rows`` (``key``, ...) for both ends."""
    for end in "ab":
        pairs = pairs.join(rows.select([F.col(c).alias(end if c == "key" else f"{end}_{c}") for c in rows.columns]), end)
    return pairs


def _shared(sets: list[np.ndarray], probes: np.ndarray) -> np.ndarray:
    """How many shingles each probe shares with each set, by products of 0/1 matrices over some shingles at a time."""
    codes, _ = pd.factorize(np.concatenate(sets))
    row = np.repeat(np.arange(len(sets)), [s.size for s in sets])
    often = np.bincount(codes)[codes] > 1
    codes, kinds = pd.factorize(codes[often])
    order = np.argsort(codes, kind="stable")
    codes, row = codes[order], row[often][order]
    both = np.zeros((probes.size, len(sets)), np.float32)
    for start in range(0, len(kinds), _COLUMNS):
        own = slice(*np.searchsorted(codes, [start, start + _COLUMNS]))
        matrix = np.zeros((len(sets), _COLUMNS), np.float32)
        matrix[row[own], codes[own] - start] = 1
        both += matrix[probes] @ matrix.T
    return both.astype(np.int64)


def _block_links(table: pa.Table) -> pa.Table:
    """Groups that a link joins, among the sets of one block: each probe against all others."""
    group = table["group"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    size = np.array([s.size for s in sets])
    probes = np.flatnonzero(table["probe"].to_numpy())
    both = _shared(sets, probes)
    linked = (100 * both >= PERCENT * (size[probes][:, None] + size - both)) & (group[probes][:, None] != group)
    i, j = np.nonzero(linked)
    root: dict[int, int] = {}

    def find(g: int) -> int:
        while root.get(g, g) != g:
            g = root[g]
        return g

    for a, b in np.unique(np.stack([group[probes[i]], group[j]], axis=1), axis=0).tolist():
        a, b = find(a), find(b)
        if a != b:
            root[max(a, b)] = min(a, b)
    return pa.table({"a": pa.array(list(root), pa.int64()), "b": pa.array(list(root.values()), pa.int64())})


def _links(documents: DataFrame, pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those ``pairs`` of set keys (``a``, ``b``) that link: by sketches first, then by full sets."""
    spark = documents.sparkSession
    near, _ = write_table(_pair(pairs, sketches).mapInArrow(_promising, "a long, b long"), spark, "promising-pairs")
    sets, _ = write_table(_with_sets(documents, near.selectExpr("a key").unionByName(near.selectExpr("b key"))), spark, "shingle-sets")
    return _pair(near, sets).mapInArrow(_linked, "a long, b long")


def _links_across(documents: DataFrame, sketches: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """Links that join groups, in bands whose sets are in several groups.

    Few sets are paired; of many, those outside the band's largest group meet
    all others in a grid of blocks.
    """
    spark = documents.sparkSession
    members = members.join(groups.withColumnRenamed("node", "key"), "key", "left").select("band", "key", F.coalesce("component", "key").alias("group"))
    members = members.join(sketches.select("key", "n"), "key")
    counts = members.groupBy("band", "group").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("n"))
    split = counts.groupBy("band").agg(
        F.sum("sets").alias("sets"), F.sum("n").alias("size"), F.max(F.struct("sets", "group", "n")).alias("most")).where("most.sets < sets")
    blocks = F.ceil(F.greatest(F.col("sets") / _BLOCK, F.col("size") / _BLOCK_SHINGLES)).cast("int")
    outside = F.ceil(F.greatest((F.col("sets") - F.col("most.sets")) / _BLOCK, (F.col("size") - F.col("most.n")) / _BLOCK_SHINGLES)).cast("int")
    split, _ = write_table(split.select("band", "sets", F.col("most.group").alias("largest"), blocks.alias("columns"), outside.alias("rows")), spark, "split-bands")
    members, _ = write_table(members.drop("n").join(split, "band"), spark, "split-members")

    few = members.where(F.col("sets") <= _FEW).groupBy("band").agg(F.collect_list(F.struct("key", "group")).alias("sets"))
    pairs = few.select(F.explode(F.expr(
        "flatten(transform(sets, x -> transform(filter(sets, y -> y.`group` > x.`group`), y -> struct(x.key a, y.key b))))")).alias("pair"))
    paired = _links(documents, pairs.select("pair.*").distinct(), sketches)

    def own(count: str) -> Column:
        return F.expr(f"int(pmod(xxhash64(key), {count}))")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    many = members.where(F.col("sets") > _FEW)
    probes = many.where("`group` <> largest").select("band", own("rows").alias("row"), each("columns").alias("column"), "key", "group", F.lit(True).alias("probe"))
    others = many.select("band", each("rows").alias("row"), own("columns").alias("column"), "key", "group", F.lit(False).alias("probe"))
    placed = probes.unionByName(others).join(_with_sets(documents, many), "key").select("band", "row", "column", "group", "probe", "shingles")
    return paired.unionByName(placed.groupBy("band", "row", "column").applyInArrow(_block_links, "a long, b long"))


def sketch_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents`` (``doc_id``, ``text``).

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case; a text's set holds its distinct runs of three words.  A text of one or
    two words has its whole sequence as its one shingle; a null text or one
    without words has none and links with nothing.  ``component_id`` is the
    smallest ``doc_id`` of the linked group; rows that repeat an id each get a
    row.  Sets are compared as 64-bit hashes.
    """
    spark = documents.sparkSession
    sketched, _ = write_table(
        documents.select("doc_id", "text").mapInArrow(_sketch, "doc_id long, key long, n_shingles long, registers binary"), spark, "sketches")
    bands = sketched.select("key", "n_shingles", "registers").mapInArrow(_bands, "band long, key long")
    met, _ = write_table(
        bands.groupBy("band").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first <> last").drop("last"), spark, "shared-bands")
    members, _ = write_table(bands.join(met, "band").distinct(), spark, "band-members")

    pairs = members.where("key <> first").select(F.col("key").alias("a"), F.col("first").alias("b")).distinct()
    sketches = sketched.join(members.select("key").distinct(), "key", "left_semi").select("key", F.col("n_shingles").alias("n"), "registers").dropDuplicates(["key"])
    sketches, _ = write_table(sketches, spark, "met-sketches")
    groups, _ = write_table(connected_components(_links(documents, pairs, sketches)), spark, "groups")
    across, _ = write_table(_links_across(documents, sketches, members, groups), spark, "links-across")
    if not across.isEmpty():
        groups, _ = write_table(connected_components(groups.selectExpr("node a", "component b").unionByName(across)), spark, "groups")
    groups = groups.select(F.col("node").alias("key"), F.col("component").alias("group"))
    rows, _ = write_table(
        sketched.select("doc_id", "n_shingles", "key").join(groups, "key", "left").select(
            "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("group", "key")).alias("group")), spark, "grouped")
    named, _ = write_table(
        rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n")).where("n > 1"), spark, "group-names")
    return rows.join(named, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
