"""Whole-table corpus jobs: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import write_table
from .codes import fit_codebooks
from .decontamination import benchmark_matches
from .jaccard import near_copies
from .language import fit_languages
from .licenses import license_notices
from .lines import repeated_lines
from .packing import pack_documents
from .passages import cut_passages, repeated_passages
from .periods import periodic_runs, strongest
from .sharding import shard_documents
from .sketches import sketch_groups
from .toxicity import fit_toxicity, labelled_sample
from .vectors import quantised, top_products, usable

SHARDS = 40
TOXIC_FROM = 0.3


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Documents that no model may learn from: a quarter of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    documents = read(spark, folder, "documents")
    profiles = fit_languages(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), profiles.identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from labels of those that are not held out."""
    documents = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(~held_out())
    model = fit_toxicity(labelled_sample(documents, labels, "toxic"))
    scored = documents.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the training windows."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read(spark, folder, "documents"), path, keep_ids=False)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = shard_documents(read(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of largest inner product for every twentieth vector."""
    embeddings = read(spark, folder, "embeddings").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    vectors = embeddings.select("vec_id", quantised(F.col("embedding"), 64).alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 20 = 0"), 20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and edits."""
    found = benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("matches"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice found in a document, with its place and Dice coefficient."""
    return read(spark, folder, "documents").select("doc_id", F.inline(license_notices(F.col("text"))))


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-copies, named by its smallest id."""
    return near_copies(read(spark, folder, "documents"))


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of every document repeat, nearly or exactly, an earlier line of the corpus."""
    return repeated_lines(read(spark, folder, "documents"))


def passage_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is passages of 200 bytes or more that repeat, and a digest of the rest."""
    found = repeated_passages(read(spark, folder, "documents"))
    cut = found.select("doc_id", cut_passages(F.col("text"), F.col("passages")).alias("cut"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every vector, with its error and that of all vectors of its label."""
    vectors = read(spark, folder, "embeddings").where(usable(F.col("embedding"))).select("vec_id", "label", F.col("embedding").alias("vector"))
    books = fit_codebooks(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    found = vectors.select("vec_id", "label", books.encode(F.col("vector")).alias("found")).where("found is not null")
    coded, _ = write_table(found.select("vec_id", "label", F.lower(F.hex("found.code")).alias("code"), "found.error"), spark, "vector-codes")
    labels, _ = write_table(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), spark, "label-errors")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def sketched_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of close copies, and whether it is the one to keep."""
    groups = sketch_groups(read(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def run_report(documents: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the strongest one, and digests of all runs and of the collapsed text."""
    found = documents.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    best = strongest(F.col("runs"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
