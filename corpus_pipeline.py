"""From raw documents to packed training windows, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run``
writes each one as Parquet to the shared folder and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.decontamination import benchmark_matches
from tallyspark.llm.jaccard import near_copies
from tallyspark.llm.lines import drop_repeated_lines
from tallyspark.llm.packing import pack_documents
from tallyspark.llm.queries import TOXIC_FROM, held_out, read
from tallyspark.llm.toxicity import fit_toxicity, labelled_sample
from tallyspark.session import write_table


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, does not reject."""
    labels = read(spark, sf_dir, "labels").where(~held_out())
    model = fit_toxicity(labelled_sample(read(spark, sf_dir, "documents"), labels, "toxic"))
    return docs.where(model.score(F.col("text")) < TOXIC_FROM)


def cut_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line of the corpus."""
    return drop_repeated_lines(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-copies; a row delivered twice stays once."""
    copies = near_copies(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).dropDuplicates()


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return benchmark_matches(rows, read(spark, sf_dir, "benchmark")).where(F.size("matches") == 0).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of the remaining documents, in pieces that fill windows of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", keep_civil),
    ("repeated lines", cut_lines),
    ("near-copies", keep_distinct),
    ("benchmark passages", keep_unleaked),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = write_table(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
