"""Numbered sorted output without a single-task sort.

``top_rows`` numbers the first ``k`` rows of an order: Spark plans a
per-partition top-k and merges only ``k`` rows per partition.  Without a cap,
``global_positions`` numbers every row: the rows are range-partitioned and
sorted by Spark, each row takes a position inside its partition, and the
partition offsets come from a per-partition count (one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with 1-based positions in ``order``; the order must be total."""
    spark = SparkSession.getActiveSession() or df.sparkSession
    checkpoint_root(spark)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _INDEX_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_offset") + index + 1).cast("long"))
        .drop("_mid", "_part", "_offset")
    )


def top_rows(df: DataFrame, order: list[Column], k: int | None, name: str = "position") -> DataFrame:
    """The first ``k`` rows of ``order`` numbered from 1; every row when ``k`` is None."""
    if k is None:
        return global_positions(df, order, name)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def page_rows(df: DataFrame, order: list[Column], offset: int, limit: int, name: str = "position") -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` of ``order``, with their positions."""
    head = df.orderBy(*order).offset(offset).limit(limit) if offset else df.orderBy(*order).limit(limit)
    return head.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + offset).cast("long"))
