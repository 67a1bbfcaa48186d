"""Distributed numbering: positions equal a plain sort's row numbers for any
partitioning, with adaptive execution on or off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.ordering import global_positions, page_rows, top_rows


@pytest.mark.parametrize("partitions,adaptive", [(1, "true"), (7, "true"), (64, "true"), (64, "false")])
def test_global_positions_follow_the_order(spark, partitions, adaptive):
    old = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        df = spark.range(0, 50_000, numPartitions=11).select(
            (F.xxhash64("id") % 1000).alias("k"), F.col("id")
        )
        numbered = global_positions(df, [F.col("k").desc(), F.col("id").asc()])
        got = [(r.position, r.k, r.id) for r in numbered.orderBy("position").collect()]
        expected = sorted(((r.k, r.id) for r in df.collect()), key=lambda kv: (-kv[0], kv[1]))
        assert [p for p, _, _ in got] == list(range(1, 50_001))
        assert [(k, i) for _, k, i in got] == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.adaptive.enabled", old[1])


def test_top_rows_and_pages(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    top = [r.v for r in top_rows(df, [F.col("v").desc()], 5).orderBy("position").collect()]
    assert top == [999, 998, 997, 996, 995]
    page = page_rows(df, [F.col("v").asc()], 20, 10).orderBy("position").collect()
    assert [(r.position, r.v) for r in page] == [(21 + i, 20 + i) for i in range(10)]
