"""Balances and the daily collection series kept current as payments stream in.

Payments may arrive in any order, and back-dated payments are legal and
must count, so there is no watermark: the streaming aggregation keeps one
state row per sale (or per day) for good, in the RocksDB state store.
Delivery copies are dropped by payment id before they are counted.  Each
micro-batch's updated groups are joined to the static sales side and
written under the batch id once; a replayed batch already committed is
skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ledger import named_sales, settlement_status
from .common import latest_rows, use_rocksdb, versioned_writer

BALANCE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("collected", T.DecimalType(22, 2)),
    T.StructField("outstanding", T.DecimalType(23, 2)),
    T.StructField("payment_status", T.StringType()),
    T.StructField("payment_count", T.LongType()),
    T.StructField("last_paid_on", T.DateType()),
    T.StructField("last_mode", T.StringType()),
])

DAILY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("collected", T.DecimalType(22, 2)),
    T.StructField("payment_count", T.LongType()),
])


def _counted(payment_stream: DataFrame) -> DataFrame:
    return payment_stream.where(F.col("deleted_at").isNull()).dropDuplicates(["id"])


def balance_updates(payment_stream: DataFrame) -> DataFrame:
    """Streaming per-sale rollup of counted payments (update mode)."""
    return _counted(payment_stream).groupBy("sale_id").agg(
        F.sum("amount").alias("collected"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max("paid_on").alias("last_paid_on"),
        F.max_by("mode", F.struct("paid_on", "id")).alias("last_mode"),
    )


def start_balance_stream(spark: SparkSession, payment_stream: DataFrame, sales: DataFrame, products: DataFrame,
                         salespeople: DataFrame, out_dir: str):
    """A stream writer that keeps every ledger sale's balance current.

    Returns a function of the checkpoint folder giving the ``DataStreamWriter``.
    """
    use_rocksdb(spark)
    prices = named_sales(sales, products, salespeople).select(F.col("id").alias("_sid"), "sale_price")
    write = versioned_writer(out_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        joined = batch.join(prices, F.col("sale_id") == F.col("_sid"))
        write(joined.select(
            F.col("sale_id").alias("id"), "collected",
            (F.col("sale_price") - F.col("collected")).alias("outstanding"),
            settlement_status(F.col("collected"), F.col("sale_price")).alias("payment_status"),
            "payment_count", "last_paid_on", "last_mode",
        ), batch_id)

    updates = balance_updates(payment_stream)
    return lambda checkpoint: (
        updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    )


def current_balances(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_rows(spark, out_dir, ["id"], BALANCE_SCHEMA)


def start_daily_stream(spark: SparkSession, payment_stream: DataFrame, sales: DataFrame, products: DataFrame,
                       salespeople: DataFrame, out_dir: str):
    """A stream writer that keeps the daily collection series current."""
    use_rocksdb(spark)
    # The live sales grow with the data, so this stream-static join is left to
    # the planner rather than broadcast.
    ids = named_sales(sales, products, salespeople).select(F.col("id").alias("_sid"))
    counted = _counted(payment_stream).join(ids, F.col("sale_id") == F.col("_sid"))
    daily = counted.groupBy(F.col("paid_on").alias("date")).agg(
        F.sum("amount").alias("collected"), F.count(F.lit(1)).alias("payment_count")
    )
    write = versioned_writer(out_dir)
    return lambda checkpoint: (
        daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    )


def current_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_rows(spark, out_dir, ["date"], DAILY_SCHEMA)
