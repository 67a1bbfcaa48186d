"""Continuous intake: sale, payment, edit and delete requests applied as they arrive.

Each micro-batch is decided in ``seq`` order against the stored tables and all
that earlier batches led to, by the same rules as a run over a whole log, so it
does not matter how the requests fall into batches.  A batch writes its decisions
first, once under its id; its other outputs are read off them.  A batch replayed
after a stop finds its decisions and completes the outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import replay
from ..session import write_table
from ..sources.requests import read_requests
from .common import read_batches, use_rocksdb, write_batch


def decisions_before(spark: SparkSession, out_dir: str, batch_id: int | None = None) -> DataFrame:
    """Every decision of the batches below ``batch_id``, or of all."""
    return read_batches(spark, os.path.join(out_dir, "decisions"), replay.DECISIONS, batch_id).drop("batch_id")


def apply_batch(requests: DataFrame, sales: DataFrame, payments: DataFrame, products: DataFrame, salespeople: DataFrame,
                out_dir: str, batch_id: int) -> None:
    """Decide one micro-batch of raw requests and write all that it leads to.

    Requests delivered again, in this batch or a later one, are passed over.
    """
    spark = requests.sparkSession
    earlier = decisions_before(spark, out_dir, batch_id)
    new = read_requests(requests).where(F.col("kind").isin(*replay.KINDS)).join(earlier.select("seq"), "seq", "left_anti")
    new, _ = write_table(new, spark, "sale-requests")
    asked, _ = write_table(replay.sales_after(sales, earlier, replay.target_ids(new)), spark, "sales-asked-for")
    sales, payments = replay.sales_after(sales, earlier), replay.payments_after(payments, earlier)
    write_batch(replay.decide_in_order(new, sales, payments, replay.always(products), replay.always(salespeople), asked),
                os.path.join(out_dir, "decisions"), batch_id)
    decided = read_batches(spark, os.path.join(out_dir, "decisions"), replay.DECISIONS).where(F.col("batch_id") == batch_id)
    touched = decided.where("accepted").select("sale_id")
    outputs = {
        "course_sales": replay.sales_after(asked, decided, touched),
        "payments": decided.where("payment is not null").select("payment.*"),
        "sale_audit": replay.audit_rows(decided),
        "refused": decided.where("not accepted").select("seq", "received_at", "kind", "sale_id", "reason"),
    }
    for name, rows in outputs.items():
        write_batch(rows, os.path.join(out_dir, name), batch_id)


def start_intake_stream(spark: SparkSession, request_stream: DataFrame, sales: DataFrame, payments: DataFrame,
                        products: DataFrame, salespeople: DataFrame, out_dir: str):
    """A stream writer applying each micro-batch of requests in arrival order."""
    use_rocksdb(spark)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, sales, payments, products, salespeople, out_dir, batch_id)

    return lambda checkpoint: (
        request_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    )


def intake_outputs(decisions: DataFrame) -> DataFrame:
    """One row for each decision, new sale, new payment and changed field, with the request behind it."""
    def rows(frame: DataFrame, output: str, **columns) -> DataFrame:
        kinds = {"field": "string", "accepted": "boolean", "reason": "string", "new_id": "long", "amount": "decimal(12,2)",
                 "row_date": "date", "old_value": "string", "new_value": "string"}
        values = {"field": F.lit("")} | columns
        return frame.select("seq", F.lit(output).alias("output"), values["field"].alias("field"), "sale_id", *[
            values.get(n, F.lit(None)).cast(t).alias(n) for n, t in kinds.items() if n != "field"])

    sales, payments = decisions.where("sale is not null"), decisions.where("payment is not null")
    return (
        rows(decisions, "decision", accepted=F.col("accepted"), reason=F.col("reason"))
        .unionByName(rows(sales, "course_sales", new_id=F.col("sale.id"), amount=F.col("sale.sale_price"), row_date=F.col("sale.sale_date")))
        .unionByName(rows(payments, "payments", new_id=F.col("payment.id"), amount=F.col("payment.amount"), row_date=F.col("payment.paid_on")))
        .unionByName(rows(replay.audit_rows(decisions), "sale_audit", field=F.col("field"), old_value=F.col("old_value"), new_value=F.col("new_value")))
    )
