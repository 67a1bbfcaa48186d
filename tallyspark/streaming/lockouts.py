"""Sign-in lockouts over a stream of attempts.

Attempts arrive up to 90 minutes after their event time.  The watermark stays
91 minutes behind the latest attempt seen; one arriving with a time before an
earlier batch's watermark is dropped as late, not labelled.  Each micro-batch
labels the attempts that its watermark has passed: no later arrival can then
precede them, so every attempt is labelled exactly once, in (time, attempt id)
order, with the same rules and the same spread over tasks as the batch job.

A batch writes three kinds of rows: labelled attempts, attempts that still wait
for the watermark, and the failure buckets that may count against a later
attempt.  The next batch goes on from the last two, which cover no more than
the latest 101 minutes.  Writing an end-of-input marker (``close_input``) moves the
watermark past everything, releasing the last waiting attempts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.lockouts import LABEL_SCHEMA, WINDOW_MICROS, LockoutState, with_islands
from ..schemas import LOGIN_ATTEMPTS
from ..sources import fs
from .common import read_batches, write_batch

# Attempts arrive at most 90 minutes late; the watermark waits a little longer.
LATENESS_MICROS = 91 * 60 * 1_000_000

# The end-of-input marker: an attempt far in the future from a reserved address.
MARKER_IP = "\u0000end-of-input"
MARKER_TS = dt.datetime(2200, 1, 1)

# Attempts have no failures, and a label once they have passed the watermark.  A failure bucket has its number
# of failures, the time of the first one, and the account key as username, null for the IP's own bucket.
STEP_SCHEMA = T.StructType([*LOGIN_ATTEMPTS.fields, T.StructField("failures", T.LongType()), T.StructField("label", T.StringType())])


def _label_until(watermark: int):
    """Label partitions sorted by (ip, island, time, attempt id), and give the buckets still in force at the watermark."""

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, current, columns = LockoutState(), (None, None), ["attempt_id", "_us", "ip", "username", "failures"]

        def kept() -> list[tuple]:
            return [(0, first, current[0], key, count) for key, first, count in state.since(watermark - WINDOW_MICROS)]

        for pdf in batches:
            labels, buckets = [], []
            names = pdf["username"].astype(object).where(pdf["username"].notna(), None)
            for ip, island, us, name, has_password, ok, failures in zip(
                pdf["ip"], pdf["_island"], pdf["_us"], names, pdf["has_password"], pdf["credentials_ok"], pdf["failures"]
            ):
                if (ip, island) != current:
                    buckets += kept()
                    state, current = LockoutState(), (ip, island)
                if failures:
                    state.restore(name, us, failures)
                    labels.append(None)
                else:
                    labels.append(state.step(us, name, bool(has_password), bool(ok)))
            yield pdf[columns].assign(username=None, label=labels)[pdf["failures"] == 0]
            yield pd.DataFrame(buckets, columns=columns).assign(label=None)
        yield pd.DataFrame(kept(), columns=columns).assign(label=None)

    return label


def label_step(arrived: DataFrame, before: DataFrame) -> DataFrame:
    """One micro-batch: the rows (``STEP_SCHEMA``) that follow from the attempts that arrived and the rows of the batch before."""
    open_rows = before.where("label is null").select(*LOGIN_ATTEMPTS.names, "failures")
    waiting, buckets = open_rows.where("failures = 0"), open_rows.where("failures > 0")
    us = F.unix_micros("ts")
    # The latest attempt seen always waits, so the waiting ones tell the last watermark.
    seen, latest = (rows.agg(F.max(us)).first()[0] or 0 for rows in (waiting, arrived))
    watermark = max(seen, latest) - LATENESS_MICROS
    in_time = arrived.where(us >= seen - LATENESS_MICROS).select(*LOGIN_ATTEMPTS.names, F.lit(0).cast("long").alias("failures"))
    attempts = waiting.unionByName(in_time).dropDuplicates(["attempt_id"])
    # A bucket stands in the timeline at its first failure, before all attempts that have no label yet.
    due = with_islands(attempts.where(us < watermark).unionByName(buckets))
    ordered = due.repartition("ip", "_island").sortWithinPartitions("ip", "_island", "_us", "attempt_id")
    labelled = ordered.mapInPandas(_label_until(watermark), "attempt_id long, _us long, ip string, username string, failures long, label string")
    labelled = labelled.withColumn("ts", F.timestamp_micros("_us")).drop("_us")
    return labelled.unionByName(attempts.where(us >= watermark), allowMissingColumns=True).select(*STEP_SCHEMA.names)


def start_lockout_stream(spark: SparkSession, attempt_stream: DataFrame, out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        before = read_batches(batch.sparkSession, out_dir, STEP_SCHEMA, batch_id, last=1)
        write_batch(label_step(batch, before), out_dir, batch_id)

    return lambda checkpoint: attempt_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def close_input(spark: SparkSession, source_dir: str) -> None:
    """Publish the end-of-input marker into the attempt feed folder."""
    marker = spark.createDataFrame([(-1, MARKER_TS, MARKER_IP, None, False, False)], LOGIN_ATTEMPTS)
    staging = source_dir.rstrip("/") + f"-end-of-input-{uuid.uuid4().hex[:8]}"
    marker.coalesce(1).write.parquet(staging)
    fs.publish_files(spark, staging, source_dir, "end-of-input-")


def stream_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, STEP_SCHEMA).where("label is not null").select(*LABEL_SCHEMA.names)
