"""Sign-in lockouts: label every attempt locked, invalid, failed or ok.

Per IP there is a failure bucket for the IP and one per account (username
lower-cased, first 64 characters, null as '').  A bucket holds the time of
its first failure and a count and expires when an attempt comes more than
ten minutes after that first failure.  An attempt is locked while its
account bucket holds 10 failures or its IP bucket 60; locked and invalid
attempts change nothing; a success empties both buckets of its IP and
account; a failure counts in both.

The rule is sequential per IP, but the state is empty after any gap of more
than ten minutes without an attempt from that IP.  Each IP's timeline is
cut at such gaps into islands, found from ten-minute buckets without
sorting a whole IP in one task; islands are labelled independently by a
small state machine streaming over sorted partitions, so a busy gateway IP
spreads over many tasks whenever it has quiet spells, and memory stays
bounded by the live buckets of one island.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW_MICROS = 600 * 1_000_000
ACCOUNT_LIMIT = 10
IP_LIMIT = 60
USERNAME_KEY_LENGTH = 64

LABEL_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("label", T.StringType()),
])


def with_islands(attempts: DataFrame) -> DataFrame:
    """Attempts with ``_island``: the start time of their run of attempts
    without a gap over ten minutes, per IP.

    The gap test needs each attempt's predecessor: inside its ten-minute
    bucket that is a lag over a bucket-sized window; for the first attempt
    of a bucket it is the last attempt of the previous bucket (an empty
    previous bucket means a gap).  Island starts are then carried forward
    over the per-bucket summary, whose size is bounded by elapsed time.
    """
    a = attempts.withColumn("_us", F.unix_micros("ts")).withColumn(
        "_bucket", F.floor(F.col("_us") / WINDOW_MICROS)
    )
    in_bucket = Window.partitionBy("ip", "_bucket").orderBy("_us", "attempt_id")
    a = a.withColumn("_prev", F.lag("_us").over(in_bucket))

    buckets = a.groupBy("ip", "_bucket").agg(F.max("_us").alias("_last_us"))
    prev_bucket = buckets.select(
        F.col("ip").alias("_pip"), (F.col("_bucket") + 1).alias("_pb"), F.col("_last_us").alias("_prev_bucket_last")
    )
    a = a.join(prev_bucket, (F.col("ip") == F.col("_pip")) & (F.col("_bucket") == F.col("_pb")), "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    a = a.withColumn("_start", prev.isNull() | (F.col("_us") - prev > WINDOW_MICROS))

    running = Window.partitionBy("ip", "_bucket").orderBy("_us", "attempt_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    a = a.withColumn("_own_start", F.max(F.when(F.col("_start"), F.col("_us"))).over(running))

    starts = a.groupBy("ip", "_bucket").agg(F.max(F.when(F.col("_start"), F.col("_us"))).alias("_bucket_start"))
    carried = Window.partitionBy("ip").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(
        F.col("ip").alias("_sip"), F.col("_bucket").alias("_sb"),
        F.last("_bucket_start", ignorenulls=True).over(carried).alias("_carried"),
    )
    a = a.join(starts, (F.col("ip") == F.col("_sip")) & (F.col("_bucket") == F.col("_sb")), "left")
    return a.withColumn("_island", F.coalesce(F.col("_own_start"), F.col("_carried"))).select(
        *attempts.columns, "_us", "_island"
    )


class LockoutState:
    """Failure buckets of one IP: the IP bucket and one per account key."""

    def __init__(self) -> None:
        self.ip_bucket: tuple[int, int] | None = None
        self.accounts: dict[str, tuple[int, int]] = {}

    @staticmethod
    def _live(bucket, now: int):
        if bucket is None or now - bucket[0] > WINDOW_MICROS:
            return None
        return bucket

    def step(self, now: int, username, has_password: bool, credentials_ok: bool) -> str:
        key = ("" if username is None else str(username).lower())[:USERNAME_KEY_LENGTH]
        acct = self._live(self.accounts.get(key), now)
        ipb = self._live(self.ip_bucket, now)
        if (acct is not None and acct[1] >= ACCOUNT_LIMIT) or (ipb is not None and ipb[1] >= IP_LIMIT):
            return "locked"
        if username is None or username == "" or not has_password:
            return "invalid"
        if credentials_ok:
            self.accounts.pop(key, None)
            self.ip_bucket = None
            return "ok"
        self.accounts[key] = (acct[0], acct[1] + 1) if acct is not None else (now, 1)
        self.ip_bucket = (ipb[0], ipb[1] + 1) if ipb is not None else (now, 1)
        if len(self.accounts) > 64:
            self.accounts = {k: v for k, v in self.accounts.items() if now - v[0] <= WINDOW_MICROS}
        return "failed"

    def restore(self, key: str | None, first: int, count: int) -> None:
        """Put back a bucket that ``since`` gave: an account's, or the IP's if ``key`` is null."""
        if key is None:
            self.ip_bucket = (first, count)
        else:
            self.accounts[key] = (first, count)

    def since(self, first: int) -> list[tuple[str | None, int, int]]:
        """The buckets whose first failure is not before ``first``: account key, that time and count."""
        buckets = [(None, self.ip_bucket), *self.accounts.items()]
        return [(key, *bucket) for key, bucket in buckets if bucket is not None and bucket[0] >= first]


def _label_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label a partition sorted by (ip, island, time, attempt_id)."""
    state = LockoutState()
    current = None
    for pdf in batches:
        labels = []
        for ip, island, us, username, has_pw, ok in zip(
            pdf["ip"], pdf["_island"], pdf["_us"], pdf["username"], pdf["has_password"], pdf["credentials_ok"]
        ):
            if (ip, island) != current:
                current = (ip, island)
                state = LockoutState()
            name = None if username is None or (isinstance(username, float) and pd.isna(username)) else username
            labels.append(state.step(int(us), name, bool(has_pw), bool(ok)))
        yield pd.DataFrame({
            "attempt_id": pdf["attempt_id"], "ip": pdf["ip"], "ts": pdf["ts"],
            "username": pdf["username"], "label": labels,
        })


def label_attempts(attempts: DataFrame) -> DataFrame:
    """Each distinct attempt with its username and label.

    Delivery copies are identical rows, so a plain distinct drops them with
    a hash aggregation.
    """
    islands = with_islands(attempts.distinct())
    ordered = islands.repartition("ip", "_island").sortWithinPartitions("ip", "_island", "_us", "attempt_id")
    schema = T.StructType(LABEL_SCHEMA.fields[:3] + [T.StructField("username", T.StringType())]
                          + LABEL_SCHEMA.fields[3:])
    return ordered.mapInPandas(_label_sorted, schema)


def login_lockouts(attempts: DataFrame) -> DataFrame:
    """Label each distinct attempt; identical delivery copies count once."""
    return label_attempts(attempts).select("attempt_id", "ip", "ts", "label")


def failed_login_pressure(labelled: DataFrame) -> DataFrame:
    """Per IP and hour: attempts by label and distinct usernames (lower-cased).

    ``labelled`` is the output of ``label_attempts``.
    """
    return labelled.groupBy("ip", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("label") == "failed").alias("failed"),
        F.count_if(F.col("label") == "locked").alias("locked"),
        F.count_if(F.col("label") == "invalid").alias("invalid"),
        F.count_if(F.col("label") == "ok").alias("ok"),
        F.count_distinct(F.lower("username")).alias("distinct_usernames"),
    )
