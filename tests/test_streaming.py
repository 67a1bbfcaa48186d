"""Streams on small feeds built here: results equal the batch jobs after a
restart, with copies, deletions, back-dated and late rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import random
import tempfile

from pyspark.sql import types as T

from tallyspark.operators.ledger import sales_ledger
from tallyspark.operators.lockouts import login_lockouts
from tallyspark.schemas import COURSE_SALES, LOGIN_ATTEMPTS
from tallyspark.streaming import lockouts

D = decimal.Decimal
T0 = dt.datetime(2026, 1, 1)


def publish(df, source: str, tag: str) -> None:
    """Write ``df`` beside the feed, then move its files into the feed folder."""
    staging = source + "-" + tag
    df.coalesce(1).write.parquet(staging)
    for name in os.listdir(staging):
        if name.endswith(".parquet"):
            os.rename(os.path.join(staging, name), os.path.join(source, f"{tag}-{name}"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_lockout_steps_keep_only_the_latest_attempts(spark):
    # Made-up sign-in attempts of two addresses that never pause, delivered up to 80 minutes late in six parts.
    rng = random.Random(5)
    attempts = [(i, T0 + dt.timedelta(seconds=9 * i + rng.random()), f"10.0.0.{i % 2}", rng.choice(["Asha", "ravi", None, "mina"]),
                 rng.random() < 0.95, rng.random() < 0.04) for i in range(1, 6001)]
    arrival = sorted(attempts, key=lambda a: a[1] + dt.timedelta(minutes=rng.random() * 80))
    done, before = [], spark.createDataFrame([], lockouts.STEP_SCHEMA)
    for part in range(6):
        arrived = spark.createDataFrame(arrival[part * 1000:part * 1000 + 1000] + arrival[part * 1000:part * 1000 + 9], LOGIN_ATTEMPTS)
        step = lockouts.label_step(arrived, before).collect()
        done += [(r.attempt_id, r.ip, r.ts, r.label) for r in step if r.label]
        before = spark.createDataFrame(step, lockouts.STEP_SCHEMA)
        assert sum(r.label is None for r in step) < 700  # 91 minutes hold 607 attempts
    end = spark.createDataFrame([(-1, lockouts.MARKER_TS, lockouts.MARKER_IP, None, False, False)], LOGIN_ATTEMPTS)
    done += [(r.attempt_id, r.ip, r.ts, r.label) for r in lockouts.label_step(end, before).collect() if r.label]
    assert sorted(done) == sorted(map(tuple, login_lockouts(spark.createDataFrame(attempts, LOGIN_ATTEMPTS)).collect()))
    assert {label for *_, label in done} == {"locked", "invalid", "ok", "failed"}
