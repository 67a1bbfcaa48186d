"""Sign-in lockouts against a plain sequential model of the same rules."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from tallyspark.operators.lockouts import failed_login_pressure, label_attempts, login_lockouts
from tallyspark.sources.tables import Tables

WINDOW = dt.timedelta(minutes=10)


def sequential_labels(rows: pd.DataFrame) -> dict[int, str]:
    """Walk every IP's attempts in (ts, attempt_id) order with one dict of buckets."""
    labels = {}
    rows = rows.drop_duplicates("attempt_id").sort_values(["ip", "ts", "attempt_id"])
    for ip, group in rows.groupby("ip", sort=False):
        buckets = {}
        for r in group.itertuples():
            name = None if r.username is None or (isinstance(r.username, float) and pd.isna(r.username)) else r.username
            key = ("acct", ("" if name is None else name.lower())[:64])
            live = {k: v for k, v in buckets.items() if r.ts - v[0] <= WINDOW}
            acct, ipb = live.get(key), live.get(("ip",))
            if (acct and acct[1] >= 10) or (ipb and ipb[1] >= 60):
                labels[r.attempt_id] = "locked"
            elif name is None or name == "" or not r.has_password:
                labels[r.attempt_id] = "invalid"
            elif r.credentials_ok:
                buckets.pop(key, None)
                buckets.pop(("ip",), None)
                labels[r.attempt_id] = "ok"
            else:
                buckets[key] = (acct[0], acct[1] + 1) if acct else (r.ts, 1)
                buckets[("ip",)] = (ipb[0], ipb[1] + 1) if ipb else (r.ts, 1)
                labels[r.attempt_id] = "failed"
    return labels


def test_labels_match_sequential_model(spark, medium):
    attempts = Tables(spark, medium).raw("login_attempts")
    got = {r.attempt_id: r.label for r in login_lockouts(attempts).collect()}
    expected = sequential_labels(attempts.toPandas())
    assert got == expected
    assert {"locked", "invalid", "failed", "ok"} <= set(got.values())


def test_hand_case_thirteen_bad_logins(spark):
    # Made-up attempts: thirteen quick failures from one IP for one account.
    start = dt.datetime(2026, 1, 1, 9, 0, 0)
    rows = [(i + 1, start + dt.timedelta(seconds=5 * i), "10.0.0.1", "Alice", True, False) for i in range(13)]
    rows.append((14, start + dt.timedelta(minutes=11), "10.0.0.1", "alice", True, True))
    df = spark.createDataFrame(rows, "attempt_id long, ts timestamp, ip string, username string, "
                                     "has_password boolean, credentials_ok boolean")
    got = {r.attempt_id: r.label for r in login_lockouts(df).collect()}
    assert [got[i] for i in range(1, 11)] == ["failed"] * 10
    assert [got[i] for i in range(11, 14)] == ["locked"] * 3
    assert got[14] == "ok"


def test_pressure_counts_add_up(spark, small):
    attempts = Tables(spark, small).raw("login_attempts")
    rows = failed_login_pressure(label_attempts(attempts)).collect()
    assert sum(r.attempts for r in rows) == attempts.dropDuplicates(["attempt_id"]).count()
    for r in rows:
        assert r.attempts == r.failed + r.locked + r.invalid + r.ok
