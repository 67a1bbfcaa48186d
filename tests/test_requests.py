"""Request parsing, sale validation and the order-dependent change jobs,
checked on small made-up request logs and against sequential models."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import random

import pytest
from tallyspark.operators.ledger import sales_ledger
from tallyspark.schemas import COURSE_SALES, PRODUCTS, REQUEST_LOG, SALESPEOPLE
from tallyspark.sources.requests import read_requests

D = decimal.Decimal
T0 = dt.datetime(2026, 1, 1)
NOW = dt.datetime(2026, 3, 1, 10, 0)


def log(spark, rows):
    """Rows of (seq, kind, target_id, body) as a request log."""
    return spark.createDataFrame([(s, T0, k, t, b) for s, k, t, b in rows], REQUEST_LOG)


@pytest.fixture(scope="module")
def dims(spark):
    products = spark.createDataFrame([
        (1, "Python", D("1000"), True, T0), (2, "Old", D("500"), False, T0),
    ], PRODUCTS)
    people = spark.createDataFrame([(1, "Ravi", True, T0), (2, "Gone", False, T0)], SALESPEOPLE)
    return products, people


def _sale(i, price, deleted=False):
    return (i, "Asha", "9876500000", None, 1, 1, D(price), dt.date(2026, 1, 1), None,
            T0 if deleted else None, T0, T0, None, None, None, None, None)


def test_read_requests_keeps_null_apart_from_absent(spark):
    reqs = read_requests(log(spark, [
        (1, "sale", None, '{"a": 3850.0, "b": null, "c": [1, "x"], "d": true}'),
        (2, "sale", None, '{"name": "'),
        (3, "sale", None, "[1, 2]"),
        (3, "sale", None, "[1, 2]"),
        (4, "sale", None, ""),
    ])).orderBy("seq").collect()
    assert len(reqs) == 4
    assert reqs[0].fields == {"a": "3850.0", "b": None, "c": '[1,"x"]', "d": "true"}
    assert [(r.malformed, r.reason) for r in reqs] == [
        (False, None), (True, "not_json"), (True, "not_object"), (True, "not_json")]


def admission_model(balance, requests):
    """Sequential model: (amount, mode) in order against one balance."""
    out = []
    for amount, mode in requests:
        if amount <= 0:
            out.append("amount_invalid")
        elif amount > balance:
            out.append("over_balance")
        elif mode not in ("UPI", "Cash"):
            out.append("mode_invalid")
        else:
            balance -= amount
            out.append(None)
    return out


def edit_model(stored, patches):
    """Sequential model of sparse patches on text fields only."""
    current = dict(stored)
    results, audit = [], []
    for seq, patch in patches:
        norm = {k: (v.strip() or None) if isinstance(v, str) else v for k, v in patch.items()}
        if any(k == "customer_name" and v is None for k, v in norm.items()):
            results.append((seq, "required_cleared"))
            continue
        diff = {k: v for k, v in norm.items() if current.get(k) != v}
        if not diff:
            results.append((seq, "no_change"))
            continue
        for k, v in diff.items():
            audit.append((seq, k, current.get(k), v))
            current[k] = v
        results.append((seq, None))
    return results, audit, current


def test_bodies_that_are_not_exactly_one_json_object_are_set_aside(spark):
    # deliberately broken bodies, made up for the test
    bodies = ['{"a":1} xyz', '{"a":1}{"b":2}', "{'a':1}", '{"a":NaN}', '{"a":1},{"b":2}', "5", "null", '{"a":1}']
    reqs = read_requests(log(spark, [(i, "sale", None, b) for i, b in enumerate(bodies)])).orderBy("seq").collect()
    assert [r.reason for r in reqs] == ["not_json"] * 5 + ["not_object"] * 2 + [None]
    assert [r.fields for r in reqs] == [None] * 7 + [{"a": "1"}]
