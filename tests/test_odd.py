"""Every whole-table job over the small tables with nulls, repeated rows and
repeated keys: each runs, and the ledger's laws still hold."""

from __future__ import annotations

import inspect
import os

import pytest

from tallyspark import jobs


def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, name):
    df = getattr(jobs, name)(spark, odd_dir())
    df.collect()


def test_ledger_laws_on_odd_tables(spark):
    rows = jobs.filtered_ledger(spark, odd_dir()).collect()
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))
    for r in rows:
        assert r.sale_price == r.collected + r.outstanding
        if r.collected <= 0:
            assert r.payment_status == "unpaid"
    kpi = jobs.kpis(spark, odd_dir()).first()
    assert kpi.paid_count + kpi.partial_count + kpi.unpaid_count == kpi.sale_count
    assert kpi.expected == kpi.collected + kpi.outstanding
