"""Customer lookups, sale detail, display strings and the integrity report,
each checked against a brute-force DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.functions import display
from tallyspark.functions.text import trim_ws
from tallyspark.operators import customers, quality
from tallyspark.operators.ledger import SALES_LEDGER_SQL, live_payments
from tallyspark.sources.tables import Tables

from .conftest import canonical_rows, duckdb_rows

D = decimal.Decimal


@pytest.fixture(scope="module")
def book(spark, medium):
    t = Tables(spark, medium)
    return t, jobs.filtered_ledger(spark, medium)


def test_partial_phone_search_matches_brute_force(spark, medium, book):
    t, led = book
    phones = t.raw("course_sales").select(trim_ws(F.col("customer_phone")).alias("p")).distinct()
    frags = phones.where(F.length("p") >= 6).select(F.expr("substring(p, -6, 6)").alias("fragment")).distinct()
    # a few fragments with wildcards and short ones, made up for the test
    extra = spark.createDataFrame([("98%1",), ("9_9_9",), ("+91 7%",), ("12",)], "fragment string")
    frags = frags.unionByName(extra)
    got = customers.customer_history_partial(led, frags)
    frag_list = [r.fragment for r in frags.collect()]
    values = ", ".join("('" + f.replace("'", "''") + "')" for f in frag_list)
    sql = f"""
    with ledger as ({SALES_LEDGER_SQL}), frags(fragment) as (values {values}),
    hits as (
      select f.fragment, l.id, l.customer_name, l.customer_phone,
             row_number() over (partition by f.fragment order by l.sale_date desc, l.id desc) as rank
      from frags f join ledger l on length(f.fragment) >= 4 and l.customer_phone like '%' || f.fragment || '%'
    )
    select fragment, rank::bigint as rank, id, customer_name, customer_phone from hits where rank <= 5
    """
    _, expected = duckdb_rows(medium, sql)
    assert canonical_rows(got.collect()) == canonical_rows(expected)


def test_exact_phone_history(spark, medium, book):
    t, led = book
    probes = t.raw("course_sales").select(trim_ws(F.col("customer_phone")).alias("probe")).distinct()
    got = customers.customer_history(led, probes)
    sql = f"""
    with ledger as ({SALES_LEDGER_SQL}),
    hits as (
      select trim(customer_phone) as probe, *, row_number() over (
        partition by trim(customer_phone) order by sale_date desc, id desc) as rank
      from ledger where length(trim(customer_phone)) >= 4
    )
    select probe, rank::bigint as rank, id, product_name, sale_price, payment_status, sale_date,
           first(customer_name) over (partition by probe order by rank) as name,
           first(customer_phone) over (partition by probe order by rank) as phone,
           first(customer_email) over (partition by probe order by rank) as email
    from hits where rank <= 5
    """
    _, expected = duckdb_rows(medium, sql)
    assert canonical_rows(got.collect()) == canonical_rows(expected)


def test_sale_detail_arrays(spark, medium, book):
    t, led = book
    rows = {r.id: r for r in customers.sale_detail(led, live_payments(t.raw("payments")), t.sale_audit).collect()}
    assert len(rows) == led.count()
    for r in rows.values():
        assert r.payments is not None and r.audit is not None
        keys = [(p.paid_on, p.id) for p in r.payments]
        assert keys == sorted(keys, reverse=True)
        assert len(r.payments) == len({p.id for p in r.payments})
    assert any(r.audit for r in rows.values())


def test_display_strings(spark):
    df = spark.createDataFrame([
        (D("12345678.00"), dt.date(2026, 9, 5), dt.datetime(2026, 9, 5, 9, 37), "  asha  rao kumar"),
        (D("999.50"), dt.date(2026, 1, 15), dt.datetime(2026, 1, 15, 20, 0), "ज्योति"),
        (D("-150000.00"), None, None, ""),
    ], "amount decimal(12,2), d date, ts timestamp, name string")
    rows = df.select(
        display.rupees(F.col("amount")).alias("r"), display.compact_rupees(F.col("amount")).alias("c"),
        display.day_text(F.col("d")).alias("d"), display.local_time_text(F.col("ts")).alias("t"),
        display.initials(F.col("name")).alias("i"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("₹1,23,45,678", "₹1.23Cr", "05 Sep 2026", "05 Sep 2026, 03:07 PM", "AR"),
        ("₹1,000", "₹1,000", "15 Jan 2026", "16 Jan 2026, 01:30 AM", "ज"),
        ("₹-1,50,000", "₹-1.50L", "-", "-", ""),
    ]


def test_integrity_report_matches_sql(spark, medium):
    t = Tables(spark, medium)
    names = ("products", "salespeople", "course_sales", "payments", "sale_audit", "users", "account_roles")
    got = quality.check_integrity({n: t.raw(n) for n in names})
    _, expected = duckdb_rows(medium, quality.CHECK_INTEGRITY_SQL)
    assert canonical_rows(got.collect()) == canonical_rows(expected)
    rules = {r.rule for r in got.select("rule").distinct().collect()}
    assert {"mode_enum", "missing_sale"} <= rules


def test_load_tables_counts(spark, medium):
    stats = {r.table_name: r for r in jobs.load_tables(spark, medium).collect()}
    assert set(stats) == {"products", "salespeople", "course_sales", "payments", "sale_audit", "users",
                          "account_roles", "sessions", "login_attempts", "request_log"}
    for name in ("products", "salespeople", "users", "account_roles", "course_sales", "sale_audit", "sessions"):
        assert stats[name].rows_kept == stats[name].rows_read
    assert stats["payments"].rows_kept < stats["payments"].rows_read
    assert stats["payments"].key_repeats == 0
