"""A hand-sized sales book whose expected figures are worked out by hand.

Six sales (one free, one deleted, one overpaid after a price cut) and seven
payments (same-day, back-dated and one deleted) exercise every status rule.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from tallyspark.operators import listing, reports, trend
from tallyspark.operators.filters import SalesFilter, open_balances
from tallyspark.operators.ledger import sales_ledger, scoped_payments
from tallyspark.schemas import COURSE_SALES, PAYMENTS, PRODUCTS, SALESPEOPLE
from tallyspark.sources.export import csv_lines

D = decimal.Decimal
T0 = dt.datetime(2026, 1, 1)


def _sale(i, price, day, deleted=False, name="Asha Rao", notes=None):
    return (i, name, f"98765{i:05d}", None, 1, 1, D(price), dt.date(2026, 1, day), notes,
            T0 if deleted else None, T0, T0, None, None, None, None, None)


def _pay(i, sale, amount, mode, day, deleted=False):
    return (i, sale, D(amount), mode, dt.date(2026, 1, day), None, T0 if deleted else None, T0)


@pytest.fixture(scope="module")
def book(spark):
    sales = spark.createDataFrame([
        _sale(1, "1000", 1), _sale(2, "2000", 2), _sale(3, "1500", 3), _sale(4, "0", 3),
        _sale(5, "500", 4), _sale(6, "900", 5, deleted=True),
    ], COURSE_SALES)
    payments = spark.createDataFrame([
        _pay(1, 1, "400", "UPI", 1), _pay(2, 1, "600", "Cash", 1), _pay(3, 2, "300", "Card", 6),
        _pay(4, 2, "200", "UPI", 4), _pay(5, 2, "700", "NEFT", 8, deleted=True), _pay(6, 5, "800", "UPI", 4),
        _pay(7, 6, "900", "Cash", 5),
        _pay(3, 2, "300", "Card", 6),  # a delivery copy of payment 3
    ], PAYMENTS)
    products = spark.createDataFrame([(1, "Course", D("1000"), True, T0)], PRODUCTS)
    people = spark.createDataFrame([(1, "Ravi", True, T0)], SALESPEOPLE)
    ledger = sales_ledger(sales, payments, products, people)
    return {"ledger": ledger, "payments": payments}


def test_ledger_rows(book):
    rows = {r.id: r for r in book["ledger"].collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    expect = {
        1: ("1000.00", "0.00", "paid", 2, dt.date(2026, 1, 1), "Cash"),
        2: ("500.00", "1500.00", "partial", 2, dt.date(2026, 1, 6), "Card"),
        3: ("0.00", "1500.00", "unpaid", 0, None, None),
        4: ("0.00", "0.00", "unpaid", 0, None, None),
        5: ("800.00", "-300.00", "paid", 1, dt.date(2026, 1, 4), "UPI"),
    }
    for i, (collected, outstanding, status, count, last, mode) in expect.items():
        r = rows[i]
        assert (str(r.collected), str(r.outstanding), r.payment_status, r.payment_count, r.last_paid_on,
                r.last_mode) == (collected, outstanding, status, count, last, mode)
        assert r.sale_price == r.collected + r.outstanding


def test_kpis_and_rate(book):
    k = reports.kpis(book["ledger"]).first()
    assert (k.sale_count, k.expected, k.collected, k.outstanding, k.avg_ticket) == (
        5, D("5000.00"), D("2300.00"), D("2700.00"), D("1000.00"))
    assert (k.paid_count, k.partial_count, k.unpaid_count) == (2, 1, 2)
    rate = reports.collection_rate(reports.kpis(book["ledger"])).first()
    assert (rate.rate_pct, rate.due, rate.open_count) == (46, D("2700.00"), 3)


def test_empty_filter_gives_one_row_of_zeros(book):
    empty = SalesFilter.parse({"from": "2030-01-01"}).apply(book["ledger"])
    k = reports.kpis(empty).first()
    assert (k.sale_count, k.expected, k.collected, k.avg_ticket, k.paid_count) == (0, 0, 0, 0, 0)
    t = reports.list_totals(empty).first()
    assert (t.total, t.expected, t.collected, t.outstanding) == (0, 0, 0, 0)


def test_worklist_keeps_free_sale_and_drops_overpaid(book):
    rows = listing.collections_worklist(book["ledger"]).collect()
    assert [r.id for r in rows] == [2, 3, 4]
    totals = listing.worklist_totals(listing.collections_worklist(book["ledger"])).first()
    assert (totals.row_count, totals.amount_due, totals.partial_count, totals.unpaid_count) == (3, D("3000.00"), 1, 2)
    assert {r.id for r in open_balances(book["ledger"]).collect()} == {2, 3, 4}


def test_uncapped_worklist_numbers_every_row(book):
    rows = listing.collections_worklist(book["ledger"], cap=None).orderBy("position").collect()
    assert [(r.position, r.id) for r in rows] == [(1, 2), (2, 3), (3, 4)]


def test_mode_share(book):
    scoped = scoped_payments(book["payments"], book["ledger"])
    shares = {r.mode: (r.collected, r.share_pct) for r in reports.mode_share(scoped).collect()}
    assert shares == {"UPI": (D("1400.00"), 61), "Cash": (D("600.00"), 26), "Card": (D("300.00"), 13)}


def test_gap_fill_and_trend(book):
    scoped = scoped_payments(book["payments"], book["ledger"])
    daily = reports.daily_collections(scoped)
    filled = {r.date.day: r.collected for r in trend.fill_day_gaps(daily).collect()}
    assert filled == {1: D("1000.00"), 2: 0, 3: 0, 4: D("1000.00"), 5: 0, 6: D("300.00")}
    stats = trend.trend_statistics(trend.fill_day_gaps(daily)).first()
    assert stats.best_day == dt.date(2026, 1, 1)
    assert stats.day_count == 6
    assert round(stats.daily_mean, 2) == 383.33
    capped = trend.fill_day_gaps(daily, max_days=3).collect()
    assert len(capped) == 3


def test_date_range_selects_by_sale_date(book):
    one_day = SalesFilter.parse({"from": "2026-01-02", "to": "2026-01-02"}).apply(book["ledger"])
    days = {r.date.day for r in reports.daily_collections(scoped_payments(book["payments"], one_day)).collect()}
    assert days == {4, 6}


def test_export_guards_formulas_and_negative_balances(spark, book):
    lines = {r.line_no: r.line for r in csv_lines(book["ledger"]).collect()}
    assert lines[0].startswith("Date,Customer,Phone")
    sale5 = [line for n, line in lines.items() if n and line.startswith("2026-01-04")][0]
    assert ",'-300.00," in sale5
    assert sorted(lines) == list(range(6))


def test_export_quotes_and_apostrophes(spark):
    # Made-up customer names and notes carrying spreadsheet formulas and separators.
    sales = spark.createDataFrame([
        _sale(1, "100", 1, name="=1+1", notes='say "hi", then\nleave'),
        _sale(2, "100", 2, name="@cmd", notes="\tx"),
    ], COURSE_SALES)
    products = spark.createDataFrame([(1, "Course", D("100"), True, T0)], PRODUCTS)
    people = spark.createDataFrame([(1, "Ravi", True, T0)], SALESPEOPLE)
    led = sales_ledger(sales, spark.createDataFrame([], PAYMENTS), products, people)
    lines = {r.line_no: r.line for r in csv_lines(led).collect()}
    assert lines[2].split(",")[1] == "'=1+1"
    assert lines[2].endswith('"say ""hi"", then\nleave"')
    assert lines[1].split(",")[1] == "'@cmd"
    assert lines[1].endswith("'\tx")


def test_last_mode_outside_the_vocabulary(spark):
    sales = spark.createDataFrame([_sale(1, "900", 1), _sale(2, "900", 1), _sale(3, "900", 1)], COURSE_SALES)
    payments = spark.createDataFrame([
        _pay(10, 1, "100", "UPI", 1), _pay(11, 1, "100", "GPay", 2),
        _pay(20, 2, "100", "gpay", 1), _pay(21, 2, "100", "Cash", 2),
        _pay(31, 3, "100", "Cash ", 3), _pay(30, 3, "100", "Card", 3),
    ], PAYMENTS)
    products = spark.createDataFrame([(1, "Course", D("900"), True, T0)], PRODUCTS)
    people = spark.createDataFrame([(1, "Ravi", True, T0)], SALESPEOPLE)
    got = {r.id: r.last_mode for r in sales_ledger(sales, payments, products, people).collect()}
    assert got == {1: "GPay", 2: "Cash", 3: "Cash "}
