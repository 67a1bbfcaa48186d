"""Screen jobs agree with the individual panels; autofill and last sign-ins
on small made-up tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from tallyspark import jobs
from tallyspark.operators import customers, listing, reports
from tallyspark.operators.ledger import sales_ledger
from tallyspark.schemas import COURSE_SALES, PAYMENTS, PRODUCTS, REQUEST_LOG, SALESPEOPLE
from tallyspark.sources.requests import read_requests

D = decimal.Decimal
T0 = dt.datetime(2026, 1, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dashboard_matches_panels(spark, small):
    doc = jobs.dashboard_summary(spark, small).first()
    led = jobs.filtered_ledger(spark, small)
    assert tuple(doc.kpis) == tuple(reports.kpis(led).first())
    assert [tuple(r) for r in doc.leaderboard] == [tuple(r) for r in reports.leaderboard(led).orderBy("position").collect()]
    assert [tuple(r) for r in doc.by_gender] == [tuple(r) for r in reports.by_gender(led).orderBy("position").collect()]
    assert [tuple(r) for r in doc.top_outstanding] == [
        tuple(r) for r in listing.top_outstanding(led).orderBy("position").collect()]
    daily = jobs.daily_collections(spark, small).orderBy("date").collect()
    assert [tuple(r) for r in doc.trend] == [tuple(r) for r in daily]


def test_sales_list_and_drilldown_match_panels(spark, small):
    screen = jobs.sales_list(spark, small).first()
    assert tuple(screen.totals) == tuple(jobs.list_totals(spark, small).first())
    assert [(p.position, p.row.id) for p in screen.page] == [
        tuple(r) for r in jobs.sales_page(spark, small).orderBy("position").collect()]
    pages = {r.salesperson_id: r for r in jobs.salesperson_drilldown(spark, small).collect()}
    one = jobs.salesperson_products(spark, small, salesperson_id=1).orderBy("position").collect()
    assert [(p.product_name, p.sale_count, p.expected, p.collected) for p in pages[1].products] == [
        (r.product_name, r.sale_count, r.expected, r.collected) for r in one]
    recent = jobs.salesperson_recent(spark, small).where("salesperson_id = 1").orderBy("rank").collect()
    assert [p.id for p in pages[1].recent] == [r.id for r in recent]


def test_autofill_prefers_the_newest_non_blank_match(spark):
    # Made-up customers and requests.
    def sale(i, phone, name, email, day):
        return (i, name, phone, email, 1, 1, D("10"), dt.date(2026, 1, day), None, None, T0, T0,
                None, None, None, None, None)
    sales = spark.createDataFrame([
        sale(1, "9876500001", "Old Name", "old@example.com", 1),
        sale(2, "9876500001", "  ", "new@example.com", 5),
        sale(3, " 9876500002", "Spaced", None, 2),
    ], COURSE_SALES)
    products = spark.createDataFrame([(1, "P", D("10"), True, T0)], PRODUCTS)
    people = spark.createDataFrame([(1, "S", True, T0)], SALESPEOPLE)
    led = sales_ledger(sales, spark.createDataFrame([], PAYMENTS), products, people)
    reqs = read_requests(spark.createDataFrame([
        (1, T0, "sale", None, json.dumps({"customer_phone": " 9876500001 ", "customer_name": "Typed"})),
        (2, T0, "sale", None, json.dumps({"customer_phone": "9876500002", "customer_email": "x@example.com"})),
        (3, T0, "sale", None, json.dumps({"customer_phone": "987", "customer_name": "Short"})),
    ], REQUEST_LOG))
    got = {r.seq: (r.matched_sale_id, r.customer_name, r.customer_email)
           for r in customers.autofill_customer(reqs, led).collect()}
    assert got == {1: (2, "Typed", "new@example.com"), 2: (None, None, "x@example.com"), 3: (None, "Short", None)}


def test_jobs_take_a_filter(spark, small):
    from tallyspark.operators.filters import SalesFilter

    flt = SalesFilter.parse({"from": "2025-01-01", "status": "partial"})
    k = jobs.kpis(spark, small, flt).first()
    assert k.sale_count == k.partial_count > 0
    doc = jobs.dashboard_summary(spark, small, flt).first()
    assert tuple(doc.kpis) == tuple(k)
