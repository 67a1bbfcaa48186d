"""The shared filter's parsing rules and the public and signed-in catalogues."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from tallyspark import jobs
from tallyspark.functions.text import like_pattern
from tallyspark.operators.filters import FilterError, SalesFilter, filter_recent, search_customers
from tallyspark.sources.tables import Tables


@pytest.mark.parametrize("params", [
    {"from": "garbage"}, {"to": "2026-13-99"}, {"product_id": "abc"}, {"status": "nonsense"},
    {"salesperson_id": "0"}, {"product_id": "1.5"}, {"from": "2026-2-3"},
])
def test_malformed_values_fail(params):
    with pytest.raises(FilterError):
        SalesFilter.parse(params)


def test_blank_ignored_and_last_repeat_wins():
    flt = SalesFilter.parse({"from": "", "to": ["2026-01-01", "2026-02-01"], "status": "", "q": "",
                             "product_id": ["x", "3"]})
    assert flt == SalesFilter(date_to=dt.date(2026, 2, 1), product_id=3)
    assert not SalesFilter.parse({}).narrows_sales()


def test_like_pattern_keeps_wildcards_and_drops_stray_backslashes():
    assert like_pattern("a%b_c") == "a%b_c"
    assert like_pattern(r"a\%b") == r"a\%b"
    assert like_pattern(r"a\qb") == "aqb"
    assert like_pattern("ab\\") == "ab\\\\"


def test_search_and_presets(spark, small):
    led = jobs.filtered_ledger(spark, small)
    everyone = search_customers(led, "   ").count()
    assert everyone == led.count()
    some = search_customers(led, "RaO").collect()
    assert all("rao" in (r.customer_name.lower() + r.customer_phone.lower()) for r in some)
    as_of = dt.date(2025, 6, 30)
    week = filter_recent(led, "7", as_of).collect()
    assert all(as_of - dt.timedelta(days=6) <= r.sale_date <= as_of for r in week)
    assert filter_recent(led, "all", as_of).count() == led.count()
    with pytest.raises(FilterError):
        filter_recent(led, "14", as_of)
