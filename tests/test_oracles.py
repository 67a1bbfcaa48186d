"""Each job against independently written DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from tallyspark import jobs
from tallyspark.operators import  ledger
from tallyspark.sources import  tables

from .conftest import canonical_rows, duckdb_rows


def test_autofill_matches_sql(spark, medium):
    from tallyspark.operators import customers

    df = jobs.autofill_customer(spark, medium)
    cols, expected = duckdb_rows(medium, customers.AUTOFILL_CUSTOMER_SQL)
    assert df.columns == cols
    assert canonical_rows(df.collect()) == canonical_rows(expected)


def test_formatted_ledger_matches_sql(spark, medium):
    from tallyspark.functions.display import formatted_ledger_sql

    df = jobs.formatted_ledger(spark, medium)
    cols, expected = duckdb_rows(medium, formatted_ledger_sql(ledger.SALES_LEDGER_SQL))
    assert df.columns == cols
    assert canonical_rows(df.collect()) == canonical_rows(expected)
