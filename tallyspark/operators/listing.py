"""The sales list, its paging, and the collections worklists."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import SORTABLE_COLUMNS
from .filters import open_balances
from .ledger import SALES_LEDGER_SQL
from .ordering import page_rows, top_rows

DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 200


def page_size(limit: Any) -> int:
    """Missing or 0 means 50; anything else is clamped to 1..200."""
    try:
        n = int(float(limit)) if limit not in (None, "") else 0
    except (TypeError, ValueError):
        n = 0
    if n == 0:
        n = DEFAULT_PAGE_SIZE
    return max(1, min(MAX_PAGE_SIZE, n))


def page_number(page: Any) -> int:
    try:
        n = int(float(page)) if page not in (None, "") else 1
    except (TypeError, ValueError):
        n = 1
    return max(1, n)


def list_order(sort: str | None, direction: str | None) -> list[Column]:
    """The chosen column (sale_date if unknown), descending unless 'asc', then id desc."""
    column = sort if sort in SORTABLE_COLUMNS else "sale_date"
    ascending = str(direction or "").lower() == "asc"
    first = F.col(column).asc_nulls_last() if ascending else F.col(column).desc_nulls_last()
    return [first, F.col("id").desc()]


def sales_page(ledger: DataFrame, sort: str | None = None, direction: str | None = None,
               page: Any = 1, limit: Any = None) -> DataFrame:
    """One page of the list; each partition contributes at most offset + limit rows."""
    size = page_size(limit)
    number = page_number(page)
    return page_rows(ledger, list_order(sort, direction), (number - 1) * size, size)


def page_bounds(totals: DataFrame, page: Any = 1, limit: Any = None) -> DataFrame:
    """First and last row shown and the page count, from the list totals."""
    size = page_size(limit)
    number = page_number(page)
    total = F.col("total")
    return totals.select(
        total.alias("total"),
        F.when(total == 0, F.lit(0)).otherwise(F.lit((number - 1) * size + 1)).cast("long").alias("first_row"),
        F.least(F.lit(number * size).cast("long"), total).alias("last_row"),
        F.greatest(F.lit(1), F.ceil(total / F.lit(size))).cast("long").alias("page_count"),
    )


def worklist_order() -> list[Column]:
    return [F.col("outstanding").desc(), F.col("sale_date").asc(), F.col("id").asc()]

TOP_OUTSTANDING_COLUMNS = (
    "position", "id", "customer_name", "customer_phone", "product_name", "salesperson_name",
    "sale_price", "collected", "outstanding", "payment_status", "sale_date",
)


def top_outstanding(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k open sales with the largest balance, oldest first on ties."""
    return top_rows(open_balances(ledger), worklist_order(), k).select(*TOP_OUTSTANDING_COLUMNS)


def collections_worklist(ledger: DataFrame, cap: int | None = 200) -> DataFrame:
    """Open sales by largest balance with every ledger column; ``cap=None`` keeps all."""
    rows = top_rows(open_balances(ledger), worklist_order(), cap)
    lead = ("id", "outstanding", "payment_status", "sale_date")
    return rows.select("position", *lead, *[c for c in ledger.columns if c not in lead])


def worklist_totals(worklist: DataFrame) -> DataFrame:
    """Amount due and counts over exactly the worklist's rows."""
    return worklist.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("outstanding"), F.lit(0)).alias("amount_due"),
        F.count_if(F.col("payment_status") == "partial").alias("partial_count"),
        F.count_if(F.col("payment_status") == "unpaid").alias("unpaid_count"),
    )


def salesperson_recent(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k newest sales of each salesperson.

    ``row_number() <= k`` per salesperson is planned as a group limit that
    runs before the shuffle, so a salesperson with many sales sends only k
    rows per partition.
    """
    w = Window.partitionBy("salesperson_id").orderBy(F.col("sale_date").desc(), F.col("id").desc())
    return (
        ledger.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select("salesperson_id", "rank", "id", "customer_name", "product_name", "sale_price",
                "collected", "payment_status", "sale_date")
    )


# Oracles for the list and worklist jobs with no filter, in DuckDB SQL.
_WITH_LEDGER = "with ledger as (" + SALES_LEDGER_SQL + ")"

SALES_PAGE_SQL = _WITH_LEDGER + """
select row_number() over (order by sale_date desc nulls last, id desc)::bigint as position, id
from ledger order by sale_date desc nulls last, id desc limit 50
"""

PAGE_BOUNDS_SQL = _WITH_LEDGER + """
select count(*)::bigint as total,
       (case when count(*) = 0 then 0 else 1 end)::bigint as first_row,
       least(50, count(*))::bigint as last_row,
       greatest(1, ceil(count(*) / 50.0))::bigint as page_count
from ledger
"""

TOP_OUTSTANDING_SQL = _WITH_LEDGER + """
select row_number() over (order by outstanding desc, sale_date, id)::bigint as position,
       id, customer_name, customer_phone, product_name, salesperson_name, sale_price, collected,
       outstanding, payment_status, sale_date
from ledger where payment_status <> 'paid'
order by outstanding desc, sale_date, id limit 10
"""

COLLECTIONS_WORKLIST_SQL = _WITH_LEDGER + """
select row_number() over (order by outstanding desc, sale_date, id)::bigint as position,
       id, outstanding, payment_status, sale_date, * exclude (id, outstanding, payment_status, sale_date)
from ledger where payment_status <> 'paid'
order by outstanding desc, sale_date, id limit 200
"""

WORKLIST_TOTALS_SQL = """
select count(*)::bigint as row_count, cast(coalesce(sum(outstanding), 0) as decimal(33,2)) as amount_due,
       count(*) filter (where payment_status = 'partial')::bigint as partial_count,
       count(*) filter (where payment_status = 'unpaid')::bigint as unpaid_count
from (""" + COLLECTIONS_WORKLIST_SQL + ")"

SALESPERSON_RECENT_SQL = _WITH_LEDGER + """
select * from (
  select salesperson_id, row_number() over (partition by salesperson_id order by sale_date desc, id desc)::bigint
           as rank, id, customer_name, product_name, sale_price, collected, payment_status, sale_date
  from ledger
) where rank <= 10
"""

OPEN_BALANCES_SQL = _WITH_LEDGER + """
select id, outstanding, payment_status from ledger where payment_status <> 'paid'
"""
