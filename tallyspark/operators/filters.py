"""The shared sales filter and the simple ledger selections.

One ``SalesFilter`` drives the list, the export and every report, so all of
them select the same sales.  Its predicates on sale date, product,
salesperson and customer reach the sales scan; the status predicate needs
the payment rollup and applies above the ledger join.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import contains_pattern, py_trim
from ..schemas import PAYMENT_STATUSES
from .ledger import SALES_LEDGER_SQL


class FilterError(ValueError):
    """A filter value is malformed; the job fails instead of matching nothing."""


_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _last(value: Any) -> Any:
    """Repeated parameters arrive as lists; the last value wins."""
    if isinstance(value, (list, tuple)):
        return value[-1] if value else None
    return value


def _blank(value: Any) -> bool:
    return value is None or (isinstance(value, str) and value == "")


def parse_date(value: Any, label: str) -> dt.date | None:
    value = _last(value)
    if _blank(value):
        return None
    if isinstance(value, dt.date):
        return value
    text = str(value)
    try:
        if not _ISO_DATE.match(text):
            raise ValueError(text)
        return dt.date.fromisoformat(text)
    except ValueError:
        raise FilterError(f"{label} date is invalid: {value!r}") from None


def parse_id(value: Any, label: str) -> int | None:
    value = _last(value)
    if _blank(value):
        return None
    try:
        number = float(str(value).strip()) if not isinstance(value, (int, float)) else float(value)
    except ValueError:
        raise FilterError(f"{label} is invalid: {value!r}") from None
    if not number.is_integer() or number < 1:
        raise FilterError(f"{label} is invalid: {value!r}")
    return int(number)


@dataclasses.dataclass(frozen=True)
class SalesFilter:
    """Optional bounds and equalities over the ledger, ANDed together."""

    date_from: dt.date | None = None
    date_to: dt.date | None = None
    product_id: int | None = None
    salesperson_id: int | None = None
    status: str | None = None
    q: str | None = None

    @classmethod
    def parse(cls, params: Mapping[str, Any] | None = None) -> SalesFilter:
        """Build a filter from request-style parameters.

        Blank values are ignored, the last of repeated values wins and a
        malformed value raises ``FilterError``.
        """
        params = params or {}
        status = _last(params.get("status"))
        if _blank(status):
            status = None
        elif status not in PAYMENT_STATUSES:
            raise FilterError(f"status is invalid: {status!r}")
        q = _last(params.get("q"))
        return cls(
            date_from=parse_date(params.get("from"), "from"),
            date_to=parse_date(params.get("to"), "to"),
            product_id=parse_id(params.get("product_id"), "product_id"),
            salesperson_id=parse_id(params.get("salesperson_id"), "salesperson_id"),
            status=status,
            q=None if _blank(q) else str(q),
        )

    def with_salesperson(self, salesperson_id: int | None) -> SalesFilter:
        """The same filter for one salesperson, replacing any given one."""
        return dataclasses.replace(self, salesperson_id=salesperson_id)

    def sale_condition(self) -> Column:
        """Predicates on stored sale columns only (pushed to the scan)."""
        cond = F.lit(True)
        if self.date_from is not None:
            cond = cond & (F.col("sale_date") >= F.lit(self.date_from))
        if self.date_to is not None:
            cond = cond & (F.col("sale_date") <= F.lit(self.date_to))
        if self.product_id is not None:
            cond = cond & (F.col("product_id") == F.lit(self.product_id))
        if self.salesperson_id is not None:
            cond = cond & (F.col("salesperson_id") == F.lit(self.salesperson_id))
        if self.q is not None:
            cond = cond & customer_match(self.q)
        return cond

    def sale_months(self) -> tuple[str | None, str | None] | None:
        """The yyyy-MM range the date bounds fall in, for month-partitioned sales."""
        if self.date_from is None and self.date_to is None:
            return None
        first = self.date_from.strftime("%Y-%m") if self.date_from else None
        last = self.date_to.strftime("%Y-%m") if self.date_to else None
        return first, last

    def narrows_sales(self) -> bool:
        """Whether any predicate on stored sale columns is set."""
        return any(v is not None for v in (self.date_from, self.date_to, self.product_id, self.salesperson_id, self.q))

    def condition(self) -> Column:
        cond = self.sale_condition()
        if self.status is not None:
            cond = cond & (F.col("payment_status") == F.lit(self.status))
        return cond

    def apply(self, ledger: DataFrame) -> DataFrame:
        return ledger.where(self.condition())


NO_FILTER = SalesFilter()

# The columns a filter reads, listed first in the filter job's output.
FILTER_KEY_COLUMNS = (
    "id", "sale_date", "product_id", "salesperson_id", "payment_status", "customer_name", "customer_phone",
)


def customer_match(q: str) -> Column:
    """Name or phone contains the trimmed text, ignoring case.

    ``%`` and ``_`` keep their wildcard meaning; a search of only white space
    matches every row.
    """
    pattern = contains_pattern(py_trim(q) or "")
    return F.col("customer_name").ilike(pattern) | F.col("customer_phone").ilike(pattern)


def filter_sales(ledger: DataFrame, flt: SalesFilter | Mapping[str, Any] | None = None) -> DataFrame:
    if not isinstance(flt, SalesFilter):
        flt = SalesFilter.parse(flt)
    return flt.apply(ledger)


def search_customers(ledger: DataFrame, q: str) -> DataFrame:
    return ledger.where(customer_match(q))


RECENT_PRESETS = {"7": 7, "30": 30, "90": 90}


def filter_recent(ledger: DataFrame, preset: str | int, as_of: dt.date) -> DataFrame:
    """Sales dated within the last 7, 30 or 90 days ending ``as_of``, or all."""
    key = str(preset)
    if key == "all":
        return ledger
    if key not in RECENT_PRESETS:
        raise FilterError(f"unknown preset {preset!r}")
    start = as_of - dt.timedelta(days=RECENT_PRESETS[key] - 1)
    return ledger.where(F.col("sale_date").between(F.lit(start), F.lit(as_of)))


def open_balances(ledger: DataFrame) -> DataFrame:
    """Sales not fully paid; a free sale with no payment is open with balance 0."""
    return ledger.where(F.col("payment_status") != "paid")


def active_options(products: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Active products and salespeople for filter choices, numbered by name then id."""
    from pyspark.sql import Window

    rows = products.where("active").select(F.lit("product").alias("dimension"), "id", "name").unionByName(
        salespeople.where("active").select(F.lit("salesperson").alias("dimension"), "id", "name")
    )
    w = Window.partitionBy("dimension").orderBy("name", "id")
    return rows.select("dimension", F.row_number().over(w).cast("long").alias("position"), "id", "name")


# Oracles for the selections with the parameters the jobs use, in DuckDB SQL.
_WITH_LEDGER = "with ledger as (" + SALES_LEDGER_SQL + ")"

FILTER_SALES_SQL = _WITH_LEDGER + """
select id, sale_date, product_id, salesperson_id, payment_status, customer_name, customer_phone,
       * exclude (id, sale_date, product_id, salesperson_id, payment_status, customer_name, customer_phone)
from ledger
"""

FILTER_RECENT_SQL = _WITH_LEDGER + """
select id, sale_date from ledger where sale_date between date '2026-12-31' - 89 and date '2026-12-31'
"""

SEARCH_CUSTOMERS_SQL = _WITH_LEDGER + """
select id, customer_name, customer_phone from ledger
where lower(customer_name) like '%9%' or lower(customer_phone) like '%9%'
"""

SCOPED_PAYMENTS_SQL = _WITH_LEDGER + """
select distinct on (id) id, sale_id, amount, mode, paid_on from payments
where deleted_at is null and sale_id in (select id from ledger) order by id
"""

ACTIVE_OPTIONS_SQL = """
select 'product' as dimension, row_number() over (order by name, id)::bigint as position, id, name
from products where active
union all
select 'salesperson', row_number() over (order by name, id)::bigint, id, name
from salespeople where active
"""
