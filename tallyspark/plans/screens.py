"""Whole screens as single jobs: the dashboard summary, the salesperson page
and the sales list.

Each screen evaluates the filtered ledger once: it is written (narrow
columns only) to the shared work folder and every panel reads that table,
instead of recomputing the payment rollup and joins per panel.  Panels are
aggregated before they are nested, so each nested array is bounded by a
dimension (salespeople, products, modes, sources, days) or by a page size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ledger as ledger_ops
from ..operators import listing, reports
from ..operators.filters import NO_FILTER, SalesFilter
from ..operators.joins import attach_row
from ..session import write_table

PANEL_COLUMNS = (
    "id", "customer_name", "customer_phone", "product_id", "product_name", "salesperson_id",
    "salesperson_name", "sale_price", "sale_date", "created_at", "collected", "outstanding",
    "payment_status", "gender", "age", "profession", "source",
)


def _nested(panel: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """A panel as one row holding its rows as an ordered array of structs."""
    fields = panel.columns
    keyed = panel.select(F.struct(*order).alias("_k"), F.struct(*fields).alias("_v"))
    return keyed.agg(F.transform(F.sort_array(F.collect_list(F.struct("_k", "_v"))), lambda e: e["_v"]).alias(name))


def _one_row(frames: list[DataFrame]) -> DataFrame:
    return reduce(attach_row, frames)


def narrow_ledger(spark: SparkSession, sales, payments, products, salespeople, flt: SalesFilter) -> DataFrame:
    """The filtered ledger's report columns, written once and read back."""
    full = ledger_ops.sales_ledger(sales, payments, products, salespeople)
    table, _ = write_table(flt.apply(full).select(*PANEL_COLUMNS), spark, "screen_ledger")
    return table


def dashboard_summary(spark: SparkSession, sales, payments, products, salespeople,
                      flt: SalesFilter = NO_FILTER) -> DataFrame:
    """One nested summary record for a filter: KPIs, leaderboard, product, mode,
    source, profession and gender panels, daily trend and top balances."""
    led = narrow_ledger(spark, sales, payments, products, salespeople, flt)
    scoped = ledger_ops.scoped_payments(payments, led)
    kpi = reports.kpis(led).select(F.struct("*").alias("kpis"))
    fused = reports.panels_from_rollup(reports.panel_rollup(led))
    pay = reports.payment_panels(scoped)
    panels = [
        kpi,
        _nested(fused["leaderboard"], "leaderboard", [F.col("position")]),
        _nested(fused["by_product"], "by_product", [F.col("position")]),
        _nested(pay["by_mode"], "by_mode", [F.col("position")]),
        _nested(pay["daily"], "trend", [F.col("date")]),
        _nested(listing.top_outstanding(led), "top_outstanding", [F.col("position")]),
        _nested(fused["by_source"], "by_source", [F.col("position")]),
        _nested(fused["by_profession"], "by_profession", [F.col("position")]),
        _nested(fused["by_gender"], "by_gender", [F.col("position")]),
    ]
    return _one_row(panels).select(F.lit(repr(flt)).alias("filter"), "*")


def salesperson_drilldown(spark: SparkSession, sales, payments, products, salespeople,
                          flt: SalesFilter = NO_FILTER, k: int = 10) -> DataFrame:
    """The salesperson page for every salesperson with sales in one job: per
    product name, per status and the newest sales, nested per person."""
    led = narrow_ledger(spark, sales, payments, products, salespeople, flt.with_salesperson(None))
    per_product = led.groupBy("salesperson_id", "product_name").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("sale_price").alias("expected"),
        F.sum("collected").alias("collected"),
    )
    products_nested = per_product.groupBy("salesperson_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(
                (-F.col("collected")).alias("_k1"), F.col("product_name").alias("_k2"),
                F.struct("product_name", "sale_count", "expected", "collected").alias("_v")))),
            lambda e: e["_v"]).alias("products")
    )
    statuses = led.groupBy("salesperson_id", "payment_status").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("outstanding").alias("outstanding")
    ).groupBy("salesperson_id").agg(
        F.sort_array(F.collect_list(F.struct("payment_status", "sale_count", "outstanding"))).alias("statuses")
    )
    recent = listing.salesperson_recent(led, k).groupBy("salesperson_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct(
            "rank", "id", "customer_name", "product_name", "sale_price", "collected", "payment_status",
            "sale_date"))), lambda e: e).alias("recent")
    )
    names = led.select("salesperson_id", "salesperson_name").distinct()
    return names.join(products_nested, "salesperson_id").join(statuses, "salesperson_id").join(
        recent, "salesperson_id"
    )


def sales_list(spark: SparkSession, sales, payments, products, salespeople, flt: SalesFilter = NO_FILTER,
               sort: str | None = None, direction: str | None = None, page=1, limit=None) -> DataFrame:
    """The list screen: totals of the whole filter, page bounds and one sorted page."""
    led = narrow_ledger(spark, sales, payments, products, salespeople, flt)
    totals = reports.list_totals(led)
    bounds = listing.page_bounds(totals, page, limit).select(
        F.struct("first_row", "last_row", "page_count").alias("bounds")
    )
    rows = listing.sales_page(led, sort, direction, page, limit)
    page_rows = rows.agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", F.struct(*PANEL_COLUMNS).alias("row")))),
                    lambda e: F.struct(e["position"].alias("position"), e["row"].alias("row"))).alias("page")
    )
    return _one_row([totals.select(F.struct("*").alias("totals")), bounds, page_rows])
