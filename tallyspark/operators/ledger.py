"""The sales ledger: what each live sale has collected and still owes.

Balances are derived on read, never stored.  The payment rollup is one
aggregation per sale id; it is joined once to the live sales and their
dimension names.  Every report reads the ledger (or the payments of the
sales it selects) after the shared filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import PAYMENT_MODES

LEDGER_COLUMNS = (
    "id", "customer_name", "customer_phone", "customer_email", "product_id",
    "salesperson_id", "sale_price", "sale_date", "notes", "created_at", "updated_at",
    "gender", "age", "profession", "source", "city", "product_name",
    "salesperson_name", "collected", "outstanding", "payment_status",
    "last_paid_on", "payment_count", "last_mode",
)


def live_rows(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.where(F.col("deleted_at").isNull())


PAYMENT_COLUMNS = ("id", "sale_id", "amount", "mode", "paid_on", "reference", "created_at")


def live_payments(payments: DataFrame, columns: tuple[str, ...] = PAYMENT_COLUMNS) -> DataFrame:
    """Counted payments: not deleted, each payment once, with ``columns``.

    The deletion filter runs before the de-duplication so it reaches the
    Parquet scan.  Rows that share a payment id are identical delivery
    copies, so a distinct over the needed columns is exact; it plans as a
    hash aggregation with a map-side partial step (keying on ``id`` and
    keeping the first of the other columns would need a sort aggregation).
    """
    return live_rows(payments).select(*columns).distinct()


# Multiplier that separates the day count from the payment id in the
# ordering key; any BIGINT id fits below it.
_DAY_SCALE = "100000000000000000000"


def _modes() -> Column:
    return F.array(*[F.lit(m) for m in PAYMENT_MODES])


def last_payment_key(paid_on: Column, payment_id: Column) -> Column:
    """(paid_on, id) as one exact DECIMAL that orders like the pair."""
    days = F.datediff(paid_on, F.lit(dt.date(1970, 1, 1))).cast("decimal(10,0)")
    return days * F.lit(_DAY_SCALE).cast("decimal(21,0)") + payment_id.cast("decimal(20,0)")


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per sale id over counted payments: collected, count, last date and mode.

    The last mode belongs to the payment with the greatest ``(paid_on, id)``,
    not the last row stored.  To keep the whole rollup a hash aggregation
    (a string-valued ``max_by`` would force a sort-based one), the pair is
    one exact decimal key and a vocabulary mode is carried as its position;
    only payments whose mode is outside the vocabulary (rare, dirty rows)
    are aggregated by string and joined back per sale.  Partial aggregation
    runs before the shuffle, so a sale with very many payments does not
    overload one task.
    """
    live = live_payments(payments, ("id", "sale_id", "amount", "mode", "paid_on")).select(
        "sale_id", "amount", "paid_on", "mode",
        last_payment_key(F.col("paid_on"), F.col("id")).alias("_key"),
        F.coalesce(F.array_position(_modes(), F.col("mode")), F.lit(0)).cast("int").alias("_code"),
    )
    main = live.groupBy("sale_id").agg(
        F.sum("amount").alias("collected"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max("paid_on").alias("last_paid_on"),
        F.max("_key").alias("_last_key"),
        F.max_by("_code", "_key").alias("_last_code"),
    )
    other = live.where(F.col("_code") == 0).groupBy(F.col("sale_id").alias("_other_sale")).agg(
        F.max_by("mode", "_key").alias("_other_mode"), F.max("_key").alias("_other_key")
    )
    last_mode = (
        F.when(F.col("_last_code") > 0, F.element_at(_modes(), F.col("_last_code")))
        .when(F.col("_last_key") == F.col("_other_key"), F.col("_other_mode"))
    )
    return main.join(other, F.col("sale_id") == F.col("_other_sale"), "left").select(
        "sale_id", "collected", "payment_count", "last_paid_on", last_mode.alias("last_mode")
    )


def settlement_status(collected: Column, price: Column) -> Column:
    """unpaid when nothing is collected (a free sale too), paid when the price is met."""
    return (
        F.when(collected <= 0, F.lit("unpaid"))
        .when(collected >= price, F.lit("paid"))
        .otherwise(F.lit("partial"))
    )


def named_sales(sales: DataFrame, products: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Live sales with their product and salesperson names.

    Inner joins: a sale whose product or salesperson is missing is not in
    the ledger; inactive dimensions still are.
    """
    prod = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"))
    people = (
        salespeople.select(F.col("id").alias("_spid"), F.col("name").alias("salesperson_name"))
    )
    return (
        live_rows(sales)
        .join(prod, F.col("product_id") == F.col("_pid"))
        .join(people, F.col("salesperson_id") == F.col("_spid"))
        .drop("_pid", "_spid")
    )


def restrict_to_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``ids`` (one column of ids).

    Adaptive execution ships few ids to every task and shuffles many.
    """
    keep = ids.select(F.col(ids.columns[0]).alias("_keep_id")).distinct()
    return df.join(keep, F.col(key) == F.col("_keep_id"), "left_semi")


def sales_ledger(sales: DataFrame, payments: DataFrame, products: DataFrame, salespeople: DataFrame,
                 sale_filter: Column | None = None, sale_ids: DataFrame | None = None) -> DataFrame:
    """One row per live sale with names, collected, balance, status and last payment.

    ``sale_filter`` is a condition on stored sale columns (date range,
    product, salesperson, customer).  It is applied to the sales scan, and
    a semi join with the selected sales' ids drops other sales' payments before de-duplication and the rollup, so a narrow
    report does not aggregate every payment.  ``sale_ids`` (one column)
    restricts the ledger to those sales the same way, for jobs that only
    touch the sales named by a batch of requests.
    """
    if sale_ids is not None:
        sales = restrict_to_ids(sales, "id", sale_ids)
        payments = restrict_to_ids(payments, "sale_id", sale_ids)
    if sale_filter is not None:
        sales = sales.where(sale_filter)
        ids = live_rows(sales).select(F.col("id").alias("_keep_id"))
        payments = payments.join(ids, F.col("sale_id") == F.col("_keep_id"), "left_semi")
    rollup = payment_rollup(payments).withColumnRenamed("sale_id", "_sale_id")
    joined = named_sales(sales, products, salespeople).join(
        rollup, F.col("id") == F.col("_sale_id"), "left"
    )
    collected = F.coalesce(F.col("collected"), F.lit(0))
    return joined.select(
        *[c for c in LEDGER_COLUMNS[:18]],
        collected.alias("collected"),
        (F.col("sale_price") - collected).alias("outstanding"),
        settlement_status(collected, F.col("sale_price")).alias("payment_status"),
        "last_paid_on",
        F.coalesce(F.col("payment_count"), F.lit(0).cast("long")).alias("payment_count"),
        "last_mode",
    )


def payment_ledger(payments: DataFrame, sales: DataFrame, products: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Each counted payment of a live sale with its customer, date and names."""
    sale_side = named_sales(sales, products, salespeople).select(
        F.col("id").alias("_sale_id"), "customer_name", "customer_phone", "sale_date",
        "product_id", "salesperson_id", "product_name", "salesperson_name",
    )
    return (
        live_payments(payments)
        .join(sale_side, F.col("sale_id") == F.col("_sale_id"))
        .select(
            "id", "sale_id", "amount", "mode", "paid_on", "reference", "created_at",
            "customer_name", "customer_phone", "sale_date", "product_id",
            "salesperson_id", "product_name", "salesperson_name",
        )
    )


def scoped_payments(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Counted payments of the sales a (filtered) ledger holds.

    The ledger's date range selects by sale date, so payments dated outside
    it still count.  A semi join keeps payments once whatever the ledger.
    """
    ids = ledger.select(F.col("id").alias("_sale_id"))
    return (
        live_payments(payments, ("id", "sale_id", "amount", "mode", "paid_on"))
        .join(ids, F.col("sale_id") == F.col("_sale_id"), "left_semi")
    )


# Oracle for the ledger, in DuckDB SQL over the stored tables.
SALES_LEDGER_SQL = """
with pay as (
  select distinct on (id) * from payments where deleted_at is null order by id
), roll as (
  select sale_id, sum(amount) as collected, count(*) as payment_count,
         max(paid_on) as last_paid_on, arg_max(mode, (paid_on, id)) as last_mode
  from pay group by sale_id
)
select s.id, s.customer_name, s.customer_phone, s.customer_email, s.product_id,
       s.salesperson_id, s.sale_price, s.sale_date, s.notes, s.created_at, s.updated_at,
       s.gender, s.age, s.profession, s.source, s.city,
       p.name as product_name, sp.name as salesperson_name,
       cast(coalesce(r.collected, 0) as decimal(22,2)) as collected,
       cast(s.sale_price - coalesce(r.collected, 0) as decimal(23,2)) as outstanding,
       case when coalesce(r.collected, 0) <= 0 then 'unpaid'
            when coalesce(r.collected, 0) >= s.sale_price then 'paid'
            else 'partial' end as payment_status,
       r.last_paid_on, coalesce(r.payment_count, 0)::bigint as payment_count, r.last_mode
from course_sales s
join products p on p.id = s.product_id
join salespeople sp on sp.id = s.salesperson_id
left join roll r on r.sale_id = s.id
where s.deleted_at is null
"""

PAYMENT_ROLLUP_SQL = """
with pay as (
  select distinct on (id) * from payments where deleted_at is null order by id
)
select sale_id, cast(sum(amount) as decimal(22,2)) as collected, count(*)::bigint as payment_count,
       max(paid_on) as last_paid_on, arg_max(mode, (paid_on, id)) as last_mode
from pay group by sale_id
"""

PAYMENT_LEDGER_SQL = """
with pay as (
  select distinct on (id) * from payments where deleted_at is null order by id
)
select y.id, y.sale_id, y.amount, y.mode, y.paid_on, y.reference, y.created_at,
       s.customer_name, s.customer_phone, s.sale_date, s.product_id, s.salesperson_id,
       p.name as product_name, sp.name as salesperson_name
from pay y
join course_sales s on s.id = y.sale_id and s.deleted_at is null
join products p on p.id = s.product_id
join salespeople sp on sp.id = s.salesperson_id
"""
