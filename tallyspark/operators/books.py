"""The books over time: what was owed at each month's end, how fast each month's
sales are paid, and sales that were entered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import whole_percent
from .joins import attach_row
from .ledger import SALES_LEDGER_SQL, settlement_status

ALIKE = ("customer_name", "customer_phone", "customer_email", "product_id", "salesperson_id", "sale_price", "sale_date",
         "notes", "gender", "age", "profession", "source", "city")

ROWS_A_TASK = 500_000

_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def _month(when: Column) -> Column:
    return F.trunc(when, "month")


def _months(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("interval 1 month")))


def _prices(sales: DataFrame, edits: DataFrame) -> DataFrame:
    """Each sale's first price, and the change of price in every month that had some: ``sale_id``, ``month``, ``price``.

    An edit's old price held until then, so a month leaves the price at the
    next edit's old one, or at the current price.  Edits are first reduced to
    one row for each sale and month.  Both tables come split by sale.
    """
    old = edits.withColumn("old", F.when(F.col("old_value").rlike(_DECIMAL), F.trim("old_value").try_cast("decimal(12,2)")))
    edited = old.where("old is not null").groupBy("sale_id", _month(F.col("changed_at")).alias("month")).agg(
        F.min_by("old", F.struct("changed_at", "id")).alias("old"))
    order = Window.partitionBy("sale_id").orderBy("month")
    known = edited.join(sales.select("sale_id", "sale_price"), "sale_id").select(
        "sale_id", "month", "old", F.coalesce(F.lead("old").over(order), "sale_price").alias("new"), F.row_number().over(order).alias("nth"))
    start = sales.select("sale_id", "sale_price").join(
        known.where("nth = 1").select("sale_id", "old"), "sale_id", "left").select(
        "sale_id", F.lit(None).cast("date").alias("month"), F.coalesce("old", "sale_price").alias("price"))
    return start.unionByName(known.select("sale_id", "month", (F.col("new") - F.col("old")).alias("price")))


def month_end_receivables(sales: DataFrame, payments: DataFrame, products: DataFrame, salespeople: DataFrame, audit: DataFrame) -> DataFrame:
    """What customers owed at the end of every month, by the books as they stood then.

    Entries, edits and deletions count from the month in which they were made,
    whatever day they speak of.  Each becomes a dated plus or minus of one sale;
    a sale's running sums give its state after each month in which something
    happened, and only the differences between states are added up over months.
    Sales are spread over as many tasks as their number asks for, so that no task
    grows with the tables.
    """
    rows = sum(table.count() for table in (sales, payments, audit))
    tasks = max(int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_A_TASK)

    def by_sale(table: DataFrame) -> DataFrame:
        return table.repartition(tasks, "sale_id")

    span = sales.agg(_month(F.min("created_at")).alias("first"), _month(F.max("created_at")).alias("last"))
    named = sales.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi").join(
        salespeople.select(F.col("id").alias("salesperson_id")), "salesperson_id", "left_semi")

    def events(rows: DataFrame, month: Column, live=0, price=0, paid=0) -> DataFrame:
        return rows.select("sale_id", month.alias("month"), F.lit(live).cast("int").alias("live"),
                           F.lit(price).cast("decimal(22,2)").alias("price"), F.lit(paid).cast("decimal(22,2)").alias("paid"))

    entered = by_sale(named.select(F.col("id").alias("sale_id"), "sale_price", "created_at", "deleted_at"))
    edits = by_sale(audit.where("field = 'sale_price'").select("id", "sale_id", "old_value", "changed_at"))
    received = by_sale(payments.select("id", "sale_id", "amount", "created_at", "deleted_at")).distinct()
    gone = _month(F.greatest("created_at", "deleted_at"))
    all_events = (
        events(entered, _month(F.col("created_at")), live=1)
        .unionByName(events(entered.where("deleted_at is not null"), gone, live=-1))
        .unionByName(events(_prices(entered, edits), F.col("month"), price=F.col("price")))
        .unionByName(events(received, _month(F.col("created_at")), paid=F.col("amount")))
        .unionByName(events(received.where("deleted_at is not null"), gone, paid=-F.col("amount"))))
    steps = all_events.groupBy("sale_id", "month").agg(*[F.sum(c).alias(c) for c in ("live", "price", "paid")])
    order = Window.partitionBy("sale_id").orderBy(F.col("month").asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = steps.select("sale_id", "month", *[F.sum(c).over(so_far).alias(c) for c in ("live", "price", "paid")])
    counts = F.col("live") > 0
    is_open = counts & (settlement_status(F.col("paid"), F.col("price")) != "paid")
    measures = {"sale_count": counts.cast("long"), "expected": F.when(counts, F.col("price")).otherwise(0),
                "collected": F.when(counts, F.col("paid")).otherwise(0), "open_count": is_open.cast("long")}
    state = state.select("sale_id", "month", *[v.alias(n) for n, v in measures.items()])
    changes = state.select("month", *[(F.col(n) - F.coalesce(F.lag(n).over(order), F.lit(0))).alias(n) for n in measures])

    # From here on there is one row for each month.
    monthly = changes.groupBy("month").agg(*[F.sum(n).alias(n) for n in measures])
    calendar = span.where("first is not null").select(_months(F.col("first"), F.col("last")).alias("month"))
    total = Window.orderBy(F.col("month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = calendar.join(monthly, "month", "left").select("month", *[F.sum(F.coalesce(n, F.lit(0))).over(total).alias(n) for n in measures])
    return rows.select(
        F.last_day("month").alias("month_end"), "sale_count", F.col("expected").cast("decimal(22,2)").alias("expected"),
        F.col("collected").cast("decimal(32,2)").alias("collected"),
        (F.col("expected") - F.col("collected")).cast("decimal(33,2)").alias("outstanding"), "open_count")


def collection_cohorts(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """How much of each sale month's expected money had come in so many months later.

    ``payments`` are the ledger's payments with their ``sale_date``.  Every month
    of sale has a row for each month up to the latest one of any sale or payment;
    money dated before the sale month counts as of month 0.
    """
    expected = ledger.groupBy(_month(F.col("sale_date")).alias("sale_month")).agg(F.sum("sale_price").alias("expected"))

    def number(month: Column) -> Column:
        return F.year(month) * 12 + F.month(month)

    after = F.greatest(number(F.col("paid_on")) - number(F.col("sale_date")), F.lit(0))
    collected = payments.groupBy(_month(F.col("sale_date")).alias("sale_month"), after.alias("months_after")).agg(F.sum("amount").alias("collected"))
    last = ledger.agg(F.max("sale_date").alias("day")).unionByName(payments.agg(F.max("paid_on").alias("day"))).agg(F.max("day").alias("last"))
    grid = attach_row(expected, last).select(
        "sale_month", "expected", F.explode(F.sequence(F.lit(0), number(F.col("last")) - number(F.col("sale_month")))).alias("months_after"))
    so_far = Window.partitionBy("sale_month").orderBy("months_after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = grid.join(collected, ["sale_month", "months_after"], "left").withColumn("collected", F.coalesce("collected", F.lit(0)))
    rows = rows.withColumn("to_date", F.sum("collected").over(so_far))
    return rows.select(
        "sale_month", "months_after", F.col("expected").cast("decimal(22,2)").alias("expected"), F.col("collected").cast("decimal(22,2)").alias("collected"),
        F.col("to_date").cast("decimal(32,2)").alias("collected_to_date"), whole_percent(F.col("to_date"), F.col("expected")).alias("rate_pct"))


def repeated_sales(ledger: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Sales that repeat an equal one entered at most ``max_minutes`` before, with what was paid on both.

    Equal means the same in every entered field as stored, null included.  Each
    sale is set beside the one entered just before it: like sales are ordered
    within stretches of ``max_minutes``, and each stretch also holds the rows of
    the one before it, so that however many are alike, none are paired up and no
    task holds more than two stretches.
    """
    width = max(1, max_minutes) * 60
    stretch = F.floor(F.unix_seconds("created_at") / width)
    rows = ledger.select(*ALIKE, "id", "created_at", "collected", "outstanding", F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
    order = Window.partitionBy(*ALIKE, "stretch").orderBy("created_at", "id")
    before = F.lag(F.struct("id", "created_at", "collected")).over(order)
    rows = rows.withColumn("before", before).where(F.col("stretch") == stretch)
    near = F.unix_micros("created_at") - F.unix_micros("before.created_at") <= max_minutes * 60_000_000
    return rows.where(near).select(
        "id", F.col("before.id").alias("repeat_of"), "collected", "outstanding", F.col("before.collected").alias("original_collected"))


MONTH_END_RECEIVABLES_SQL = """
with ends as (
  select unnest(generate_series(date_trunc('month', (select min(created_at) from course_sales)),
                                date_trunc('month', (select max(created_at) from course_sales)), interval 1 month)) + interval 1 month as t
),
named as (select * from course_sales s where exists (select 1 from products p where p.id = s.product_id)
                                         and exists (select 1 from salespeople p where p.id = s.salesperson_id)),
edits as (select *, try_cast(old_value as decimal(12,2)) as old from sale_audit
          where field = 'sale_price' and try_cast(old_value as decimal(12,2)) is not null),
first_edit as (select e.t, a.sale_id, arg_min(a.old, (a.changed_at, a.id)) as old from ends e join edits a on a.changed_at >= e.t group by 1, 2),
paid as (select e.t, p.sale_id, sum(p.amount) as collected from ends e
         join (select distinct * from payments) p on p.created_at < e.t and (p.deleted_at is null or p.deleted_at >= e.t) group by 1, 2),
state as (
  select e.t, s.id, coalesce(f.old, s.sale_price) as price, coalesce(p.collected, 0) as collected
  from ends e join named s on s.created_at < e.t and (s.deleted_at is null or s.deleted_at >= e.t)
  left join first_edit f on f.t = e.t and f.sale_id = s.id left join paid p on p.t = e.t and p.sale_id = s.id
)
select cast(e.t - interval 1 day as date) as month_end, count(s.id) as sale_count, coalesce(sum(s.price), 0)::decimal(22,2) as expected,
       coalesce(sum(s.collected), 0)::decimal(32,2) as collected, (coalesce(sum(s.price), 0) - coalesce(sum(s.collected), 0))::decimal(33,2) as outstanding,
       count(*) filter (where s.id is not null and not (s.collected > 0 and s.collected >= s.price)) as open_count
from ends e left join state s on s.t = e.t group by e.t
"""

COLLECTION_COHORTS_SQL = "with ledger as (" + SALES_LEDGER_SQL + """),
paid as (select l.id, l.sale_date, p.paid_on, p.amount from (select distinct * from payments) p join ledger l on l.id = p.sale_id where p.deleted_at is null),
last as (select date_trunc('month', greatest((select max(sale_date) from ledger), (select max(paid_on) from paid))) as m),
months as (select date_trunc('month', sale_date) as sale_month, sum(sale_price) as expected from ledger group by 1),
grid as (select sale_month, expected, unnest(range(0, date_diff('month', sale_month, (select m from last)) + 1)) as months_after from months),
sums as (select g.*, (select coalesce(sum(amount), 0) from paid p where date_trunc('month', p.sale_date) = g.sale_month
                      and greatest(0, date_diff('month', date_trunc('month', p.sale_date), date_trunc('month', p.paid_on))) = g.months_after) as collected,
                (select coalesce(sum(amount), 0) from paid p where date_trunc('month', p.sale_date) = g.sale_month
                      and date_diff('month', date_trunc('month', p.sale_date), date_trunc('month', p.paid_on)) <= g.months_after) as to_date from grid g)
select sale_month::date as sale_month, months_after::int as months_after, expected::decimal(22,2) as expected, collected::decimal(22,2) as collected,
       to_date::decimal(32,2) as collected_to_date, case when expected = 0 then 0 else floor((200 * to_date + expected) / (2 * expected)) end::bigint as rate_pct
from sums
"""

REPEATED_SALES_SQL = "with ledger as (" + SALES_LEDGER_SQL + """)
select b.id, arg_max(a.id, (a.created_at, a.id)) as repeat_of, any_value(b.collected) as collected, any_value(b.outstanding) as outstanding,
       arg_max(a.collected, (a.created_at, a.id)) as original_collected
from ledger b join ledger a on a.customer_phone = b.customer_phone and a.created_at >= b.created_at - interval 60 minute
  and (a.created_at, a.id) < (b.created_at, b.id) and """ + " and ".join(f"a.{c} is not distinct from b.{c}" for c in ALIKE) + """
group by b.id
"""
