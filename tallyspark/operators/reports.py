"""Dashboard panels over a filtered ledger ``L`` or its payments ``P``.

Every panel is one aggregation.  Spark splits each into a partial
aggregation before the shuffle and a final one after it, so hot groups
(a salesperson with a large share of sales) never gather in one task.
Positions are numbered over the aggregated rows only, never over a fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import div_half_up, whole_percent
from ..schemas import NOT_RECORDED
from .ledger import SALES_LEDGER_SQL

AVG_TICKET = T.DecimalType(22, 2)


def _money_sum(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _position(*order: Column) -> Column:
    return F.row_number().over(Window.orderBy(*order)).cast("long")


def kpis(ledger: DataFrame) -> DataFrame:
    """Headline figures; one row of zeros when nothing matches."""
    agg = ledger.agg(
        F.count(F.lit(1)).alias("sale_count"),
        _money_sum("sale_price").alias("expected"),
        _money_sum("collected").alias("collected"),
        _money_sum("outstanding").alias("outstanding"),
        F.count_if(F.col("payment_status") == "paid").alias("paid_count"),
        F.count_if(F.col("payment_status") == "partial").alias("partial_count"),
        F.count_if(F.col("payment_status") == "unpaid").alias("unpaid_count"),
    )
    return agg.select(
        "sale_count", "expected", "collected", "outstanding",
        F.coalesce(div_half_up(F.col("expected"), F.col("sale_count"), 2, AVG_TICKET),
                   F.lit(0).cast(AVG_TICKET)).alias("avg_ticket"),
        "paid_count", "partial_count", "unpaid_count",
    )


def list_totals(ledger: DataFrame) -> DataFrame:
    """Totals of the whole filtered list, not of one page."""
    return ledger.agg(
        F.count(F.lit(1)).alias("total"),
        _money_sum("sale_price").alias("expected"),
        _money_sum("collected").alias("collected"),
        _money_sum("outstanding").alias("outstanding"),
    )


def leaderboard(ledger: DataFrame) -> DataFrame:
    """Per salesperson with sales: count, money and average ticket, most collected first."""
    agg = ledger.groupBy("salesperson_id", "salesperson_name").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("sale_price").alias("expected"),
        F.sum("collected").alias("collected"),
        F.sum("outstanding").alias("outstanding"),
    )
    return agg.select(
        _position(F.desc("collected"), F.asc("salesperson_id")).alias("position"),
        "salesperson_id", "salesperson_name", "sale_count", "expected", "collected", "outstanding",
        div_half_up(F.col("expected"), F.col("sale_count"), 2, AVG_TICKET).alias("avg_ticket"),
    )


def leaderboard_rank(ledger: DataFrame) -> DataFrame:
    """Ranks 1..n by money collected; ties never share a rank."""
    return leaderboard(ledger).select("salesperson_id", "collected", F.col("position").alias("rank"))


def relative_to_leader(panel: DataFrame, measure: str = "collected", key: str = "salesperson_id") -> DataFrame:
    """Each row's measure as a percent of the largest, capped at 100.

    The base is at least 1, so an all-zero panel gives zeros.
    """
    top = F.max(measure).over(Window.partitionBy())
    base = F.greatest(top.cast("double"), F.lit(1.0))
    return panel.select(
        key, measure, F.least(F.lit(100.0), F.col(measure).cast("double") * 100.0 / base).alias("pct")
    )


def by_product(ledger: DataFrame) -> DataFrame:
    """Per product id with sales, most collected first; similar names stay apart."""
    agg = ledger.groupBy("product_id", "product_name").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("sale_price").alias("expected"),
        F.sum("collected").alias("collected"),
        F.sum("outstanding").alias("outstanding"),
    )
    return agg.select(
        _position(F.desc("collected"), F.asc("product_id")).alias("position"),
        "product_id", "product_name", "sale_count", "expected", "collected", "outstanding",
    )


def by_mode(payments: DataFrame) -> DataFrame:
    """Money and count per payment mode as stored."""
    agg = payments.groupBy("mode").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("collected")
    )
    return agg.select(
        _position(F.desc("collected"), F.asc("mode")).alias("position"), "mode", "payment_count", "collected"
    )


def mode_share(payments: DataFrame) -> DataFrame:
    """Each mode's whole-percent share of money collected."""
    total = F.sum("collected").over(Window.partitionBy())
    return by_mode(payments).select(
        "mode", "collected", whole_percent(F.col("collected"), total).alias("share_pct")
    )


def daily_collections(payments: DataFrame) -> DataFrame:
    """Per payment day with a payment: money collected and payment count."""
    return payments.groupBy(F.col("paid_on").alias("date")).agg(
        F.sum("amount").alias("collected"), F.count(F.lit(1)).alias("payment_count")
    )


def _bucket(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(NOT_RECORDED)).alias(column)


def by_source(ledger: DataFrame) -> DataFrame:
    agg = ledger.groupBy(_bucket("source")).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("sale_price").alias("expected"),
        F.sum("collected").alias("collected"),
    )
    return agg.select(
        _position(F.desc("collected"), F.desc("sale_count"), F.asc("source")).alias("position"),
        "source", "sale_count", "expected", "collected",
    )


def source_share(ledger: DataFrame) -> DataFrame:
    """Each source's whole-percent share of the sale count, Not recorded included."""
    total = F.sum("sale_count").over(Window.partitionBy())
    return by_source(ledger).select(
        "source", "sale_count", whole_percent(F.col("sale_count"), total).alias("share_pct")
    )


def by_profession(ledger: DataFrame) -> DataFrame:
    agg = ledger.groupBy(_bucket("profession")).agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("collected").alias("collected")
    )
    return agg.select(
        _position(F.desc("sale_count"), F.asc("profession")).alias("position"),
        "profession", "sale_count", "collected",
    )


AVG_AGE = T.DecimalType(10, 1)


def by_gender(ledger: DataFrame) -> DataFrame:
    """Count and mean age to one decimal per gender; null when no age is known."""
    agg = ledger.groupBy(_bucket("gender")).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("age").alias("_age_sum"),
        F.count("age").alias("_age_n"),
    )
    return agg.select(
        _position(F.desc("sale_count"), F.asc("gender")).alias("position"),
        "gender", "sale_count",
        div_half_up(F.col("_age_sum"), F.col("_age_n"), 1, AVG_AGE).alias("avg_age"),
    )


def known_gender_summary(ledger: DataFrame) -> DataFrame:
    """Recorded genders plus the headline age of the largest group that has one."""
    known = by_gender(ledger).where(F.col("gender") != NOT_RECORDED)
    with_age = F.when(F.col("avg_age").isNotNull(), F.col("position"))
    lead = F.min_by("avg_age", with_age).over(Window.partitionBy())
    return known.select("gender", "sale_count", "avg_age", lead.alias("leading_group_avg_age"))


def collection_rate(kpi: DataFrame) -> DataFrame:
    """Percent of expected collected, amount still due floored at 0, open count."""
    return kpi.select(
        whole_percent(F.col("collected"), F.col("expected")).alias("rate_pct"),
        F.greatest(F.col("expected") - F.col("collected"), F.lit(0)).alias("due"),
        (F.col("partial_count") + F.col("unpaid_count")).alias("open_count"),
    )


def profile_coverage(ledger: DataFrame) -> DataFrame:
    """Whole percent of sales with no source, and with no profession."""
    agg = ledger.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("source").isNull()).alias("_no_source"),
        F.count_if(F.col("profession").isNull()).alias("_no_profession"),
    )
    return agg.select(
        whole_percent(F.col("_no_source"), F.col("_n")).alias("no_source_pct"),
        whole_percent(F.col("_no_profession"), F.col("_n")).alias("no_profession_pct"),
    )


def status_summary(ledger: DataFrame) -> DataFrame:
    """Count, collected and share of sales per payment status present."""
    agg = ledger.groupBy("payment_status").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("collected").alias("collected")
    )
    total = F.sum("sale_count").over(Window.partitionBy())
    return agg.select(
        "payment_status", "sale_count", "collected", whole_percent(F.col("sale_count"), total).alias("share_pct"),
    )


def salesperson_products(ledger: DataFrame) -> DataFrame:
    """Per product name (equal names merge): count, expected and collected."""
    agg = ledger.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("sale_price").alias("expected"),
        F.sum("collected").alias("collected"),
    )
    return agg.select(
        _position(F.desc("collected"), F.asc("product_name")).alias("position"),
        "product_name", "sale_count", "expected", "collected",
    )


def salesperson_statuses(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("payment_status").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("outstanding").alias("outstanding")
    )



# ------------------------------------------------------------ fused panels
#
# The dashboard needs six breakdowns of the same ledger.  Grouping sets
# compute them in one aggregation: the ledger is read once, each row is
# expanded to one copy per panel, partially aggregated per partition and
# shuffled once.  Each panel is then a filter on the grouping id.

_PANEL_SETS = {
    "salesperson": ("salesperson_id", "salesperson_name"),
    "product": ("product_id", "product_name"),
    "source": ("source",),
    "profession": ("profession",),
    "gender": ("gender",),
    "status": ("payment_status",),
}
_PANEL_KEYS = tuple(dict.fromkeys(k for keys in _PANEL_SETS.values() for k in keys))


def _grouping_id(keys: tuple[str, ...]) -> int:
    """The grouping id Spark assigns to a set: a 1 bit per key left out."""
    n = len(_PANEL_KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(_PANEL_KEYS) if k not in keys)


def panel_rollup(ledger: DataFrame) -> DataFrame:
    """All six ledger breakdowns in one grouping-sets aggregation."""
    base = ledger.select(
        "salesperson_id", "salesperson_name", "product_id", "product_name",
        _bucket("source"), _bucket("profession"), _bucket("gender"), "payment_status",
        "sale_price", "collected", "outstanding", "age",
    )
    return base.groupingSets([list(k) for k in _PANEL_SETS.values()], *_PANEL_KEYS).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("sale_price").alias("expected"),
        F.sum("collected").alias("collected"),
        F.sum("outstanding").alias("outstanding"),
        F.sum("age").alias("_age_sum"),
        F.count("age").alias("_age_n"),
        F.grouping_id().alias("_gid"),
    )


def _panel(rollup: DataFrame, name: str) -> DataFrame:
    return rollup.where(F.col("_gid") == _grouping_id(_PANEL_SETS[name]))


def panels_from_rollup(rollup: DataFrame) -> dict[str, DataFrame]:
    """The leaderboard and the product, source, profession, gender and status
    panels, each with the same columns as its direct form."""
    people = _panel(rollup, "salesperson")
    products = _panel(rollup, "product")
    sources = _panel(rollup, "source")
    professions = _panel(rollup, "profession")
    genders = _panel(rollup, "gender")
    return {
        "leaderboard": people.select(
            _position(F.desc("collected"), F.asc("salesperson_id")).alias("position"),
            "salesperson_id", "salesperson_name", "sale_count", "expected", "collected", "outstanding",
            div_half_up(F.col("expected"), F.col("sale_count"), 2, AVG_TICKET).alias("avg_ticket"),
        ),
        "by_product": products.select(
            _position(F.desc("collected"), F.asc("product_id")).alias("position"),
            "product_id", "product_name", "sale_count", "expected", "collected", "outstanding",
        ),
        "by_source": sources.select(
            _position(F.desc("collected"), F.desc("sale_count"), F.asc("source")).alias("position"),
            "source", "sale_count", "expected", "collected",
        ),
        "by_profession": professions.select(
            _position(F.desc("sale_count"), F.asc("profession")).alias("position"),
            "profession", "sale_count", "collected",
        ),
        "by_gender": genders.select(
            _position(F.desc("sale_count"), F.asc("gender")).alias("position"),
            "gender", "sale_count", div_half_up(F.col("_age_sum"), F.col("_age_n"), 1, AVG_AGE).alias("avg_age"),
        ),
        "status": _panel(rollup, "status").select("payment_status", "sale_count", "collected", "outstanding"),
    }


def payment_panels(payments: DataFrame) -> dict[str, DataFrame]:
    """The mode breakdown and the daily series in one grouping-sets aggregation."""
    rollup = payments.groupingSets([["mode"], ["paid_on"]], "mode", "paid_on").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("collected"),
        F.grouping_id().alias("_gid"),
    )
    modes = rollup.where(F.col("_gid") == 1)
    days = rollup.where(F.col("_gid") == 2)
    return {
        "by_mode": modes.select(
            _position(F.desc("collected"), F.asc("mode")).alias("position"), "mode", "payment_count", "collected"
        ),
        "daily": days.select(F.col("paid_on").alias("date"), "collected", "payment_count"),
    }

# Oracles for the panels, in DuckDB SQL over the stored tables with no
# filter.  Rounding is done on integer cents so both engines agree exactly.
_WITH_LEDGER = "with ledger as (" + SALES_LEDGER_SQL + ")"
_WITH_SCOPED = _WITH_LEDGER + """, scoped as (
  select distinct on (id) id, sale_id, amount, mode, paid_on from payments
  where deleted_at is null and sale_id in (select id from ledger) order by id
)"""

KPIS_SQL = _WITH_LEDGER + """
select count(*)::bigint as sale_count,
       cast(coalesce(sum(sale_price), 0) as decimal(22,2)) as expected,
       cast(coalesce(sum(collected), 0) as decimal(32,2)) as collected,
       cast(coalesce(sum(outstanding), 0) as decimal(33,2)) as outstanding,
       cast(case when count(*) = 0 then 0
            else ((2 * cast(sum(sale_price) * 100 as hugeint) + count(*)) // (2 * count(*))) / 100.0 end
            as decimal(22,2)) as avg_ticket,
       count(*) filter (where payment_status = 'paid')::bigint as paid_count,
       count(*) filter (where payment_status = 'partial')::bigint as partial_count,
       count(*) filter (where payment_status = 'unpaid')::bigint as unpaid_count
from ledger
"""

LIST_TOTALS_SQL = _WITH_LEDGER + """
select count(*)::bigint as total,
       cast(coalesce(sum(sale_price), 0) as decimal(22,2)) as expected,
       cast(coalesce(sum(collected), 0) as decimal(32,2)) as collected,
       cast(coalesce(sum(outstanding), 0) as decimal(33,2)) as outstanding
from ledger
"""

LEADERBOARD_SQL = _WITH_LEDGER + """, agg as (
  select salesperson_id, salesperson_name, count(*)::bigint as sale_count,
         cast(sum(sale_price) as decimal(22,2)) as expected,
         cast(sum(collected) as decimal(32,2)) as collected,
         cast(sum(outstanding) as decimal(33,2)) as outstanding,
         cast(((2 * cast(sum(sale_price) * 100 as hugeint) + count(*)) // (2 * count(*))) / 100.0
              as decimal(22,2)) as avg_ticket
  from ledger group by salesperson_id, salesperson_name
)
select row_number() over (order by collected desc, salesperson_id)::bigint as position,
       salesperson_id, salesperson_name, sale_count, expected, collected, outstanding, avg_ticket
from agg
"""

LEADERBOARD_RANK_SQL = "select salesperson_id, collected, position as rank from (" + LEADERBOARD_SQL + ")"

RELATIVE_TO_LEADER_SQL = """
select salesperson_id, collected,
       least(100.0, collected::double * 100.0 / greatest(max(collected) over ()::double, 1.0)) as pct
from (""" + LEADERBOARD_SQL + ")"

BY_PRODUCT_SQL = _WITH_LEDGER + """, agg as (
  select product_id, product_name, count(*)::bigint as sale_count,
         cast(sum(sale_price) as decimal(22,2)) as expected,
         cast(sum(collected) as decimal(32,2)) as collected,
         cast(sum(outstanding) as decimal(33,2)) as outstanding
  from ledger group by product_id, product_name
)
select row_number() over (order by collected desc, product_id)::bigint as position, *
from agg
"""

BY_MODE_SQL = _WITH_SCOPED + """, agg as (
  select mode, count(*)::bigint as payment_count, cast(sum(amount) as decimal(22,2)) as collected
  from scoped group by mode
)
select row_number() over (order by collected desc, mode)::bigint as position, mode, payment_count, collected
from agg
"""

MODE_SHARE_SQL = """
select mode, collected,
       case when sum(collected) over () <= 0 then 0
            else ((200 * cast(collected * 100 as hugeint) + cast(sum(collected) over () * 100 as hugeint))
                  // (2 * cast(sum(collected) over () * 100 as hugeint))) end::bigint as share_pct
from (""" + BY_MODE_SQL + ")"

DAILY_COLLECTIONS_SQL = _WITH_SCOPED + """
select paid_on as date, cast(sum(amount) as decimal(22,2)) as collected, count(*)::bigint as payment_count
from scoped group by paid_on
"""

FILL_DAY_GAPS_SQL = """
with daily as (""" + DAILY_COLLECTIONS_SQL + """),
cal as (
  select cast(unnest(generate_series(min(date), max(date), interval 1 day)) as date) as date
  from daily having min(date) is not null
)
select cal.date, cast(coalesce(daily.collected, 0) as decimal(22,2)) as collected
from cal left join daily on daily.date = cal.date
"""

TREND_STATISTICS_SQL = """
with series as (""" + FILL_DAY_GAPS_SQL + """)
select cast(coalesce(sum(collected), 0) as decimal(32,2)) as total,
       count(*)::bigint as day_count,
       case when count(*) > 0 then sum(collected)::double / count(*) end as daily_mean,
       arg_min(date, (-collected, date)) as best_day,
       cast(max(collected) as decimal(22,2)) as best_amount
from series
"""

BY_SOURCE_SQL = _WITH_LEDGER + """, agg as (
  select coalesce(source, 'Not recorded') as source, count(*)::bigint as sale_count,
         cast(sum(sale_price) as decimal(22,2)) as expected,
         cast(sum(collected) as decimal(32,2)) as collected
  from ledger group by 1
)
select row_number() over (order by collected desc, sale_count desc, source)::bigint as position, *
from agg
"""

SOURCE_SHARE_SQL = """
select source, sale_count,
       case when sum(sale_count) over () = 0 then 0
            else (200 * sale_count + sum(sale_count) over ()) // (2 * sum(sale_count) over ()) end::bigint
         as share_pct
from (""" + BY_SOURCE_SQL + ")"

BY_PROFESSION_SQL = _WITH_LEDGER + """, agg as (
  select coalesce(profession, 'Not recorded') as profession, count(*)::bigint as sale_count,
         cast(sum(collected) as decimal(32,2)) as collected
  from ledger group by 1
)
select row_number() over (order by sale_count desc, profession)::bigint as position, *
from agg
"""

BY_GENDER_SQL = _WITH_LEDGER + """, agg as (
  select coalesce(gender, 'Not recorded') as gender, count(*)::bigint as sale_count,
         sum(age)::hugeint as age_sum, count(age) as age_n
  from ledger group by 1
)
select row_number() over (order by sale_count desc, gender)::bigint as position, gender, sale_count,
       cast(case when age_n > 0 then ((20 * age_sum + age_n) // (2 * age_n)) / 10.0 end as decimal(10,1))
         as avg_age
from agg
"""

KNOWN_GENDER_SUMMARY_SQL = """
with g as (""" + BY_GENDER_SQL + """), known as (select * from g where gender <> 'Not recorded')
select gender, sale_count, avg_age,
       (select arg_min(avg_age, position) from known where avg_age is not null) as leading_group_avg_age
from known
"""

COLLECTION_RATE_SQL = """
select case when expected <= 0 then 0
            else (200 * cast(collected * 100 as hugeint) + cast(expected * 100 as hugeint))
                 // (2 * cast(expected * 100 as hugeint)) end::bigint as rate_pct,
       cast(greatest(expected - collected, 0) as decimal(33,2)) as due,
       (partial_count + unpaid_count)::bigint as open_count
from (""" + KPIS_SQL + ")"

PROFILE_COVERAGE_SQL = _WITH_LEDGER + """
select case when count(*) = 0 then 0
            else (200 * count(*) filter (where source is null) + count(*)) // (2 * count(*)) end::bigint
         as no_source_pct,
       case when count(*) = 0 then 0
            else (200 * count(*) filter (where profession is null) + count(*)) // (2 * count(*)) end::bigint
         as no_profession_pct
from ledger
"""

STATUS_SUMMARY_SQL = _WITH_LEDGER + """, agg as (
  select payment_status, count(*)::bigint as sale_count, cast(sum(collected) as decimal(32,2)) as collected
  from ledger group by 1
)
select payment_status, sale_count, collected,
       ((200 * sale_count + sum(sale_count) over ()) // (2 * sum(sale_count) over ()))::bigint as share_pct
from agg
"""

SALESPERSON_PRODUCTS_SQL = _WITH_LEDGER + """, agg as (
  select product_name, count(*)::bigint as sale_count,
         cast(sum(sale_price) as decimal(22,2)) as expected,
         cast(sum(collected) as decimal(32,2)) as collected
  from ledger where salesperson_id = 1 group by 1
)
select row_number() over (order by collected desc, product_name)::bigint as position, *
from agg
"""

SALESPERSON_STATUSES_SQL = _WITH_LEDGER + """
select payment_status, count(*)::bigint as sale_count, cast(sum(outstanding) as decimal(33,2)) as outstanding
from ledger where salesperson_id = 1 group by 1
"""
