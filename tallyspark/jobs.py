"""Whole-table jobs: each takes a session and the folder holding the stored
tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Jobs over the
ledger take an optional ``SalesFilter`` (``flt``); without one they cover
every live sale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import display
from .operators import (access, books, catalog, changes, customers, filters, generate, intake, ledger, listing,
                        lockouts, quality, reports, trend)
from .operators.filters import NO_FILTER, SalesFilter
from .operators.joins import attach_row
from .plans import request_log, screens, steps
from .session import scratch_path, write_table
from .sources import export, layout
from .sources import requests as requests_src
from .sources.tables import Tables, load_tables_job

# Day the relative date presets of ``filter_recent`` end on.
DEFAULT_AS_OF = dt.date(2026, 12, 31)


def filtered_ledger(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """The ledger of the stored tables under a filter (none by default).

    Date bounds also limit the read to their sale months when the sales are
    stored in the month-partitioned layout.
    """
    t = Tables(spark, path, sale_months=flt.sale_months())
    narrowing = flt.sale_condition() if flt.narrows_sales() else None
    full = ledger.sales_ledger(t.raw("course_sales"), t.raw("payments"), t.products, t.salespeople, narrowing)
    return flt.apply(full)


def _scoped(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Counted payments of the sales a filter selects."""
    t = Tables(spark, path)
    return ledger.scoped_payments(t.raw("payments"), filtered_ledger(spark, path, flt))


def load_tables(spark: SparkSession, path: str) -> DataFrame:
    """Read the ten tables with their declared schemas, drop delivery copies and
    write typed tables; one count row per table."""
    return load_tables_job(spark, path)


def sales_ledger(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """The ledger, written once as a table that later reads can share."""
    table, _ = write_table(filtered_ledger(spark, path, flt), spark, "sales_ledger")
    return table


def payment_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Per sale id: amount collected, payment count, last payment date and mode over counted payments."""
    return ledger.payment_rollup(Tables(spark, path).raw("payments"))


def payment_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Each counted payment of a live sale with the sale's customer, date and dimension names."""
    t = Tables(spark, path)
    return ledger.payment_ledger(t.raw("payments"), t.raw("course_sales"), t.products, t.salespeople)


def scoped_payments(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Counted payments of the sales the (empty) filter selects; date bounds select by sale date."""
    return _scoped(spark, path, flt)


def filter_sales(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """The ledger rows the shared filter selects, filter columns first."""
    rows = filters.filter_sales(filtered_ledger(spark, path, flt), NO_FILTER)
    return rows.select(*filters.FILTER_KEY_COLUMNS, *[c for c in rows.columns if c not in filters.FILTER_KEY_COLUMNS])


def filter_recent(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Ledger rows dated in the 90 days ending on the default report day."""
    return filters.filter_recent(filtered_ledger(spark, path, flt), "90", DEFAULT_AS_OF).select("id", "sale_date")


def search_customers(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Ledger rows whose customer name or phone contains the text '9', ignoring case."""
    return filters.search_customers(filtered_ledger(spark, path, flt), "9").select("id", "customer_name", "customer_phone")


def open_balances(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Ledger rows not fully paid, free unpaid sales included."""
    return filters.open_balances(filtered_ledger(spark, path, flt)).select("id", "outstanding", "payment_status")


def kpis(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Headline figures: sale count, expected, collected, outstanding, average ticket and status counts."""
    return reports.kpis(filtered_ledger(spark, path, flt))


def list_totals(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Totals of the whole filtered list: count, expected, collected and outstanding."""
    return reports.list_totals(filtered_ledger(spark, path, flt))


def leaderboard(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Per salesperson with sales: count, money and average ticket, most collected first."""
    return reports.leaderboard(filtered_ledger(spark, path, flt))


def leaderboard_rank(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Salespeople ranked 1..n by money collected, ties broken by id."""
    return reports.leaderboard_rank(filtered_ledger(spark, path, flt))


def relative_to_leader(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Each leaderboard row's collected as a percent of the leader's, capped at 100."""
    return reports.relative_to_leader(reports.leaderboard(filtered_ledger(spark, path, flt)))


def by_product(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Per product with sales: count and money, most collected first."""
    return reports.by_product(filtered_ledger(spark, path, flt))


def by_mode(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Money and payment count per payment mode as stored."""
    return reports.by_mode(_scoped(spark, path, flt))


def mode_share(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Each payment mode's whole-percent share of money collected."""
    return reports.mode_share(_scoped(spark, path, flt))


def daily_collections(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Per payment day: money collected and payment count."""
    return reports.daily_collections(_scoped(spark, path, flt))


def fill_day_gaps(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """The daily series with every calendar day between the first and last payment day."""
    return trend.fill_day_gaps(reports.daily_collections(_scoped(spark, path, flt)))


def trend_statistics(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Total, day count, mean per day and best day of the gap-filled series."""
    return trend.trend_statistics(trend.fill_day_gaps(reports.daily_collections(_scoped(spark, path, flt))))


def by_source(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Count and money per lead source, unknown sources as Not recorded."""
    return reports.by_source(filtered_ledger(spark, path, flt))


def source_share(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Each lead source's whole-percent share of the sale count."""
    return reports.source_share(filtered_ledger(spark, path, flt))


def by_profession(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Count and money per customer profession, unknown as Not recorded."""
    return reports.by_profession(filtered_ledger(spark, path, flt))


def by_gender(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Count and mean age per gender, unknown as Not recorded."""
    return reports.by_gender(filtered_ledger(spark, path, flt))


def known_gender_summary(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Recorded genders with the headline age of the largest group that has one."""
    return reports.known_gender_summary(filtered_ledger(spark, path, flt))


def collection_rate(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Percent of expected money collected, amount due and open sale count."""
    return reports.collection_rate(reports.kpis(filtered_ledger(spark, path, flt)))


def profile_coverage(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Percent of sales with no lead source and with no profession."""
    return reports.profile_coverage(filtered_ledger(spark, path, flt))


def status_summary(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Count, money and share of sales per payment status."""
    return reports.status_summary(filtered_ledger(spark, path, flt))


def salesperson_products(spark: SparkSession, path: str, salesperson_id: int = 1,
                         flt: SalesFilter = NO_FILTER) -> DataFrame:
    """One salesperson's sales per product name."""
    return reports.salesperson_products(filtered_ledger(spark, path, flt.with_salesperson(salesperson_id)))


def salesperson_statuses(spark: SparkSession, path: str, salesperson_id: int = 1,
                         flt: SalesFilter = NO_FILTER) -> DataFrame:
    """One salesperson's sale count and balance per payment status."""
    return reports.salesperson_statuses(filtered_ledger(spark, path, flt.with_salesperson(salesperson_id)))


def salesperson_recent(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """The ten newest sales of every salesperson."""
    return listing.salesperson_recent(filtered_ledger(spark, path, flt))


def sales_page(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """The first page of the sales list in its default order."""
    return listing.sales_page(filtered_ledger(spark, path, flt)).select("position", "id")


def page_bounds(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """First and last row shown on the first page, and the page count."""
    return listing.page_bounds(reports.list_totals(filtered_ledger(spark, path, flt)))


def top_outstanding(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """The ten open sales with the largest balance."""
    return listing.top_outstanding(filtered_ledger(spark, path, flt))


def collections_worklist(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Up to 200 open sales by largest balance, with every ledger column."""
    return listing.collections_worklist(filtered_ledger(spark, path, flt))


def worklist_totals(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Amount due and counts over exactly the worklist's rows."""
    return listing.worklist_totals(listing.collections_worklist(filtered_ledger(spark, path, flt)))


def active_options(spark: SparkSession, path: str) -> DataFrame:
    """Active products and salespeople for filter choices, by name."""
    t = Tables(spark, path)
    return filters.active_options(t.products, t.salespeople)


def month_end_receivables(spark: SparkSession, path: str) -> DataFrame:
    """What customers owed at each month's end, by the books as they stood then."""
    t = Tables(spark, path)
    return books.month_end_receivables(t.raw("course_sales"), t.raw("payments"), t.products, t.salespeople, t.sale_audit)


def collection_cohorts(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """How much of each sale month's expected money had come in so many months later."""
    selected, _ = write_table(filtered_ledger(spark, path, flt).select("id", "sale_date", "sale_price"), spark, "cohort_sales")
    paid = ledger.live_payments(Tables(spark, path).raw("payments"), ("id", "sale_id", "amount", "paid_on"))
    return books.collection_cohorts(selected, paid.join(selected.select(F.col("id").alias("sale_id"), "sale_date"), "sale_id"))


def repeated_sales(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER, max_minutes: int = 60) -> DataFrame:
    """Sales entered again within ``max_minutes``, with what was paid on each copy."""
    return books.repeated_sales(filtered_ledger(spark, path, flt), max_minutes)


def layout_tables(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None,
                  target: str | None = None) -> DataFrame:
    """Store sales and payments by month of sale; returns the sizes of the months in range, read from the stored files."""
    t, target = Tables(spark, path), target or scratch_path(spark, "by_month")
    layout.write_by_month(t.raw("course_sales"), t.raw("payments"), target)
    return layout.month_sizes(spark, target, first, last)


# ----------------------------------------------------------------- requests

# Processing time of the change jobs; a parameter so reruns give equal results.
DEFAULT_NOW = dt.datetime(2027, 1, 1, 0, 0, 0)


def _requests(spark: SparkSession, path: str) -> DataFrame:
    return requests_src.read_requests(Tables(spark, path).raw("request_log"))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The request log parsed into typed requests, malformed bodies set aside with a reason."""
    return _requests(spark, path).drop("quoted")


def normalize_requests(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned values of sale requests and the fields whose values were invalid."""
    return intake.normalize_requests(_requests(spark, path)).select(*intake.NORMALIZED_COLUMNS)


def check_entry_quality(spark: SparkSession, path: str) -> DataFrame:
    """The entry form's stricter checks on sale requests, one error per field."""
    return intake.check_entry_quality(intake.normalize_requests(_requests(spark, path)))


def validate_sales(spark: SparkSession, path: str) -> DataFrame:
    """Validate sale requests and write the rejected ones with their reasons."""
    t = Tables(spark, path)
    checked, _ = write_table(
        intake.validation_result(intake.validate_sales(_requests(spark, path), t.products, t.salespeople)),
        spark, "validated_sales")
    write_table(checked.where(~F.col("accepted")), spark, "rejected_sales")
    return checked


def _desk(spark: SparkSession, path: str, target: str | None) -> request_log.Desk:
    return request_log.Desk(spark, Tables(spark, path), target or scratch_path(spark, "desk"))


# The next five jobs and ``apply_request_log`` share one way of going on: ``target``
# names the folder that keeps what runs have done, and a run with the same folder
# takes only requests that are new since.  Without it a run stands alone.

def ingest_sales(spark: SparkSession, path: str, now: dt.datetime = DEFAULT_NOW, target: str | None = None) -> DataFrame:
    """Add accepted sale requests as new sales and first payments, both or neither; refusals are kept with reasons."""
    return steps.ingest_sales(_desk(spark, path, target), now)


def admit_payments(spark: SparkSession, path: str, now: dt.datetime = DEFAULT_NOW, target: str | None = None) -> DataFrame:
    """Decide payment requests and add the accepted ones as payments."""
    return steps.admit_payments(_desk(spark, path, target), now)


def apply_sale_edits(spark: SparkSession, path: str, now: dt.datetime = DEFAULT_NOW, target: str | None = None) -> DataFrame:
    """Apply edit patches with their audit rows; returns the edited sales."""
    return steps.edit_sales(_desk(spark, path, target), now)[0]


def audit_changes(spark: SparkSession, path: str, now: dt.datetime = DEFAULT_NOW, target: str | None = None) -> DataFrame:
    """Apply edit patches as ``apply_sale_edits`` does; returns an audit row for every field that changed."""
    return steps.edit_sales(_desk(spark, path, target), now)[1]


def soft_delete_sales(spark: SparkSession, path: str, now: dt.datetime = DEFAULT_NOW, target: str | None = None) -> DataFrame:
    """Soft-delete requested sales and add their audit rows."""
    return steps.delete_sales(_desk(spark, path, target), now)


def applied_ledger(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """The ledger of the stored tables with everything that runs under ``target`` have done."""
    desk = _desk(spark, path, target)
    return ledger.sales_ledger(desk.sales(), desk.payments(), desk.dimension("products"), desk.dimension("salespeople"))


def apply_request_log(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Bring all tables up to date from the whole request log; returns the resulting ledger.

    ``target`` names the folder that keeps what runs have applied: a later run with
    the same folder goes on from there.  Without it the run stands alone.
    """
    return request_log.apply_request_log(spark, Tables(spark, path), target or scratch_path(spark, "desk"))


# ------------------------------------------------------------ customers, catalogue

def sale_detail(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Each live sale with its payments and edit trail, newest first."""
    t = Tables(spark, path)
    payments = ledger.live_payments(t.raw("payments"), ("id", "sale_id", "amount", "mode", "paid_on", "reference"))
    return customers.sale_detail(filtered_ledger(spark, path, flt), payments, t.sale_audit)


def autofill_customer(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Sale requests with name and email filled from the newest sale with the same phone."""
    return customers.autofill_customer(_requests(spark, path), filtered_ledger(spark, path, flt))


def product_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Products with their live sale counts, active first then by name."""
    t = Tables(spark, path)
    return catalog.product_catalog(t.products, t.raw("course_sales"), signed_in=True)


def salesperson_roster(spark: SparkSession, path: str) -> DataFrame:
    """Salespeople with their live sale counts, active first then by name."""
    t = Tables(spark, path)
    return catalog.salesperson_roster(t.salespeople, t.raw("course_sales"), signed_in=True)


def off_list_sales(spark: SparkSession, path: str) -> DataFrame:
    """Live sales whose agreed price differs from the product's list price."""
    t = Tables(spark, path)
    return catalog.off_list_sales(t.raw("course_sales"), t.products)


def maintain_products(spark: SparkSession, path: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Decide product requests and write the products table after them."""
    t = Tables(spark, path)
    write_table(catalog.products_after(_requests(spark, path), t.products, now), spark, "products")
    return catalog.maintain_products(_requests(spark, path), t.products)


def maintain_salespeople(spark: SparkSession, path: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Decide salesperson requests and write the salespeople table after them."""
    t = Tables(spark, path)
    write_table(catalog.salespeople_after(_requests(spark, path), t.salespeople, now), spark, "salespeople")
    return catalog.maintain_salespeople(_requests(spark, path), t.salespeople)


# ------------------------------------------------------------------- access

def role_usage(spark: SparkSession, path: str) -> DataFrame:
    """Roles by name with the number of accounts holding each."""
    t = Tables(spark, path)
    return access.role_usage(t.account_roles, t.users)


def effective_permissions(spark: SparkSession, path: str) -> DataFrame:
    """Which page keys each account may see, from its role."""
    t = Tables(spark, path)
    return access.effective_permissions(t.users, t.account_roles)


def session_validity(spark: SparkSession, path: str) -> DataFrame:
    """Sessions audited as of the latest issue time in the log."""
    t = Tables(spark, path)
    as_of = t.sessions.agg(F.max("issued_at").alias("as_of"))
    return access.session_validity(attach_row(t.sessions, as_of), t.users, F.col("as_of"))


def account_directory(spark: SparkSession, path: str) -> DataFrame:
    """Accounts with their role name, active first, by username ignoring case."""
    t = Tables(spark, path)
    return access.account_directory(t.users, t.account_roles)


def delete_unused_roles(spark: SparkSession, path: str) -> DataFrame:
    """Decide role deletions and write the roles table without the deleted ones."""
    t = Tables(spark, path)
    decided, _ = write_table(access.delete_unused_roles(_requests(spark, path), t.account_roles, t.users),
                             spark, "role_deletions")
    write_table(access.roles_without_deleted(t.account_roles, decided), spark, "account_roles")
    return decided


def maintain_roles(spark: SparkSession, path: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Decide role requests and write the roles table after them."""
    t = Tables(spark, path)
    write_table(access.roles_after(_requests(spark, path), t.account_roles, now), spark, "account_roles")
    return access.maintain_roles(_requests(spark, path), t.account_roles)


def maintain_accounts(spark: SparkSession, path: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Decide account requests and write the users table after them."""
    t = Tables(spark, path)
    write_table(access.accounts_after(_requests(spark, path), t.users, t.account_roles, now), spark, "users")
    return access.maintain_accounts(_requests(spark, path), t.users, t.account_roles)


def deactivate_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Decide account deactivations, never leaving none active, and write the users table."""
    t = Tables(spark, path)
    decided, _ = write_table(access.deactivate_accounts(_requests(spark, path), t.users), spark,
                             "deactivations")
    write_table(access.users_after_deactivation(t.users, decided), spark, "users")
    return decided


def login_lockouts(spark: SparkSession, path: str) -> DataFrame:
    """Label every sign-in attempt locked, invalid, failed or ok."""
    return lockouts.login_lockouts(Tables(spark, path).raw("login_attempts"))


def failed_login_pressure(spark: SparkSession, path: str) -> DataFrame:
    """Per IP and hour: attempts by label and distinct usernames."""
    return lockouts.failed_login_pressure(lockouts.label_attempts(Tables(spark, path).raw("login_attempts")))


def last_logins(spark: SparkSession, path: str) -> DataFrame:
    """Stamp each account's latest successful sign-in and write the users table."""
    t = Tables(spark, path)
    labelled = lockouts.label_attempts(t.raw("login_attempts"))
    stamped, _ = write_table(access.last_logins(t.users, labelled), spark, "last_logins")
    latest = stamped.select(F.col("id").alias("_lid"), F.col("last_login_at").alias("_last"))
    write_table(t.users.join(latest, F.col("id") == F.col("_lid"), "left").withColumn(
        "last_login_at", F.col("_last")).drop("_lid", "_last"), spark, "users")
    return stamped


# -------------------------------------------------------- quality and output

def check_integrity(spark: SparkSession, path: str) -> DataFrame:
    """Every violation of the schema's not-null, check, uniqueness and foreign-key rules."""
    t = Tables(spark, path)
    names = ("products", "salespeople", "course_sales", "payments", "sale_audit", "users", "account_roles")
    return quality.check_integrity({n: t.raw(n) for n in names})


def export_csv(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Write the whole ledger as CSV under the work folder and return its lines."""
    return export.export_csv(filtered_ledger(spark, path, flt), scratch_path(spark, "sales-log.csv"))


def formatted_ledger(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Display strings per ledger row: rupee amounts, compact amounts, dates, local times, initials."""
    led = filtered_ledger(spark, path, flt)
    return led.select(
        "id",
        display.rupees(F.col("sale_price")).alias("price_text"),
        display.compact_rupees(F.col("sale_price")).alias("compact"),
        display.day_text(F.col("sale_date")).alias("date_text"),
        display.local_time_text(F.col("created_at")).alias("created_text"),
        display.initials(F.col("customer_name")).alias("initials"),
    )


def dashboard_summary(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """The dashboard as one nested record (no filter)."""
    t = Tables(spark, path)
    return screens.dashboard_summary(spark, t.raw("course_sales"), t.raw("payments"), t.products, t.salespeople, flt)


def salesperson_drilldown(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """The salesperson page for every salesperson as one nested row each."""
    t = Tables(spark, path)
    return screens.salesperson_drilldown(spark, t.raw("course_sales"), t.raw("payments"), t.products,
                                         t.salespeople, flt)


def sales_list(spark: SparkSession, path: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """The sales list screen: totals, page bounds and the first page, as one row."""
    t = Tables(spark, path)
    return screens.sales_list(spark, t.raw("course_sales"), t.raw("payments"), t.products, t.salespeople, flt)


def generate_sales(spark: SparkSession, path: str, seed: int = 1) -> DataFrame:
    """As many demo sales as are stored, in the demo mix, over the stored active
    dimensions and ending on the last stored sale date; returns their ledger.

    New ids continue after the stored ones; the stored tables are not changed.
    """
    t = Tables(spark, path)
    stored = t.raw("course_sales").agg(
        F.count(F.lit(1)).alias("n"), F.max("sale_date").alias("as_of"), F.max("id").alias("max_id")
    ).first()
    last_payment = t.raw("payments").agg(F.max("id")).first()[0] or 0
    sales, payments = generate.generate_sales(
        t.products, t.salespeople, stored["n"], seed, stored["as_of"] or DEFAULT_NOW.date(),
        first_sale_id=(stored["max_id"] or 0) + 1, first_payment_id=last_payment + 1,
    )
    return ledger.sales_ledger(sales, payments, t.products, t.salespeople)
