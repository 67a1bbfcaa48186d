"""Physical plans: filters reach the scan, unused columns are pruned, the
report path stays in the JVM, dimensions are broadcast and top-k per group
is limited before the shuffle."""

from __future__ import annotations

from tallyspark import jobs
from tallyspark.operators import listing, reports
from tallyspark.operators.filters import SalesFilter


def plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def sales_scan(text: str) -> str:
    """The formatted description of the course_sales scan: its Location line and the lines after it."""
    lines = text.splitlines()
    at = [i for i, line in enumerate(lines) if line.startswith("Location") and "course_sales" in line][0]
    return "\n".join(lines[at:at + 3])


def test_date_and_id_filters_reach_the_sales_scan(spark, small):
    flt = SalesFilter.parse({"from": "2024-01-01", "to": "2024-12-31", "product_id": "3"})
    scan = sales_scan(plan(reports.kpis(jobs.filtered_ledger(spark, small, flt))))
    pushed = [line for line in scan.splitlines() if line.startswith("PushedFilters")][0]
    assert "GreaterThanOrEqual(sale_date,2024-01-01)" in pushed
    assert "EqualTo(product_id,3)" in pushed
    assert "IsNull(deleted_at)" in pushed


def test_kpis_read_only_needed_columns(spark, small):
    scan = sales_scan(plan(reports.kpis(jobs.filtered_ledger(spark, small))))
    read_schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("notes", "customer_email", "city", "customer_name"):
        assert unused not in read_schema


def test_report_path_has_no_python(spark, small):
    for df in (reports.leaderboard(jobs.filtered_ledger(spark, small)), jobs.dashboard_summary(spark, small)):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_dimensions_are_broadcast(spark, small):
    text = plan(reports.leaderboard(jobs.filtered_ledger(spark, small)))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_top_k_per_salesperson_limits_before_shuffle(spark, small):
    df = listing.salesperson_recent(jobs.filtered_ledger(spark, small))
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or \
        "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_page_is_a_top_k_not_a_full_sort(spark, small):
    df = listing.sales_page(jobs.filtered_ledger(spark, small), page=2, limit=20)
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()
    assert [r.position for r in df.orderBy("position").collect()] == list(range(21, 41))


def test_fused_panels_equal_direct_panels(spark, medium):
    led = jobs.filtered_ledger(spark, medium)
    fused = reports.panels_from_rollup(reports.panel_rollup(led))
    direct = {
        "leaderboard": reports.leaderboard(led), "by_product": reports.by_product(led),
        "by_source": reports.by_source(led), "by_profession": reports.by_profession(led),
        "by_gender": reports.by_gender(led),
    }
    for name, df in direct.items():
        assert sorted(map(tuple, fused[name].collect())) == sorted(map(tuple, df.collect())), name
    scoped = jobs.scoped_payments(spark, medium)
    pay = reports.payment_panels(scoped)
    assert sorted(map(tuple, pay["by_mode"].collect())) == sorted(map(tuple, reports.by_mode(scoped).collect()))
    assert sorted(map(tuple, pay["daily"].collect())) == sorted(
        map(tuple, reports.daily_collections(scoped).collect()))


def test_dashboard_reads_the_ledger_table_once(spark, small):
    text = plan(jobs.dashboard_summary(spark, small))
    assert text.count("Expand") >= 1


def test_selective_filter_prunes_payments_before_rollup(spark, medium):
    flt = SalesFilter.parse({"from": "2025-01-01", "to": "2025-03-31", "salesperson_id": "2"})
    pruned = jobs.filtered_ledger(spark, medium, flt)
    assert "LeftSemi" in plan(pruned)
    whole = flt.apply(jobs.filtered_ledger(spark, medium))
    assert sorted(map(tuple, pruned.collect())) == sorted(map(tuple, whole.collect()))


def test_month_layout_prunes_directories(spark, small):
    from tallyspark.session import scratch_path
    from tallyspark.sources.tables import load_tables

    typed = scratch_path(spark, "typed-test")
    load_tables(spark, small, typed).collect()
    assert any(n.startswith("sale_month=") for n in __import__("os").listdir(typed + "/course_sales"))
    flt = SalesFilter.parse({"from": "2024-02-10", "to": "2024-04-20"})
    pruned = jobs.filtered_ledger(spark, typed, flt)
    text = plan(pruned)
    assert "PartitionFilters: [isnotnull(sale_month" in text and "2024-02" in text and "2024-04" in text
    direct = jobs.filtered_ledger(spark, small, flt)
    assert sorted(map(tuple, pruned.collect())) == sorted(map(tuple, direct.collect()))
    assert sorted(map(tuple, jobs.kpis(spark, typed).collect())) == sorted(map(tuple, jobs.kpis(spark, small).collect()))
