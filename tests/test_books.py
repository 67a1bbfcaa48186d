"""Month-end books, repeated entries and the month layout on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.operators import books
from tallyspark.schemas import TABLES
from tallyspark.sources import layout


def at(month: int, day: int = 1, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, month, day, hour)


def sale(i: int, price: int, created: dt.datetime, deleted: dt.datetime | None = None, product: int = 1, day=dt.date(2025, 1, 1)) -> tuple:
    return (i, "Ravi", "98765", None, product, 1, Decimal(price), day, None, deleted, created, created, None, None, None, None, None)


def dimensions(spark):
    return (spark.createDataFrame([(1, "Python", Decimal(5), True, at(1))], TABLES["products"]),
            spark.createDataFrame([(1, "Asha", True, at(1))], TABLES["salespeople"]))


def test_month_ends_show_the_books_of_the_day(spark):
    sales = [sale(1, 300, at(1, 5)), sale(2, 50, at(2), at(4, 2)), sale(3, 10, at(1, 9), product=7), sale(4, 0, at(5, 31, 23))]
    payments = [(1, 1, Decimal(100), "UPI", dt.date(2026, 1, 1), None, None, at(3)), (2, 1, Decimal(50), "UPI", dt.date(2026, 1, 1), None, at(4), at(2)),
                (1, 1, Decimal(100), "UPI", dt.date(2026, 1, 1), None, None, at(3)), (3, 2, Decimal(50), "UPI", dt.date(2026, 1, 1), None, None, at(3, 31, 23))]
    audit = [(1, 1, "sale_price", "200.00", "250.00", at(2, 3)), (2, 1, "sale_price", "250.00", "260.00", at(4)),
             (3, 1, "sale_price", "unknown", "1", at(3)), (4, 1, "sale_price", "260.00", "300.00", at(4, 20))]
    got = books.month_end_receivables(
        spark.createDataFrame(sales, TABLES["course_sales"]), spark.createDataFrame(payments, TABLES["payments"]), *dimensions(spark),
        spark.createDataFrame(audit, TABLES["sale_audit"])).orderBy("month_end").collect()
    assert [(r.month_end.isoformat()[5:], r.sale_count, int(r.expected), int(r.collected), int(r.outstanding), r.open_count) for r in got] == [
        ("01-31", 1, 200, 0, 200, 1), ("02-28", 2, 300, 50, 250, 2), ("03-31", 2, 300, 200, 100, 1), ("04-30", 1, 300, 100, 200, 1), ("05-31", 2, 300, 100, 200, 2)]
    empty = [spark.createDataFrame([], TABLES[n]) for n in ("course_sales", "payments")]
    assert books.month_end_receivables(*empty, *dimensions(spark), spark.createDataFrame([], TABLES["sale_audit"])).count() == 0


def test_month_ends_take_more_tasks_for_more_sales(spark, monkeypatch):
    monkeypatch.setattr(books, "ROWS_A_TASK", 10)
    sales = spark.createDataFrame([sale(i, 1, at(1)) for i in range(400)], TABLES["course_sales"])
    found = books.month_end_receivables(sales, spark.createDataFrame([], TABLES["payments"]), *dimensions(spark), spark.createDataFrame([], TABLES["sale_audit"]))
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning(sale_id" in line]
    assert shuffles and all(", 40)" in line for line in shuffles)
    assert found.first().sale_count == 400


def test_a_long_series_of_like_sales_is_not_paired_up(spark):
    same = dict(zip(TABLES["course_sales"].names, sale(0, 9, at(1))))
    rows = spark.range(10_000).withColumns({f.name: F.lit(same[f.name]).cast(f.dataType) for f in TABLES["course_sales"][1:]})
    rows = rows.withColumn("created_at", F.timestamp_seconds(F.col("id") * 7 + 1_760_000_000 + F.when(F.col("id") >= 5000, 3600).otherwise(0)))
    rows = rows.withColumns({"collected": F.col("id").cast("decimal(22,2)"), "outstanding": F.lit(0).cast("decimal(23,2)")})
    found = books.repeated_sales(rows)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    got = {r.id: r for r in found.collect()}
    assert set(got) == set(range(1, 10_000)) - {5000}  # one came an hour and seven seconds after the last
    assert all(r.repeat_of == i - 1 and r.original_collected == i - 1 for i, r in got.items())
    assert books.repeated_sales(rows.where("id in (4999, 5000)"), 61).count() == 1


def test_a_date_range_reads_only_its_months(spark, tmp_path):
    sales = [sale(i, i, at(1), day=dt.date(2026, 1 + i % 6, 1 + i % 28)) for i in range(1, 60)]
    payments = [(n, n % 70, Decimal(n), "UPI", dt.date(2020, 1, 1), None, None, at(2)) for n in range(1, 300)]
    target = str(tmp_path / "by_month")
    stored = spark.createDataFrame(payments, TABLES["payments"])
    layout.write_by_month(spark.createDataFrame(sales + sales[:9], TABLES["course_sales"]), stored.unionByName(stored.limit(20)), target)
    day = {s[0]: s[7] for s in sales}
    first, last = dt.date(2026, 2, 10), dt.date(2026, 3, 20)
    for name, key in (("course_sales", "id"), ("payments", "sale_id")):
        rows = layout.read_months(spark, target, name, first, last)
        files = {f for f in rows.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
        assert files and all("sale_month=2026-02" in f or "sale_month=2026-03" in f for f in files)
        assert "PartitionFilters: [isnotnull(sale_month" in rows._jdf.queryExecution().executedPlan().toString()
        wanted = [i for i in day if first <= day[i] <= last]
        assert sorted({r[key] for r in rows.collect()}) == [i for i in wanted]
    back = layout.read_months(spark, target, "payments")
    assert sorted(back.select(*stored.columns).collect()) == sorted(stored.collect())
    assert back.select("sale_id", F.input_file_name().alias("file")).distinct().groupBy("sale_id").count().where("count > 1").count() == 0
    assert {r.sale_id for r in back.where("sale_month is null").collect()} == {0, *range(60, 70)}
