"""Sales and payments stored by month of sale, so that a date range reads only its months.

Every date filter selects by sale date, for payments too; a payment therefore
lies under its sale's month and carries its sale's date, whenever it was paid.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH = "sale_month"


def write_by_month(sales: DataFrame, payments: DataFrame, target: str) -> None:
    """Write both tables under ``target``, split by ``sale_month``; identical rows are kept once.

    Rows are dealt out by month and sale, so a busy month is spread over tasks,
    a task writes few months, and all payments of a sale lie in one file.
    Payments without a sale have no month.
    """
    month = F.trunc("sale_date", "month")
    sales.distinct().withColumn(MONTH, month).repartitionByRange(MONTH, "id").write.partitionBy(MONTH).parquet(os.path.join(target, "course_sales"))
    days = sales.groupBy(F.col("id").alias("sale_id")).agg(F.min("sale_date").alias("sale_date"))
    dated = payments.distinct().join(days, "sale_id", "left").select(*payments.columns, "sale_date", month.alias(MONTH))
    dated.repartitionByRange(MONTH, "sale_id").write.partitionBy(MONTH).parquet(os.path.join(target, "payments"))


def read_months(spark: SparkSession, target: str, name: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """One of the two tables; with a bound, only rows whose sale lies in the range, from the files of its months."""
    rows = spark.read.parquet(os.path.join(target, name))
    rows = rows.withColumn(MONTH, F.col(MONTH).cast("date"))
    if first:
        rows = rows.where((F.col(MONTH) >= F.lit(first.replace(day=1))) & (F.col("sale_date") >= F.lit(first)))
    if last:
        rows = rows.where((F.col(MONTH) <= F.lit(last)) & (F.col("sale_date") <= F.lit(last)))
    return rows


def month_sizes(spark: SparkSession, target: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Rows, sales and money by table and month of sale."""
    def sizes(name: str, sale: str, amount: str) -> DataFrame:
        return read_months(spark, target, name, first, last).groupBy(F.lit(name).alias("table_name"), MONTH).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct(sale).alias("sale_count"), F.sum(amount).cast("decimal(22,2)").alias("amount"))

    return sizes("course_sales", "id", "sale_price").unionByName(sizes("payments", "sale_id", "amount"))


LAYOUT_TABLES_SQL = """
select 'course_sales' as table_name, date_trunc('month', sale_date)::date as sale_month, count(*) as row_count,
       count(distinct id) as sale_count, sum(sale_price)::decimal(22,2) as amount
from (select distinct * from course_sales) group by 2
union all
select 'payments', date_trunc('month', s.sale_date)::date, count(*), count(distinct p.sale_id), sum(p.amount)::decimal(22,2)
from (select distinct * from payments) p left join course_sales s on s.id = p.sale_id group by 2
"""
