"""Spreadsheet-safe CSV export of the (filtered) ledger.

Spark's CSV writer trims cells, escapes quotes with a backslash and quotes
empty strings, so each line is built from ``csv_cell`` expressions and
written as text.  Rows are range-partitioned by the output order and
written by many tasks; the header is line 0, so it lands in the first part
file, and the part files in name order form the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.display import csv_cell
from ..operators.ledger import SALES_LEDGER_SQL
from ..operators.ordering import global_positions

HEADER = ("Date", "Customer", "Phone", "Email", "Product", "Salesperson", "Sale Price", "Collected",
          "Outstanding", "Status", "Payments", "Last Paid", "Notes")

CELLS = ("sale_date", "customer_name", "customer_phone", "customer_email", "product_name", "salesperson_name",
         "sale_price", "collected", "outstanding", "payment_status", "payment_count", "last_paid_on", "notes")


def csv_lines(ledger: DataFrame) -> DataFrame:
    """(line_no, line): the header as line 0, then sales newest first."""
    body = ledger.select(
        "sale_date", "id", F.concat_ws(",", *[csv_cell(F.col(c)) for c in CELLS]).alias("line")
    )
    numbered = global_positions(body, [F.col("sale_date").desc(), F.col("id").desc()], "line_no")
    header = ledger.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("line_no"), F.lit(",".join(HEADER)).alias("line")
    )
    return header.unionByName(numbered.select("line_no", "line"))


def export_csv(ledger: DataFrame, path: str) -> DataFrame:
    """Write the CSV under ``path`` (ordered part files) and return its lines."""
    lines = csv_lines(ledger)
    lines.orderBy("line_no").select("line").write.mode("errorifexists").text(path)
    return lines


# Oracle for the exported lines of the whole ledger, in DuckDB SQL.
def _cell_sql(expr: str) -> str:
    text = f"coalesce(cast({expr} as varchar), '')"
    guarded = f"(case when regexp_matches({text}, '^[=+\\-@\\t\\r]') then '''' || {text} else {text} end)"
    return (f"(case when regexp_matches({guarded}, '[\",\\n\\r]') "
            f"then '\"' || replace({guarded}, '\"', '\"\"') || '\"' else {guarded} end)")


EXPORT_CSV_SQL = (
    "with ledger as (" + SALES_LEDGER_SQL
    + "), lines as (select row_number() over (order by sale_date desc, id desc)::bigint as line_no, "
    + " || ',' || ".join(_cell_sql(c if c not in ("sale_date", "last_paid_on") else f"strftime({c}, '%Y-%m-%d')")
                         for c in CELLS)
    + " as line from ledger) select 0::bigint as line_no, '" + ",".join(HEADER) + "' as line "
    + "union all select line_no, line from lines"
)
