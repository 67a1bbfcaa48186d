"""Display strings: rupee amounts with Indian digit grouping, compact
amounts, dates, local times and initials, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_ws

RUPEE = "₹"
DISPLAY_ZONE = "Asia/Kolkata"

# Indian grouping: the last three digits, then groups of two.
_GROUP = r"(\d)(?=(\d\d)*\d{3}$)"


def indian_grouping(digits: Column) -> Column:
    return F.regexp_replace(digits, _GROUP, "$1,")


def _signed(negative: Column, body: Column) -> Column:
    return F.concat(F.lit(RUPEE), F.when(negative, F.lit("-")).otherwise(F.lit("")), body)


def rupees(amount: Column) -> Column:
    """'₹1,23,45,678' rounded half up to whole rupees; the minus sign follows the ₹."""
    whole = F.round(amount, 0).cast("decimal(38,0)")
    return _signed(whole < 0, indian_grouping(F.abs(whole).cast("string")))


def _fixed(value: Column, places: int) -> Column:
    """Decimal text with exactly ``places`` decimals, rounded half up."""
    return F.round(value, places).cast(f"decimal(38,{places})").cast("string")


def compact_rupees(amount: Column) -> Column:
    """'₹1.23Cr', '₹4.50L', '₹7.5K' or the whole number, by absolute value."""
    a = F.abs(amount)
    body = (
        F.when(a >= 10**7, F.concat(_fixed(a / 10**7, 2), F.lit("Cr")))
        .when(a >= 10**5, F.concat(_fixed(a / 10**5, 2), F.lit("L")))
        .when(a >= 10**3, F.concat(_fixed(a / 10**3, 1), F.lit("K")))
        .otherwise(indian_grouping(F.round(a, 0).cast("decimal(38,0)").cast("string")))
    )
    return _signed(amount < 0, body)


def day_text(date: Column) -> Column:
    """'05 Sep 2026'; '-' when missing."""
    return F.coalesce(F.date_format(date, "dd MMM yyyy"), F.lit("-"))


def local_time_text(ts: Column) -> Column:
    """A UTC timestamp in India time as '05 Sep 2026, 03:07 PM'; '-' when missing."""
    local = F.from_utc_timestamp(ts, DISPLAY_ZONE)
    return F.coalesce(F.date_format(local, "dd MMM yyyy, hh:mm a"), F.lit("-"))


def initials(name: Column) -> Column:
    """Upper-cased first letters of the first two words."""
    words = F.filter(F.split(trim_ws(name), " "), lambda w: F.length(w) > 0)
    return F.upper(F.array_join(F.transform(F.slice(words, 1, 2), lambda w: F.substring(w, 1, 1)), ""))


def csv_cell(value: Column) -> Column:
    """One spreadsheet-safe CSV cell.

    Null is empty.  A cell starting with = + - @ tab or CR gets a leading
    apostrophe so spreadsheets keep it as text; a cell holding a quote,
    comma, LF or CR is quoted with inner quotes doubled.
    """
    text = F.coalesce(value.cast("string"), F.lit(""))
    guarded = F.when(text.rlike("^[=+\\-@\\t\\r]"), F.concat(F.lit("'"), text)).otherwise(text)
    return F.when(
        guarded.rlike('[",\\n\\r]'), F.concat(F.lit('"'), F.replace(guarded, F.lit('"'), F.lit('""')), F.lit('"'))
    ).otherwise(guarded)


# Oracle for the display strings of every ledger row, in DuckDB SQL.  The
# Indian grouping reverses the digits above the last three and inserts a
# comma after every pair.
def formatted_ledger_sql(ledger_sql: str) -> str:
    return "with ledger as (" + ledger_sql + ")" + r"""
, amounts as (
  select id, sale_date, created_at, customer_name,
         round(sale_price, 0)::decimal(38,0) as whole, sale_price,
         abs(round(sale_price, 0)::decimal(38,0))::varchar as digits
  from ledger
),
grouped as (
  select *,
         case when length(digits) <= 3 then digits
              else reverse(rtrim(regexp_replace(reverse(left(digits, length(digits) - 3)), '(\d\d)', '\1,', 'g'), ','))
                   || ',' || right(digits, 3) end as indian,
         abs(sale_price) as a
  from amounts
)
select id,
       '₹' || case when whole < 0 then '-' else '' end || indian as price_text,
       '₹' || case when sale_price < 0 then '-' else '' end ||
       case when a >= 10000000 then cast(round(a / 10000000, 2) as decimal(38,2))::varchar || 'Cr'
            when a >= 100000 then cast(round(a / 100000, 2) as decimal(38,2))::varchar || 'L'
            when a >= 1000 then cast(round(a / 1000, 1) as decimal(38,1))::varchar || 'K'
            else indian end as compact,
       coalesce(strftime(sale_date, '%d %b %Y'), '-') as date_text,
       coalesce(strftime(timezone('Asia/Kolkata', created_at), '%d %b %Y, %I:%M %p'), '-') as created_text,
       upper(array_to_string(list_transform(
         list_filter(string_split(trim(customer_name), ' '), lambda w: w <> '')[1:2], lambda w: w[1]), '')) as initials
from grouped
"""
