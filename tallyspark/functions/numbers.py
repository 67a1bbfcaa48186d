"""Money and percentage expressions.

Input money arrives as text or JSON numbers.  It is read as a binary double
and rounded half away from zero to cents, so ``1.005`` becomes 1.00 exactly
as the entry form does; everything after intake is DECIMAL(12,2).  Averages
and percentages are rounded half up with exact decimal arithmetic, so the
result never depends on floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import MONEY
from .text import trim_ws

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Hex, suffixed literals, grouping commas, NaN and
# Infinity are not numbers here.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

_MAX_CENTS = 10**12 - 1  # DECIMAL(12,2) holds at most 9,999,999,999.99


def parse_double(text: Column) -> Column:
    """The text's value as a double, null when it is not a plain number."""
    t = trim_ws(text)
    d = t.try_cast(T.DoubleType())
    return F.when(t.rlike(_NUMBER) & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def money(text: Column) -> Column:
    """Cents-rounded DECIMAL(12,2) of a money text, null if not a finite number."""
    d = parse_double(text)
    cents = F.signum(d) * F.floor(F.abs(d) * 100 + F.lit(0.5))
    ok = d.isNotNull() & (F.abs(cents) <= _MAX_CENTS)
    return F.when(ok, (cents.cast("long").cast(T.DecimalType(14, 0)) / 100).cast(MONEY))


def whole_number(text: Column) -> Column:
    """An integer value of a number text (``27.0`` counts as 27), else null."""
    d = parse_double(text)
    return F.when(d.isNotNull() & (d == F.floor(d)) & (F.abs(d) < 2**31), d.cast("int"))


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor of a / b for decimals or integers with b > 0, as a decimal."""
    rem = a % b
    q = ((a - rem) / b).cast(T.DecimalType(38, 0))
    return F.when(rem < 0, q - 1).otherwise(q)


def div_half_up(numerator: Column, denominator: Column, scale: int, out: T.DataType) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` decimals.

    Computed as floor((2 * n * 10^s + d) / (2 * d)) in exact decimals; null
    when the denominator is zero or null.
    """
    n = numerator.cast(T.DecimalType(38, 2 if scale <= 2 else scale)) * (10**scale)
    d = denominator.cast(T.DecimalType(38, 2))
    units = floor_div(n * 2 + d, d * 2)
    return F.when(denominator > 0, (units / (10**scale)).cast(out))


def whole_percent(part: Column, whole: Column) -> Column:
    """Round half up of 100 * part / whole as BIGINT, 0 when whole is 0 or null."""
    pct = div_half_up(part * 100, whole, 0, T.LongType())
    return F.when(whole.isNull() | (whole <= 0), F.lit(0).cast("long")).otherwise(pct)
