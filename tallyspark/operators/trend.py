"""The daily collection trend: calendar gap fill and its statistics.

Each day of the series is stretched to the day before the next one.  The
series is already aggregated to one row per day, so the single window over it
is bounded by the number of calendar days, not by data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_day_gaps(daily: DataFrame, max_days: int | None = None) -> DataFrame:
    """Every day from the first to the last payment day, 0 where none.

    ``max_days`` keeps only the first so many days (the original screen
    stopped at 2,000); ``None`` keeps them all.  No payments, no rows.
    """
    days = Window.partitionBy(F.lit(0)).orderBy("date")
    until = F.coalesce(F.date_sub(F.lead("date").over(days), 1), F.col("date"))
    spans = daily.select("date", "collected", until.alias("_until"), F.first("date").over(days).alias("_first"))
    series = spans.select("_first", "collected", F.posexplode(F.sequence("date", "_until")).alias("_gap", "date"))
    if max_days is not None:
        series = series.where(F.datediff("date", "_first") < max_days)
    return series.select("date", F.when(F.col("_gap") == 0, F.col("collected")).otherwise(0).alias("collected"))


def trend_statistics(series: DataFrame) -> DataFrame:
    """Total, day count, mean including zero days and the best (earliest on ties) day."""
    agg = series.agg(
        F.coalesce(F.sum("collected"), F.lit(0)).alias("total"),
        F.count(F.lit(1)).alias("day_count"),
        F.min_by("date", F.struct(-F.col("collected"), F.col("date"))).alias("best_day"),
        F.max("collected").alias("best_amount"),
    )
    return agg.select(
        "total", "day_count",
        F.when(F.col("day_count") > 0, F.col("total").cast("double") / F.col("day_count")).alias("daily_mean"),
        "best_day", "best_amount",
    )
