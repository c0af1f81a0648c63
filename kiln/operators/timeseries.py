"""Lag and rolling features per series on a gap-filled daily calendar.

A calendar "spine" with a row for every day is never materialised. The
frames are RANGE frames over the day number, so a frame of the previous 7
days covers exactly 7 calendar days whether or not rows are missing, which
is what lags over a filled spine mean: a lag on a gap day is null, and a
rolling mean is null unless every day of its window has a value.

Windows are partitioned by series; one series holds at most one row per
day, so no partition grows beyond the length of the calendar however many
series there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_number(date: str):
    return F.datediff(F.col(date), F.lit("1970-01-01").cast("date"))


def lag_features(df: DataFrame, col: str, date: str, keys: Sequence[str], lags=(1, 7),
                 prefix: str = "lag_") -> DataFrame:
    """Value ``n`` calendar days earlier, null before the start or on a gap."""
    out = df.withColumn("_day", day_number(date))
    for n in lags:
        w = Window.partitionBy(*keys).orderBy("_day").rangeBetween(-n, -n)
        out = out.withColumn(f"{prefix}{n}", F.first(col).over(w))
    return out.drop("_day")


def rolling_means(df: DataFrame, col: str, date: str, keys: Sequence[str], sizes=(7, 30),
                  prefix: str = "rolling_") -> DataFrame:
    """Mean over the previous ``n`` calendar days (current excluded), null unless all are present."""
    out = df.withColumn("_day", day_number(date))
    for n in sizes:
        w = Window.partitionBy(*keys).orderBy("_day").rangeBetween(-n, -1)
        out = out.withColumn(f"{prefix}{n}", F.when(F.count(col).over(w) == n, F.avg(col).over(w)))
    return out.drop("_day")


def drop_warmup(df: DataFrame, date: str, keys: Sequence[str], n: int = 30) -> DataFrame:
    """Drop the first ``n`` calendar days of each series (counted from its first date)."""
    w = Window.partitionBy(*keys)
    return (df.withColumn("_start", F.min(date).over(w))
            .where(F.datediff(F.col(date), F.col("_start")) >= n).drop("_start"))
