"""Leakage-free splits and fold assignments.

Random assignments use the seeded hash ``u(seed, key)`` rather than
``rand``: the same row lands on the same side under any partitioning,
retry or file layout, which makes splits reproducible on a cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.columns import month_bounds, month_label, next_month, seeded_uniform
from kiln.operators.common import attach_row, running_totals


def random_split(df: DataFrame, key: str, test: float = 0.2, seed: int | str = 42,
                 keys: Sequence[str] | None = None) -> DataFrame:
    """Add ``split`` = 'test' when ``u(seed, key) < test`` else 'train'."""
    u = seeded_uniform(seed, *(keys or [key]))
    return df.withColumn("split", F.when(u < F.lit(test), F.lit("test")).otherwise(F.lit("train")))


def exact_split(df: DataFrame, key: str, parts: int = 5, seed: int | str = 42) -> DataFrame:
    """Add ``split``: exactly one row in ``parts``, rounded up, is 'test', the others 'train'.

    Test rows have the smallest ``u(seed, key)``, ties by the key. Their places
    come from a bucketed running count, so no task sorts all rows.
    """
    keyed = df.withColumn("_u", seeded_uniform(seed, key)).withColumn("_row", F.lit(1))
    ranked = attach_row(running_totals(keyed, "_u", ["_row"], tiebreak=[key]), df.agg(F.count(F.lit(1)).alias("_n")))
    test = (F.col("_row_cum") - 1) * parts < F.col("_n")
    return ranked.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop("_u", "_row", "_row_cum", "_n")


def kfold(df: DataFrame, key: str, k: int = 5, seed: int | str = 42) -> DataFrame:
    """Add ``fold`` = floor(u(seed, key) * k)."""
    return df.withColumn("fold", F.floor(seeded_uniform(seed, key) * F.lit(k)).cast("int"))


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int | str = 42) -> DataFrame:
    """Deal rows round-robin into ``k`` folds within each class.

    Within each label value rows are ordered by ``u(seed, key)`` (ties by the
    key) and the row at 1-based position r gets fold ``(r - 1) mod k``, so
    per class the fold sizes differ by at most one. The positions come from
    a bucketed running count, not a window over a whole class (a class can
    hold half of all rows). Class labels are few, so their bucket edges are
    broadcast.
    """
    keyed = df.withColumn("_u", seeded_uniform(seed, key)).withColumn("_one", F.lit(1))
    ranked = running_totals(keyed, "_u", ["_one"], partition_cols=[label], tiebreak=[key], few_groups=True)
    return ranked.withColumn("fold", ((F.col("_one_cum") - 1) % k).cast("int")).drop("_u", "_one", "_one_cum")


def period_split(df: DataFrame, label_col: str, year: int, month: int) -> DataFrame:
    """Rows of a training month and of the month after it, with a ``side`` column."""
    ny, nm = next_month(year, month)
    train, valid = month_label(year, month), month_label(ny, nm)
    return (df.where(F.col(label_col).isin(train, valid))
            .withColumn("side", F.when(F.col(label_col) == train, F.lit("train")).otherwise(F.lit("valid"))))


def time_range_split(df: DataFrame, ts: str, year: int, month: int) -> DataFrame:
    """Rows whose timestamp lies in a calendar month (half-open range)."""
    start, end = month_bounds(year, month)
    return df.where((F.col(ts) >= F.lit(start).cast("timestamp_ntz")) & (F.col(ts) < F.lit(end).cast("timestamp_ntz")))


def temporal_holdout(df: DataFrame, order: str, keys: Sequence[str], n: int = 90) -> DataFrame:
    """Per series, the last ``n`` rows by ``order`` are 'test', the rest 'train'."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("split", F.when(F.row_number().over(w) <= n, F.lit("test")).otherwise(F.lit("train")))


def expanding_folds(df: DataFrame, order: str, keys: Sequence[str], k: int = 5) -> DataFrame:
    """Per series, bounds and sizes of ``k`` expanding-window folds.

    With n rows and ``m = n div (k + 1)``, fold i tests the 0-based positions
    ``n - (k - i) m .. n - (k - i - 1) m - 1`` and trains on every earlier
    row. Built from the per-row fold membership with one grouped aggregate,
    so no series is ever gathered into a single array.
    """
    member = expanding_fold_membership(df.select(*keys, order), order, keys, k)
    per = member.groupBy(*keys, "fold").agg(
        F.min(F.when(F.col("role") == "train", F.col(order))).alias("train_start"),
        F.max(F.when(F.col("role") == "train", F.col(order))).alias("train_end"),
        F.min(F.when(F.col("role") == "test", F.col(order))).alias("test_start"),
        F.max(F.when(F.col("role") == "test", F.col(order))).alias("test_end"),
        F.count_if(F.col("role") == "train").cast("int").alias("n_train"),
        F.count_if(F.col("role") == "test").cast("int").alias("n_test"))
    return per.select(*keys, F.col("fold").cast("int").alias("fold"), "train_start", "train_end",
                      "test_start", "test_end", "n_train", "n_test")


def expanding_fold_membership(df: DataFrame, order: str, keys: Sequence[str], k: int = 5) -> DataFrame:
    """Rows tagged with, for each fold, whether they train or test it.

    Returns the input columns plus ``fold`` and ``role`` ('train' or 'test');
    a row appears once per fold it takes part in. Positions come from a
    window per series, counts from the same window.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    wn = Window.partitionBy(*keys)
    pos = df.withColumn("_pos", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(wn))
    m = (F.col("_n") / F.lit(k + 1)).cast("int")
    tagged = pos.withColumn("_m", m).where(F.col("_m") > 0).withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    test_start = F.col("_n") - (F.lit(k) - F.col("fold")) * F.col("_m")
    role = (F.when(F.col("_pos") < test_start, F.lit("train"))
            .when(F.col("_pos") < test_start + F.col("_m"), F.lit("test")))
    return tagged.withColumn("role", role).where(F.col("role").isNotNull()).drop("_pos", "_n", "_m")
