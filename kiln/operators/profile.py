"""Profiling and data-quality aggregates.

Per-column statistics are computed in one wide aggregate (one scan, partial
aggregation per task) and only the single result row is reshaped into one
row per column, instead of unpivoting the data first and multiplying its
volume by the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.common import attach_row, exact_quantiles, stack_columns

def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType))


def _missing(df: DataFrame, c: str, nan_is_null: bool = True) -> Column:
    cond = F.col(c).isNull()
    if nan_is_null and _is_float(df, c):
        cond = cond | F.isnan(F.col(c))
    return cond


def _reshape(wide: DataFrame, fields: Sequence[tuple[str, dict]]) -> DataFrame:
    """One-row frame of ``<field>__<i>`` columns to one row per field."""
    structs = [F.struct(*[expr.alias(name) for name, expr in spec.items()]) for _, spec in fields]
    return wide.select(F.inline(F.array(*structs)))


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark type, non-null count and row count of every column.

    NaN counts as a value here: the count is of cells as stored.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_nn{i}")
                                                  for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    fields = [(c, {"position": F.lit(i + 1), "column": F.lit(c),
                   "data_type": F.lit(df.schema[c].dataType.simpleString()),
                   "non_null": F.col(f"_nn{i}"), "rows": F.col("_rows")})
              for i, c in enumerate(df.columns)]
    return _reshape(wide, fields)


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column.

    NaN is treated as missing. Moments come from one wide aggregate;
    quartiles are exact (linear interpolation between order statistics) and
    computed by the distributed ``exact_quantiles``, never by buffering a
    column's values in one task, nor approximated as ``summary()`` does.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_mean{i}"),
                 F.stddev_samp(v).alias(f"_std{i}"), F.min(v).alias(f"_min{i}"),
                 F.max(v).alias(f"_max{i}")]
    wide = df.agg(*aggs)
    fields = [(c, {"column": F.lit(c), "count": F.col(f"_n{i}"), "mean": F.col(f"_mean{i}"),
                   "std": F.col(f"_std{i}"), "min": F.col(f"_min{i}"), "max": F.col(f"_max{i}")})
              for i, c in enumerate(cols)]
    moments = _reshape(wide, fields)
    long = stack_columns(df.select(*cols), cols, "column", "value")
    quarts = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column"], out="_q", few_groups=True)
    return (moments.join(quarts.drop("n"), on="column", how="left")
            .select("column", "count", "mean", "std", "min", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max"))


def missingness(df: DataFrame, top: int | None = 10, nan_is_null: bool = False) -> DataFrame:
    """Null share per column, highest first (ties by name), ranked."""
    wide = df.agg(*[F.avg(_missing(df, c, nan_is_null).cast("double")).alias(f"_m{i}")
                    for i, c in enumerate(df.columns)])
    fields = [(c, {"column": F.lit(c), "null_share": F.col(f"_m{i}")}) for i, c in enumerate(df.columns)]
    long = _reshape(wide, fields)
    ranked = long.select(F.row_number().over(Window.orderBy(F.col("null_share").desc(), "column")).alias("rank"),
                         "column", "null_share")
    return ranked.where(F.col("rank") <= top) if top else ranked


def quality_gate(df: DataFrame, min_rows: int = 1000, max_null_pct: float = 10.0) -> DataFrame:
    """Warn-only verdict: row count and share of null cells against limits.

    NaN counts as null. Nothing is dropped or raised; the verdict is a row.
    """
    ncols = len(df.columns)
    nulls = sum((_missing(df, c).cast("long") for c in df.columns), F.lit(0).cast("long"))
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_cells"))
    cells = F.col("rows") * F.lit(ncols)
    pct = F.when(F.col("rows") > 0, F.col("null_cells") * 100.0 / cells)
    return agg.select(
        "rows", cells.cast("bigint").alias("cells"), F.col("null_cells").cast("bigint").alias("null_cells"),
        pct.alias("null_pct")
    ).select(
        "*", (F.col("rows") < F.lit(min_rows)).alias("warn_rows"),
        F.coalesce(F.col("null_pct") > F.lit(float(max_null_pct)), F.lit(False)).alias("warn_nulls"),
    ).withColumn("passed", ~F.col("warn_rows") & ~F.col("warn_nulls"))


def period_summary(df: DataFrame, period: str, col: str) -> DataFrame:
    """Count, mean and exact median of ``col`` per period (distributed median)."""
    base = df.groupBy(period).agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias(f"mean_{col}"))
    med = exact_quantiles(df, col, [0.5], by=[period], out="_m").select(period, F.col("_m")[0].alias(f"median_{col}"))
    return base.join(med, on=period, how="left")


def approx_quantiles(df: DataFrame, by: Sequence[str], col: str, probs=(0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles per group, in bounded memory.

    ``percentile_approx`` keeps a mergeable sketch per group; with accuracy
    ``a`` the rank error is at most ``n / a``.
    """
    q = F.percentile_approx(col, list(probs), accuracy)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width counts over [min, max]; left-closed bins, the last also holds the max.

    Empty bins are reported with count 0. The range is one global aggregate
    broadcast back as one row; counting is a grouped aggregate.
    """
    rows = df.where(F.col(col).isNotNull())
    rng = rows.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    guess = F.floor((F.col(col) - F.col("_lo")) / width).cast("int")
    # The division can round across an edge, so the reported edges decide.
    placed = (F.when(F.col(col) < F.col("_lo") + guess * width, guess - 1)
              .when(F.col(col) >= F.col("_lo") + (guess + 1) * width, guess + 1).otherwise(guess))
    idx = F.when(width == 0, F.lit(0)).otherwise(F.least(placed, F.lit(bins - 1)))
    counts = attach_row(rows, rng).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select("_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return (grid.join(counts, on="bin", how="left")
            .select("bin", (F.col("_lo") + F.col("bin") * w).alias("lo"),
                    F.when(F.col("bin") == bins - 1, F.col("_hi"))
                    .otherwise(F.col("_lo") + (F.col("bin") + 1) * w).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
            .where(F.col("lo").isNotNull()))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Each distinct value as text (null kept as its own row) with its count."""
    return df.groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))


def seasonal_profile(df: DataFrame, date: str, col: str) -> DataFrame:
    """Mean of ``col`` per weekday (Monday 0) and per month, as (by, value) rows."""
    keyed = df.select(F.col(col), F.weekday(date).alias("_wd"), F.month(date).alias("_mo"))
    keyed = keyed.select(col, F.inline(F.array(
        F.struct(F.lit("weekday").alias("by"), F.col("_wd").alias("value")),
        F.struct(F.lit("month").alias("by"), F.col("_mo").alias("value")))))
    return keyed.groupBy("by", "value").agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias(f"mean_{col}"))


def target_correlations(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Pearson correlation of each feature with the target over complete pairs.

    One aggregate over all features; null when either side is constant or
    there are fewer than two pairs. Strongest (by absolute value) first.
    """
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        y = F.when(x.isNotNull(), F.col(target).cast("double"))
        xx = F.when(F.col(target).isNotNull(), x)
        aggs += [F.count(F.when(xx.isNotNull() & y.isNotNull(), F.lit(1))).alias(f"_n{i}"),
                 F.covar_pop(xx, y).alias(f"_cov{i}"),
                 F.stddev_pop(F.when(y.isNotNull(), xx)).alias(f"_sx{i}"),
                 F.stddev_pop(F.when(xx.isNotNull(), y)).alias(f"_sy{i}")]
    wide = df.agg(*aggs)
    fields = [(c, {"feature": F.lit(c), "n_pairs": F.col(f"_n{i}"),
                   "corr": F.when(F.col(f"_n{i}") >= 2, F.try_divide(
                       F.col(f"_cov{i}"), F.col(f"_sx{i}") * F.col(f"_sy{i}")))})
              for i, c in enumerate(features)]
    out = _reshape(wide, fields)
    out = out.withColumn("corr", F.when(F.col("corr").isNotNull() & ~F.isnan("corr"), F.col("corr")))
    return out.orderBy(F.abs(F.col("corr")).desc_nulls_last(), "feature")
