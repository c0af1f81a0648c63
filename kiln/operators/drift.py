"""Two-sample drift statistics between a reference and a current sample.

Inputs are in long form: one row per observation with ``column`` (feature
name), ``side`` ('reference' or 'current') and ``value``. Every statistic
first reduces the rows to counts per distinct value or category (a grouped
aggregate with map-side combining), so the heavy part scales with the data
and the statistics are computed on small tables.

P-values are plain column expressions: the KS asymptotic series over 100
terms, and for chi-square the finite series of the upper incomplete gamma
function for integer degrees of freedom, evaluated in log space with a
higher-order ``aggregate`` so large statistics neither overflow nor
underflow.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.common import attach_row, bounded_broadcast, exact_quantiles, running_totals

REFERENCE, CURRENT = "reference", "current"
# Shares below this are raised to it before the PSI logarithm.
PSI_FLOOR = 1e-4
# Significance level of the drift verdicts.
ALPHA = 0.05


def long_form(ref: DataFrame, cur: DataFrame, cols: Sequence[str], cast: str = "double") -> DataFrame:
    """Stack the listed columns of both samples as (column, side, value), nulls dropped."""
    def one(df, side):
        structs = [F.struct(F.lit(c).alias("column"), F.col(c).cast(cast).alias("value")) for c in cols]
        return df.select(F.lit(side).alias("side"), F.inline(F.array(*structs)))
    out = one(ref, REFERENCE).unionByName(one(cur, CURRENT)).where(F.col("value").isNotNull())
    if cast == "double":
        out = out.where(~F.isnan("value"))
    return out.select("column", "side", "value")


def moments(long: DataFrame) -> DataFrame:
    """Count, mean and sample std per column and side."""
    return long.groupBy("column", "side").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))


def ks_pvalue(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sample KS p-value, 1 when ``L < 0.2``, clipped to [0, 1]."""
    lam = d * F.sqrt(n.cast("double") * m / (n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, j: acc + F.when(j % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * j * j * lam * lam))
    p = F.lit(2.0) * series
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def ks_test(long: DataFrame) -> DataFrame:
    """Two-sample KS statistic with exact ties, per column.

    D is the largest gap between the two empirical CDFs, read at every
    distinct value of either sample; cumulative counts come from the bucketed
    running total, so no task holds all values of a column.
    """
    counts = long.groupBy("column", "value").agg(
        F.count_if(F.col("side") == REFERENCE).alias("c_ref"),
        F.count_if(F.col("side") == CURRENT).alias("c_cur"))
    totals = counts.groupBy("column").agg(F.sum("c_ref").alias("n_ref"), F.sum("c_cur").alias("n_cur"))
    cum = running_totals(counts, "value", ["c_ref", "c_cur"], partition_cols=["column"], few_groups=True)
    gaps = cum.join(totals, on="column").select(
        "column", "n_ref", "n_cur",
        F.abs(F.col("c_ref_cum") / F.col("n_ref") - F.col("c_cur_cum") / F.col("n_cur")).alias("gap"))
    stat = gaps.groupBy("column", "n_ref", "n_cur").agg(F.max("gap").alias("statistic"))
    p = ks_pvalue(F.col("statistic"), F.col("n_ref"), F.col("n_cur"))
    return stat.select("column", F.col("n_ref").cast("bigint").alias("n_ref"),
                       F.col("n_cur").cast("bigint").alias("n_cur"), "statistic",
                       p.alias("p_value")).withColumn("drift", F.col("p_value") < ALPHA)


def _erfc(z: Column) -> Column:
    """Complementary error function, fractional error below 1.2e-7 (Chebyshev fit)."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    coeffs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806, 0.27886807, -1.13520398,
              1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        poly = F.lit(c) + t * poly
    return t * F.exp(-z * z + poly)


def chi2_sf(stat: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution for integer degrees of freedom.

    Even dof 2m: ``Q = sum_{i<m} exp(i ln(x/2) - x/2 - ln i!)``.
    Odd dof 2m+1: ``Q = erfc(sqrt(x/2)) + sum_{1<=i<=m} exp((i-1/2) ln(x/2) - x/2 - ln Gamma(i+1/2))``.
    Terms are accumulated in log space with ``aggregate`` over a sequence.
    """
    half = stat / 2.0
    lh = F.log(F.greatest(half, F.lit(1e-300)))
    m_even = (dof / 2).cast("int")
    even = F.aggregate(
        F.sequence(F.lit(0), F.greatest(m_even - 1, F.lit(0))),
        F.struct(F.lit(0.0).alias("lt"), F.lit(0.0).alias("s")),
        lambda acc, i: F.struct(
            (acc["lt"] + F.when(i > 0, lh - F.log(i.cast("double"))).otherwise(F.lit(0.0))).alias("lt"),
            (acc["s"] + F.exp(acc["lt"] + F.when(i > 0, lh - F.log(i.cast("double"))).otherwise(F.lit(0.0))
                              - half)).alias("s")),
        lambda acc: acc["s"])
    m_odd = ((dof - 1) / 2).cast("int")
    log_gamma_half = math.log(math.sqrt(math.pi))
    odd_terms = F.aggregate(
        F.sequence(F.lit(1), F.greatest(m_odd, F.lit(1))),
        F.struct(F.lit(log_gamma_half).alias("lg"), F.lit(0.0).alias("s")),
        lambda acc, i: F.struct(
            (acc["lg"] + F.log(i.cast("double") - 0.5)).alias("lg"),
            (acc["s"] + F.exp((i.cast("double") - 0.5) * lh - half
                              - (acc["lg"] + F.log(i.cast("double") - 0.5)))).alias("s")),
        lambda acc: acc["s"])
    odd = _erfc(F.sqrt(half)) + F.when(m_odd >= 1, odd_terms).otherwise(F.lit(0.0))
    q = F.when(dof % 2 == 0, even).otherwise(odd)
    return (F.when(dof <= 0, F.lit(1.0)).when(stat <= 0, F.lit(1.0))
            .otherwise(F.least(F.greatest(q, F.lit(0.0)), F.lit(1.0))))


def chi_square(long: DataFrame) -> DataFrame:
    """Chi-square test of the 2 x k table of category counts, per column.

    k counts categories seen on either side; expected counts are row total
    times column total over the grand total; dof = k - 1.
    """
    counts = long.groupBy("column", "value").agg(
        F.count_if(F.col("side") == REFERENCE).alias("o_ref"),
        F.count_if(F.col("side") == CURRENT).alias("o_cur"))
    totals = counts.groupBy("column").agg(F.sum("o_ref").alias("n_ref"), F.sum("o_cur").alias("n_cur"),
                                          F.count(F.lit(1)).alias("k"))
    cells = counts.join(totals, on="column")
    grand = F.col("n_ref") + F.col("n_cur")
    col_total = F.col("o_ref") + F.col("o_cur")
    e_ref = F.col("n_ref") * col_total / grand
    e_cur = F.col("n_cur") * col_total / grand
    term = (F.when(e_ref > 0, (F.col("o_ref") - e_ref) ** 2 / e_ref).otherwise(F.lit(0.0))
            + F.when(e_cur > 0, (F.col("o_cur") - e_cur) ** 2 / e_cur).otherwise(F.lit(0.0)))
    stat = cells.groupBy("column", "k").agg(F.sum(term).alias("statistic"))
    dof = (F.col("k") - 1).cast("int")
    return stat.select("column", F.col("k").cast("int").alias("k"), "statistic", dof.alias("dof"),
                       chi2_sf(F.col("statistic"), dof).alias("p_value")).withColumn("drift", F.col("p_value") < ALPHA)


def decile_edges(long: DataFrame, probs=tuple(i / 10 for i in range(1, 10))) -> DataFrame:
    """Per column, the reference percentiles (linear interpolation), duplicates removed."""
    ref = long.where(F.col("side") == REFERENCE)
    return exact_quantiles(ref, "value", list(probs), by=["column"], out="_q", few_groups=True).select(
        "column", F.array_distinct("_q").alias("edges"))


def binned_shares(long: DataFrame, edges: DataFrame) -> DataFrame:
    """Shares of each side per right-closed bin (-inf, e1], (e1, e2], ..., (e_last, inf).

    Every bin is reported, empty ones with share 0. ``edges`` has one row
    per column, so it is broadcast and the rows stay where they are.
    """
    tagged = long.join(bounded_broadcast(edges), on="column").withColumn(
        "bin", F.size(F.filter("edges", lambda e: e < F.col("value"))))
    counts = tagged.groupBy("column", "bin").agg(
        F.count_if(F.col("side") == REFERENCE).alias("c_ref"),
        F.count_if(F.col("side") == CURRENT).alias("c_cur"))
    grid = edges.select("column", F.explode(F.sequence(F.lit(0), F.size("edges"))).alias("bin"),
                        (F.size("edges") + 1).alias("bins"))
    full = grid.join(counts, on=["column", "bin"], how="left").fillna(0, ["c_ref", "c_cur"])
    tot = full.groupBy("column").agg(F.sum("c_ref").alias("n_ref"), F.sum("c_cur").alias("n_cur"))
    return full.join(tot, on="column").select(
        "column", "bin", "bins", F.try_divide(F.col("c_ref"), F.col("n_ref")).alias("p"),
        F.try_divide(F.col("c_cur"), F.col("n_cur")).alias("q"))


def category_shares(long: DataFrame) -> DataFrame:
    """Shares of each side per category seen on either side."""
    counts = long.groupBy("column", "value").agg(
        F.count_if(F.col("side") == REFERENCE).alias("c_ref"),
        F.count_if(F.col("side") == CURRENT).alias("c_cur"))
    tot = counts.groupBy("column").agg(F.sum("c_ref").alias("n_ref"), F.sum("c_cur").alias("n_cur"))
    return counts.join(tot, on="column").select(
        "column", F.col("value").alias("bin"),
        F.try_divide(F.col("c_ref"), F.col("n_ref")).alias("p"),
        F.try_divide(F.col("c_cur"), F.col("n_cur")).alias("q"))


def psi(shares: DataFrame, floor: float = PSI_FLOOR) -> DataFrame:
    """Population stability index ``sum (q - p) ln(q / p)`` with shares floored."""
    p = F.greatest(F.coalesce(F.col("p"), F.lit(0.0)), F.lit(floor))
    q = F.greatest(F.coalesce(F.col("q"), F.lit(0.0)), F.lit(floor))
    return shares.groupBy("column").agg(F.first("bins").cast("int").alias("bins"),
                                        F.sum((q - p) * F.log(q / p)).alias("psi"))


def js_divergence(shares: DataFrame) -> DataFrame:
    """Jensen-Shannon divergence in bits, with 0 log 0 = 0."""
    p, q = F.coalesce(F.col("p"), F.lit(0.0)), F.coalesce(F.col("q"), F.lit(0.0))
    m = (p + q) / 2.0

    def kl(a):
        return F.when(a > 0, a * F.log2(a / m)).otherwise(F.lit(0.0))

    return shares.groupBy("column").agg((F.sum(kl(p) + kl(q)) / 2.0).alias("js"))


def ks_against_baseline(groups: DataFrame, baseline: DataFrame, group: str, value: str = "value") -> DataFrame:
    """KS statistic of each group's sample against one shared baseline sample.

    Avoids pairing every group with every baseline value. Between two
    consecutive values of a group its CDF is flat, so the largest gap is
    reached at the group's own values, reading the baseline CDF both at the
    value (``<=``) and just below it (``<``):
    ``D = max(|Fg(v) - Fb(v)|, |Fg(v-) - Fb(v-)|)`` over the group's values.
    The baseline CDF at those values comes from one running total over the
    union of distinct values; the group CDFs from a running total per group.
    """
    base = baseline.groupBy(value).agg(F.count(F.lit(1)).alias("cb"))
    n_b = base.agg(F.sum("cb").alias("n_b"))
    per = groups.groupBy(group, value).agg(F.count(F.lit(1)).alias("cd"))
    values = per.select(value).distinct().join(base, on=value, how="full").fillna(0, ["cb"])
    base_cum = running_totals(values, value, ["cb"])
    group_cum = running_totals(per, value, ["cd"], partition_cols=[group])
    n_g = per.groupBy(group).agg(F.sum("cd").alias("n_g"))
    joined = attach_row(group_cum.join(base_cum.select(value, "cb", "cb_cum"), on=value)
                        .join(n_g, on=group), n_b)
    fg = F.col("cd_cum") / F.col("n_g")
    fg_prev = (F.col("cd_cum") - F.col("cd")) / F.col("n_g")
    fb = F.col("cb_cum") / F.col("n_b")
    fb_prev = (F.col("cb_cum") - F.col("cb")) / F.col("n_b")
    gap = F.greatest(F.abs(fg - fb), F.abs(fg_prev - fb_prev))
    return joined.groupBy(group).agg(F.max(gap).alias("ks_statistic"), F.first("n_g").alias("n"))
