"""Running totals, ROC AUC, KS and chi-square against brute-force computations."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kiln.operators import drift
from kiln.operators.common import running_totals
from kiln.operators.metrics import classification_report, roc_auc, threshold_sweep


def test_running_totals_match_cumsum_with_skew_and_ties(spark):
    rnd = random.Random(7)
    rows = [("a", rnd.choice([1.0, 2.0, 2.0, 3.5]) if i % 3 else float(i), 1) for i in range(3000)]
    rows += [("b", 5.0, 1)] * 1000 + [("b", float(i), 2) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, v double, c int").groupBy("g", "v").agg(F.sum("c").alias("c"))
    got = running_totals(df, "v", ["c"], partition_cols=["g"], buckets=8).toPandas()
    ref = df.toPandas().sort_values(["g", "v"])
    ref["c_cum"] = ref.groupby("g")["c"].cumsum()
    merged = ref.merge(got, on=["g", "v", "c"], suffixes=("_ref", ""))
    assert len(merged) == len(ref)
    assert (merged["c_cum_ref"] == merged["c_cum"]).all()


def brute_auc(y, s):
    pos = [b for a, b in zip(y, s) if a == 1]
    neg = [b for a, b in zip(y, s) if a == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_exact_with_ties(spark):
    rnd = random.Random(3)
    rows = [("v1", rnd.randint(0, 1), float(rnd.randint(0, 20))) for _ in range(400)]
    rows += [("v2", 1, 5.0), ("v2", 0, 5.0)]  # all scores equal
    rows += [("v3", 1, 1.0), ("v3", 1, 2.0)]  # one class only
    df = spark.createDataFrame(rows, "g string, y int, s double")
    got = {r["g"]: r["auc"] for r in roc_auc(df, "y", "s", by=["g"]).collect()}
    for g in ("v1", "v2", "v3"):
        sub = [(y, s) for gg, y, s in rows if gg == g]
        expected = brute_auc([a for a, _ in sub], [b for _, b in sub])
        assert (got[g] is None and expected is None) or math.isclose(got[g], expected)
    assert got["v2"] == 0.5


def test_classification_report_and_sweep(spark):
    rows = [(1, 1), (1, 0), (0, 0), (0, 0), (0, 1), (1, 1)]
    df = spark.createDataFrame(rows, "y int, p int")
    rep = {r["label"]: r for r in classification_report(df, "y", "p").collect()}
    assert math.isclose(rep["1"]["precision"], 2 / 3) and math.isclose(rep["1"]["recall"], 2 / 3)
    assert math.isclose(rep["accuracy"]["f1"], 4 / 6) and rep["accuracy"]["support"] == 6
    assert rep["0"]["support"] == 3
    none = spark.createDataFrame([(0, 0), (0, 0)], "y int, p int")
    rep0 = {r["label"]: r for r in classification_report(none, "y", "p").collect()}
    assert rep0["1"]["precision"] == 0.0 and rep0["1"]["f1"] == 0.0
    sweep = threshold_sweep(spark.createDataFrame([(1, 0.9), (0, 0.6), (1, 0.4)], "y int, s double"),
                            "y", "s", (0.3, 0.5, 0.7)).orderBy("threshold").collect()
    assert [r["recall"] for r in sweep] == [1.0, 0.5, 0.5]


def brute_ks(a, b):
    a, b = np.sort(a), np.sort(b)
    vals = np.concatenate([a, b])
    fa = np.searchsorted(a, vals, side="right") / len(a)
    fb = np.searchsorted(b, vals, side="right") / len(b)
    return float(np.max(np.abs(fa - fb)))


def test_ks_statistic_exact_ties(spark):
    rnd = np.random.default_rng(1)
    a = np.round(rnd.normal(10, 3, 700), 1)
    b = np.round(rnd.normal(10.5, 3, 500), 1)
    ref = spark.createDataFrame([(float(x),) for x in a], "x double")
    cur = spark.createDataFrame([(float(x),) for x in b], "x double")
    out = drift.ks_test(drift.long_form(ref, cur, ["x"])).first()
    assert math.isclose(out["statistic"], brute_ks(a, b), rel_tol=1e-12)
    same = drift.ks_test(drift.long_form(ref, ref, ["x"])).first()
    assert same["statistic"] == 0.0 and same["p_value"] == 1.0


def test_ks_against_baseline_matches_pairwise(spark):
    rnd = np.random.default_rng(2)
    base = np.round(rnd.exponential(3, 400), 1)
    groups = {d: np.round(rnd.exponential(3 + d, 60), 1) for d in range(4)}
    g = spark.createDataFrame([(d, float(x)) for d, xs in groups.items() for x in xs], "day int, value double")
    b = spark.createDataFrame([(float(x),) for x in base], "value double")
    got = {r["day"]: r["ks_statistic"] for r in drift.ks_against_baseline(g, b, "day").collect()}
    for d, xs in groups.items():
        assert math.isclose(got[d], brute_ks(xs, base), rel_tol=1e-12)


@pytest.mark.parametrize("x", [0.1, 1.0, 3.84, 10.0, 40.0])
def test_chi_square_tail_closed_forms(spark, x):
    expected = {
        1: math.erfc(math.sqrt(x / 2)),
        2: math.exp(-x / 2),
        3: math.erfc(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2),
        4: math.exp(-x / 2) * (1 + x / 2),
    }
    df = spark.createDataFrame([(float(x), k) for k in expected], "x double, k int")
    got = {r["k"]: r["q"] for r in df.select("k", drift.chi2_sf(F.col("x"), F.col("k")).alias("q")).collect()}
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=2e-6, abs_tol=1e-12)


def test_chi_square_large_dof_near_normal_approximation(spark):
    k, x = 264, 298.7
    df = spark.createDataFrame([(x, k)], "x double, k int")
    got = df.select(drift.chi2_sf(F.col("x"), F.col("k"))).first()[0]
    z = ((x / k) ** (1 / 3) - (1 - 2 / (9 * k))) / math.sqrt(2 / (9 * k))
    approx = 0.5 * math.erfc(z / math.sqrt(2))
    assert abs(got - approx) < 5e-3


def test_psi_and_js_zero_for_identical_samples(spark):
    df = spark.createDataFrame([(float(i % 37),) for i in range(500)], "x double")
    long = drift.long_form(df, df, ["x"])
    shares = drift.binned_shares(long, drift.decile_edges(long))
    assert abs(drift.psi(shares).first()["psi"]) < 1e-12
    assert abs(drift.js_divergence(shares).first()["js"]) < 1e-12


def test_psi_matches_pandas_bins(spark):
    rnd = np.random.default_rng(5)
    a, b = rnd.normal(0, 1, 800), rnd.normal(0.3, 1.2, 600)
    ref = spark.createDataFrame([(float(x),) for x in a], "x double")
    cur = spark.createDataFrame([(float(x),) for x in b], "x double")
    long = drift.long_form(ref, cur, ["x"])
    got = drift.psi(drift.binned_shares(long, drift.decile_edges(long))).first()["psi"]
    edges = np.unique(np.quantile(a, [i / 10 for i in range(1, 10)]))
    bins = [-np.inf, *edges, np.inf]
    p = pd.Series(pd.cut(a, bins, right=True)).value_counts(sort=False).sort_index().to_numpy() / len(a)
    q = pd.Series(pd.cut(b, bins, right=True)).value_counts(sort=False).sort_index().to_numpy() / len(b)
    p, q = np.maximum(p, 1e-4), np.maximum(q, 1e-4)
    assert math.isclose(got, float(np.sum((q - p) * np.log(q / p))), rel_tol=1e-9)
