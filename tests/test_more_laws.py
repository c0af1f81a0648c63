"""Queries without a SQL statement: tolerance laws, replays and structural checks."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.plans import monitoring, tracking, trips
from kiln.plans.trips import signature_check
from tests.test_bruteforce_real_tables import replay_registry


def rank_ok(values, x, target, tol):
    s = np.sort(np.asarray(values))
    lo = np.searchsorted(s, x, side="left") + 1
    hi = np.searchsorted(s, x, side="right")
    return x in set(s.tolist()) and lo <= target + tol and hi >= target - tol


def test_approx_duration_quantiles_within_rank_tolerance(spark, root):
    cleaned = trips.cleaned_all(spark, root).select("batch_month", "duration").toPandas()
    for r in trips.approx_duration_quantiles(spark, root).collect():
        vals = cleaned[cleaned.batch_month == r["batch_month"]]["duration"].to_numpy()
        n = len(vals)
        assert r["n"] == n
        for q, x in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert rank_ok(vals, x, q * n, 0.01 * n)


def test_signature_statuses():
    schema = T.StructType([T.StructField("PULocationID", T.LongType()), T.StructField("trip_distance", T.DoubleType()),
                           T.StructField("pulocationid", T.IntegerType())])
    rows = {(r[1]): r[4] for r in signature_check({"t": schema})}
    assert rows == {"PULocationID": "type_mismatch", "DOLocationID": "missing", "trip_distance": "ok",
                    "pulocationid": "extra"}


def size_bucket(n):
    if n is None:
        return "unparseable"
    return "0" if n == 0 else "1" if n == 1 else "2-10" if n <= 10 else "11-100" if n <= 100 \
        else "101-1000" if n <= 1000 else "1001+"


def test_chi_square_statistic_matches_numpy(spark, root):
    out = {r["column"]: r for r in monitoring.chi_square_drift(spark, root).collect()}
    a, b = monitoring._months(spark, root, (2024, 1), (2024, 7))
    for c in monitoring.CATEGORIES:
        ra = Counter(x[0] for x in a.select(c).collect() if x[0] is not None)
        rb = Counter(x[0] for x in b.select(c).collect() if x[0] is not None)
        cats = sorted(set(ra) | set(rb))
        table = np.array([[ra[k] for k in cats], [rb[k] for k in cats]], dtype=float)
        expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
        stat = float(((table - expected) ** 2 / expected).sum())
        assert out[c]["k"] == len(cats) and out[c]["dof"] == len(cats) - 1
        assert math.isclose(out[c]["statistic"], stat, rel_tol=1e-9)
        assert 0 <= out[c]["p_value"] <= 1


def test_resolved_references_match_replay(spark, root):
    events = pq.read_table(os.path.join(root, "registry_events.parquet")).to_pylist()
    stages = replay_registry(events)
    versions, paths = {}, {}
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["action"] == "register":
            versions[e["name"]] = versions.get(e["name"], 0) + 1
            paths[(e["name"], versions[e["name"]])] = e["path"]
    aliases = {}
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["action"] == "alias":
            aliases[(e["name"], e["alias"])] = e["version"]
    got = {(r["name"], r["ref"]): (r["version"], r["path"]) for r in tracking.resolve_models(spark, root).collect()}
    for name, latest in versions.items():
        def resolved(v):
            return (v, paths[(name, v)]) if v is not None and (name, v) in paths else (None, None)
        assert got[(name, "latest")] == resolved(latest)
        for st in ("Production", "Staging"):
            held = [v for (n, v), s in stages.items() if n == name and s == st]
            assert got[(name, st)] == resolved(max(held) if held else None)
        for al in ("champion", "candidate"):
            assert got[(name, al)] == resolved(aliases.get((name, al)))
        assert got[(name, "1")] == resolved(1)


def test_prediction_drift_by_day_matches_numpy(spark, root):
    log = pq.read_table(os.path.join(root, "prediction_log.parquet")).to_pandas()
    ts = log["prediction_timestamp"]
    base = log[(ts >= "2024-01-01") & (ts < "2024-02-01")]["predicted_duration_minutes"].to_numpy()
    later = log[ts >= "2024-02-01"]
    edges = np.unique(np.quantile(base, [i / 10 for i in range(1, 10)]))
    bins = np.searchsorted(edges, base, side="left")
    p = np.maximum(np.bincount(bins, minlength=len(edges) + 1) / len(base), 1e-4)
    got = {r["day"]: r for r in monitoring.prediction_drift_by_day(spark, root).collect()}
    days = later.groupby(later["prediction_timestamp"].dt.date)["predicted_duration_minutes"]
    assert set(got) == set(days.groups)
    sb = np.sort(base)
    for day, values in days:
        x = values.to_numpy()
        q = np.maximum(np.bincount(np.searchsorted(edges, x, side="left"), minlength=len(edges) + 1) / len(x), 1e-4)
        sx = np.sort(x)
        pts = np.concatenate([sx, sb])
        d = np.max(np.abs(np.searchsorted(sx, pts, "right") / len(sx) - np.searchsorted(sb, pts, "right") / len(sb)))
        r = got[day]
        assert r["n"] == len(x)
        assert math.isclose(r["ks_statistic"], d, rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(r["psi"], float(np.sum((q - p) * np.log(q / p))), rel_tol=1e-9)


def test_retrain_signals_are_consistent(spark, root):
    rows = monitoring.retrain_signals(spark, root).collect()
    assert [r["period"] for r in rows] == [f"2024-{m:02d}" for m in range(1, 13)]
    for r in rows:
        assert r["retrain"] == (r["stale"] or r["drifted"] or r["degraded"])
        if r["model_age_days"] is not None:
            assert r["model_age_days"] >= 0 and r["stale"] == (r["model_age_days"] > 90)
        if r["max_input_psi"] is not None:
            assert r["max_input_psi"] >= 0 and r["drifted"] == (r["max_input_psi"] > 0.2)
    assert rows[0]["max_input_psi"] is None
