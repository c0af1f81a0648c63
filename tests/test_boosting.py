"""Boosting over grouped sums, route encoding, vectors and forecasts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators import grid_boosting, vectorizer
from kiln.operators.grid_boosting import CellSums, boost, cell_sums, fit_tree


def noisy_sums(seed, parts=4):
    draw = np.random.default_rng(seed)
    n = draw.integers(0, 9, (parts, 12, 7)).astype(float)
    target = np.add.outer(np.arange(12.0), np.arange(7.0) ** 2) + draw.normal(0, 3, (12, 7))
    return CellSums(n, n * target, float((n * target**2).sum()))


def test_first_cut_is_the_best_of_all():
    draw = np.random.default_rng(1)
    n, y = draw.integers(0, 5, (6, 5)).astype(float), draw.normal(size=(6, 5))
    leaves = fit_tree(n, n * y, 1, 2)

    def loss(cut):
        return sum((n[side] * (y[side] - (n[side] * y[side]).sum() / n[side].sum()) ** 2).sum() for side in cut)
    whole = np.ones_like(n, bool)
    cuts = [(np.arange(6)[:, None] < k) & whole for k in range(1, 6)] + [(np.arange(5) < k) & whole for k in range(1, 5)]
    best = min(loss((c, ~c)) for c in cuts if min(n[c].sum(), n[~c].sum()) >= 2)
    assert (n * (y - leaves) ** 2).sum() == pytest.approx(best)


def test_no_tree_is_fitted_after_patience_runs_out(monkeypatch):
    fitted = []
    monkeypatch.setattr(grid_boosting, "fit_tree", lambda n, s, *rest: fitted.append(1) or fit_tree(n, s, *rest))
    train, valid = noisy_sums(1), noisy_sums(2)
    surface, errors = boost(train, valid, 500, 3, 0.3, patience=5)
    assert len(fitted) == len(errors) == int(np.argmin(errors)) + 6 < 500
    assert valid.rmse(surface) == min(errors)
    again, _ = boost(train, valid, int(np.argmin(errors)) + 1, 3, 0.3)
    assert np.array_equal(again, surface)


def test_sums_give_the_error_of_all_rows(spark):
    draw = random.Random(2)
    rows = [(draw.randrange(3), draw.randrange(4), draw.gauss(9, 3)) for _ in range(500)]
    sums = cell_sums(spark.createDataFrame(rows, "r int, c int, y double"), F.col("r"), F.col("c"), "y", (3, 4))
    guess = np.arange(12.0).reshape(3, 4)
    assert sums.rmse(guess) == pytest.approx(np.sqrt(np.mean([(y - guess[r, c]) ** 2 for r, c, y in rows])))


def test_vectors_list_known_values_only(spark):
    train = spark.createDataFrame([("b", "x", 1.0), ("a", None, 3.0), ("b", "y", float("nan"))], "p string, q string, d double")
    features = vectorizer.fit_features(train, ["p", "q"], ["d"])
    assert [tuple(r) for r in features.orderBy("index").collect()] == [(0, "d", 2.0), (1, "p=a", None), (2, "p=b", None), (3, "q=x", None), (4, "q=y", None)]
    new = spark.createDataFrame([("a", "y", 0.0), ("zz", None, None)], train.schema)
    found = [(r.indices, r["values"]) for r in vectorizer.encode(new, features, ["p", "q"], ["d"]).collect()]
    assert sorted(found) == [([0], [2.0]), ([0, 1, 4], [0.0, 1.0, 1.0])]
