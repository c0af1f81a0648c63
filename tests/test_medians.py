"""Exact medians of many columns at once, against plain sorting."""

import random
import statistics

import pytest

from kiln.operators import common
from kiln.operators.common import exact_medians


def test_medians_equal_sorted_middle(spark):
    rng = random.Random(3)
    rows = [(rng.gauss(0, 9), rng.randrange(4), None if i % 3 else float(i), None, float("nan") if i % 2 else 0.5 * i) for i in range(30_001)]
    df = spark.createDataFrame(rows, "a double, b int, c double, d double, e double").repartition(5)
    expected = {c: statistics.median(v for r in rows if (v := r[i]) is not None and v == v) for i, c in enumerate("abc")}
    expected["e"] = statistics.median(r[4] for r in rows if r[4] == r[4])
    assert exact_medians(df, list("abcde")) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("values", [[4.0], [1.0, 2.0], [3.0, 1.0, 2.0, 9.0], [5.0] * 4 + [7.0] * 4])
def test_medians_of_few_rows(spark, values):
    assert exact_medians(spark.createDataFrame([(v,) for v in values], "x double"), ["x"]) == {"x": statistics.median(values)}


def test_medians_rank_the_distinct_values_of_the_middle_only(spark, monkeypatch):
    monkeypatch.setattr(common, "exact_quantiles", lambda *a, **k: pytest.fail("ranked every value"))
    df = spark.range(50_000).selectExpr("cast(id as double) as x", "cast(-id as double) as y")
    assert exact_medians(df, ["x", "y"]) == {"x": 24999.5, "y": -24999.5}
