"""Laws of the model jobs, whose fitted values are not fixed: baselines beaten, counts fixed by splits."""

import math

from pyspark.sql import functions as F

from kiln.plans import demand
from kiln.plans.streams import score_request_stream
from kiln.sources.tables import read_table


def test_demand_forecast_beats_series_means(spark, root):
    out = {r["model"]: r for r in demand.demand_forecast_job(spark, root).collect()}
    data = demand.feature_table(spark, root)
    from kiln.operators.splits import temporal_holdout
    split = temporal_holdout(data, "date", ["series_id"], 90)
    means = split.where("split = 'train'").groupBy("series_id").agg(F.avg("units_sold").alias("mu"))
    test = split.where("split = 'test'").join(means, "series_id")
    base = test.agg(F.sqrt(F.avg((F.col("units_sold") - F.col("mu")) ** 2))).first()[0]
    for r in out.values():
        assert r["rmse"] < base
        assert r["n_test"] == split.where("split = 'test'").count()


def test_demand_cross_validation_counts_match_folds(spark, root):
    cv = {r["fold"]: r for r in demand.demand_cross_validation(spark, root, trees=10).collect()}
    folds = demand.demand_expanding_folds(spark, root).groupBy("fold").agg(
        F.sum("n_train").alias("tr"), F.sum("n_test").alias("te")).collect()
    for f in folds:
        assert (cv[f["fold"]]["n_train"], cv[f["fold"]]["n_test"]) == (f["tr"], f["te"])
    assert cv[-1]["n_train"] is None and cv[-2]["n_test"] is None
    assert math.isclose(cv[-1]["rmse"], sum(cv[i]["rmse"] for i in range(5)) / 5)
