"""Model fitting: closed form against MLlib, the logistic objective, bundles, trial draws."""

import math
import random

import numpy as np
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from kiln.operators.route_model import fit_route_model, predict_route_model, route_table


def test_route_model_equals_one_hot_least_squares(spark):
    rnd = random.Random(2)
    rows = []
    for _ in range(600):
        g = rnd.choice(["1_2", "3_4", "5_6", "146_7"])
        x = rnd.uniform(0.5, 10)
        rows.append((g, x, 3 + 2.5 * x + {"1_2": 0, "3_4": 4, "5_6": -2, "146_7": 7}[g] + rnd.gauss(0, 1)))
    df = spark.createDataFrame(rows, "PU_DO string, trip_distance double, duration double")
    model = fit_route_model(df)
    slope = route_table(model).first()["slope"]
    idx = StringIndexer(inputCol="PU_DO", outputCol="i").fit(df).transform(df)
    enc = OneHotEncoder(inputCols=["i"], outputCols=["v"], dropLast=False).fit(idx).transform(idx)
    vec = VectorAssembler(inputCols=["v", "trip_distance"], outputCol="features").transform(enc)
    lr = LinearRegression(labelCol="duration", regParam=0.0, solver="normal", fitIntercept=False).fit(vec)
    assert math.isclose(slope, lr.coefficients[-1], rel_tol=1e-8)
    ours = predict_route_model(model, vec).select("prediction").toPandas()["prediction"].to_numpy()
    theirs = lr.transform(vec).select("prediction").toPandas()["prediction"].to_numpy()
    np.testing.assert_allclose(ours, theirs, rtol=1e-8)
    unseen = spark.createDataFrame([("9_9", 2.0)], "PU_DO string, trip_distance double")
    p = predict_route_model(model, unseen).first()["prediction"]
    stats = model.overall.first()
    assert math.isclose(p, stats["mean_duration_all"] + slope * (2.0 - stats["mean_distance_all"]))
