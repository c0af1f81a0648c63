"""Lags on a gap-filled calendar, splits and folds: pandas references and laws."""

import datetime as dt
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from kiln.operators import splits
from kiln.operators import timeseries as ts


def test_lags_and_rolling_match_pandas_on_a_filled_calendar(spark):
    rnd = random.Random(11)
    start = dt.date(2023, 1, 1)
    rows = []
    for sid in ("A", "B"):
        for i in range(120):
            if rnd.random() < 0.08:
                continue  # gap day
            units = None if rnd.random() < 0.03 else rnd.randint(0, 50)
            rows.append((sid, start + dt.timedelta(days=i), units))
    df = spark.createDataFrame(rows, "s string, d date, u int")
    out = ts.drop_warmup(ts.rolling_means(ts.lag_features(df, "u", "d", ["s"]), "u", "d", ["s"]), "d", ["s"], 30)
    got = out.toPandas().set_index(["s", "d"]).sort_index()
    pdf = pd.DataFrame(rows, columns=["s", "d", "u"])
    expected = []
    for sid, g in pdf.groupby("s"):
        g = g.set_index(pd.to_datetime(g["d"]))["u"].astype("float")
        full = g.reindex(pd.date_range(g.index.min(), g.index.max(), freq="D"))
        frame = pd.DataFrame({"u": full, "lag_1": full.shift(1), "lag_7": full.shift(7),
                              "rolling_7": full.shift(1).rolling(7, min_periods=7).mean(),
                              "rolling_30": full.shift(1).rolling(30, min_periods=30).mean()})
        frame = frame.iloc[30:]
        frame = frame[frame.index.isin(g.index)]
        frame["s"] = sid
        frame["d"] = frame.index.date
        expected.append(frame)
    exp = pd.concat(expected).set_index(["s", "d"]).sort_index()
    assert list(got.index) == list(exp.index)
    for c in ["lag_1", "lag_7", "rolling_7", "rolling_30"]:
        np.testing.assert_allclose(got[c].astype(float).to_numpy(), exp[c].to_numpy(), equal_nan=True)


def test_random_split_does_not_depend_on_layout(spark):
    df = spark.range(5000).select(F.format_string("U-%05d", "id").alias("k"))
    a = splits.random_split(df, "k").select("k", "split")
    b = splits.random_split(df.repartition(13).sortWithinPartitions(F.rand(3)), "k").select("k", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.where("split = 'test'").count() / 5000
    assert 0.17 < share < 0.23


def test_stratified_folds_are_balanced_per_class(spark):
    rows = [(f"u{i}", 1 if i % 7 == 0 else 0) for i in range(2003)]
    df = spark.createDataFrame(rows, "k string, y int")
    out = splits.stratified_folds(df, "y", "k", k=5)
    assert out.count() == 2003 and out.select("k").distinct().count() == 2003
    sizes = out.groupBy("y", "fold").count().toPandas()
    for _, g in sizes.groupby("y"):
        assert g["count"].max() - g["count"].min() <= 1 and len(g) == 5


def test_expanding_folds_sizes_for_700_rows(spark):
    start = dt.date(2023, 1, 31)
    df = spark.createDataFrame([("S", start + dt.timedelta(days=i)) for i in range(700)], "s string, d date")
    out = splits.expanding_folds(df, "d", ["s"], 5).orderBy("fold").collect()
    assert [r["n_train"] for r in out] == [120, 236, 352, 468, 584]
    assert all(r["n_test"] == 116 for r in out)
    assert out[0]["train_start"] == start and out[-1]["test_end"] == start + dt.timedelta(days=699)
    for r in out:
        assert r["train_end"] + dt.timedelta(days=1) == r["test_start"]


def test_temporal_holdout_last_rows(spark):
    df = spark.createDataFrame([("S", dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(100)],
                               "s string, d date")
    out = splits.temporal_holdout(df, "d", ["s"], 90)
    assert out.where("split = 'test'").agg(F.min("d")).first()[0] == dt.date(2024, 1, 11)


def test_month_operators_and_duration_filter(spark):
    from kiln.operators.preparation import filter_range, with_duration
    rows = [(1, dt.datetime(2024, 1, 31, 23, 59), dt.datetime(2024, 2, 1, 0, 59), "2024-01"),
            (2, dt.datetime(2024, 2, 1, 0, 0), dt.datetime(2024, 2, 1, 0, 0, 59), "2024-02"),
            (3, dt.datetime(2024, 12, 31, 10, 0), dt.datetime(2024, 12, 31, 10, 1), "2024-12"),
            (4, dt.datetime(2025, 1, 1, 0, 0), dt.datetime(2025, 1, 1, 0, 30), "2025-01")]
    df = spark.createDataFrame(rows, "id int, s timestamp_ntz, e timestamp_ntz, m string")
    dur = with_duration(df, "s", "e")
    assert sorted(r["id"] for r in filter_range(dur, "duration").collect()) == [1, 3, 4]
    sides = {r["id"]: r["side"] for r in splits.period_split(df, "m", 2024, 12).collect()}
    assert sides == {3: "train", 4: "valid"}
    assert [r["id"] for r in splits.time_range_split(df, "s", 2024, 2).collect()] == [2]
