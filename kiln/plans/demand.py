"""Daily demand forecasting per series: calendar and lag features, splits, tree ensembles."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kiln.functions.columns import calendar_columns, seasonal_columns, seeded_uniform
from kiln.operators import preprocess as pp
from kiln.operators import profile
from kiln.operators import timeseries as ts
from kiln.operators.binned_trees import BinnedRows, bin_rows, fit_boosted, fit_forest, predict
from kiln.operators.common import distinct_by
from kiln.operators.forecasting import TreeArrays, forecast_series
from kiln.operators.metrics import fold_summary, regression_metrics
from kiln.operators.models import assemble, linear_regressor
from kiln.operators.splits import expanding_fold_membership, expanding_folds, temporal_holdout
from kiln.session import new_output_dir
from kiln.sources.tables import read_table, write_parquet

log = logging.getLogger(__name__)

KEYS = ["series_id"]
DATE = "date"
TARGET = "units_sold"
HOLDOUT_DAYS = 90
WARMUP_DAYS = 30
CALENDAR = ["day_of_week", "month", "day_of_year", "is_weekend", "days_since_start", "is_special_event"]
EXOGENOUS = ["temperature", "has_campaign", "campaign_spend", "avg_catalog_price"]
LAGS = ["lag_1", "lag_7", "rolling_7", "rolling_30"]
FEATURES = CALENDAR + EXOGENOUS + LAGS
CORRELATION_FEATURES = ["temperature", "has_campaign", "campaign_spend", "avg_catalog_price", "day_of_week",
                        "month", "is_weekend", "is_special_event", "days_since_start", "lag_1", "lag_7",
                        "rolling_7", "rolling_30"]


def demand_rows(spark: SparkSession, root: str) -> DataFrame:
    """Demand rows with repeated (series, date) copies collapsed."""
    return distinct_by(read_table(spark, root, "demand_daily"), [*KEYS, DATE])


def demand_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekday, month, day of year, weekend and event flags, days since origin per row."""
    cal = calendar_columns(DATE)
    return demand_rows(spark, root).select(*KEYS, DATE, *[cal[c].alias(c) for c in
                                                          ["day_of_week", "month", "day_of_year", "is_weekend",
                                                           "days_since_start", "is_special_event"]])


def demand_seasonal_terms(spark: SparkSession, root: str) -> DataFrame:
    """Weekday and month effect lookups and the yearly cosine per row."""
    s = seasonal_columns(DATE)
    return demand_rows(spark, root).select(*KEYS, DATE, *[v.alias(k) for k, v in s.items()])


def demand_seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily units per weekday and per month over all series."""
    prof = profile.seasonal_profile(demand_rows(spark, root), DATE, TARGET)
    return prof.withColumnRenamed(f"mean_{TARGET}", "mean_units")


def lag_table(spark: SparkSession, root: str) -> DataFrame:
    """Lags and rolling means on the gap-filled calendar, warm-up days dropped."""
    rows = demand_rows(spark, root)
    feats = ts.rolling_means(ts.lag_features(rows, TARGET, DATE, KEYS, (1, 7)), TARGET, DATE, KEYS, (7, 30))
    return ts.drop_warmup(feats, DATE, KEYS, WARMUP_DAYS)


def demand_lag_features(spark: SparkSession, root: str) -> DataFrame:
    return lag_table(spark, root).select(*KEYS, DATE, TARGET, *EXOGENOUS, *LAGS)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Lag features with calendar columns: the model input, one row per series and day."""
    cal = calendar_columns(DATE)
    return lag_table(spark, root).select(*KEYS, DATE, TARGET, *EXOGENOUS, *LAGS,
                                         *[cal[c].alias(c) for c in CALENDAR])


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Rows written once and read back, since fits read them many times."""
    path = f"{new_output_dir(spark, name)}/rows"
    write_parquet(rows, path)
    return spark.read.parquet(path)


def demand_target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every demand feature with units sold, strongest first."""
    return profile.target_correlations(feature_table(spark, root), CORRELATION_FEATURES, TARGET)


def demand_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Per series the last 90 days by date are 'test', the rest 'train'."""
    return temporal_holdout(demand_lag_features(spark, root), DATE, KEYS, HOLDOUT_DAYS).select(*KEYS, DATE, "split")


def demand_expanding_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Bounds and sizes of each series' expanding-window folds."""
    return expanding_folds(demand_lag_features(spark, root), DATE, KEYS, k)


def _impute(train: DataFrame, *frames: DataFrame) -> list[DataFrame]:
    """Fill feature nulls with training medians (fitted on ``train`` only)."""
    prep = pp.fit_medians(train, FEATURES)
    return [f.select(*[c for c in f.columns if c not in FEATURES],
                     *[pp.imputed(prep, c).alias(c) for c in FEATURES]) for f in (train, *frames)]


def _vectors(df: DataFrame) -> DataFrame:
    return assemble(df.where(F.col(TARGET).isNotNull()), FEATURES).withColumn(
        TARGET, F.col(TARGET).cast("double"))


def _fit(kind: str, data: BinnedRows, trees: int = 100, depth: int = 10) -> TreeArrays:
    if kind == "random_forest":
        return fit_forest(data, trees, depth)
    if kind == "randomized_forest":
        return fit_forest(data, trees=200, depth=10, bootstrap=False, share=1 / 3)
    if kind == "boosting":
        return fit_boosted(data, rounds=100, depth=6, rate=0.1)[0]
    raise ValueError(kind)


def _evaluate(trees: TreeArrays, test: DataFrame) -> Row:
    return regression_metrics(predict(test, trees, FEATURES, [TARGET]), TARGET, "prediction").first()


@contextmanager
def binned(train: DataFrame, features: Sequence[str] = FEATURES) -> Iterator[BinnedRows]:
    """Training rows as the tree learners take them, held while they are fitted."""
    data = bin_rows(train, features, TARGET)
    try:
        yield data
    finally:
        data.blocks.unpersist()


def holdout_features(spark: SparkSession, root: str) -> DataFrame:
    """The stored feature table, each row with its side of the holdout in ``split``."""
    return stored(spark, temporal_holdout(feature_table(spark, root), DATE, KEYS, HOLDOUT_DAYS), "demand_holdout")


def holdout_sides(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test rows with a target, nulls filled with training medians."""
    data = features.where(F.col(TARGET).isNotNull())
    return tuple(_impute(data.where("split = 'train'"), data.where("split = 'test'")))


def holdout_frames(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return holdout_sides(holdout_features(spark, root))


def demand_forecast_job(spark: SparkSession, root: str, models=("random_forest", "boosting")) -> DataFrame:
    """Fit tree ensembles on every series' training days; metrics per model on the last 90 days.

    Logs feature importances of each model and the expanding-window
    cross-validation scores of the forest, which is validated while the models
    are fitted: all of them start from the same stored features.
    """
    features, results = holdout_features(spark, root), []

    def validate() -> list[Row]:
        return cross_validate(features.drop("split")).where("fold < 0").collect()

    with ThreadPoolExecutor(1) as pool:
        scores = pool.submit(inheritable_thread_target(spark)(validate))
        train, test = holdout_sides(features)
        with binned(train) as data:
            for kind in models:
                trees = _fit(kind, data)
                m = _evaluate(trees, test)
                log.info("%s importances: %s", kind, sorted(zip(FEATURES, trees.importance, strict=True), key=lambda t: -t[1])[:20])
                results.append((kind, data.n, m["n"], m["mae"], m["rmse"], m["r2"], m["mape"], m["n_mape_skipped"]))
        log.info("forest cross-validation: %s", [r.asDict() for r in scores.result()])
    return spark.createDataFrame(results, "model string, n_train bigint, n_test bigint, mae double, rmse double, "
                                          "r2 double, mape double, n_mape_skipped bigint")


def forecast_demand_horizon(spark: SparkSession, root: str, rounds: int = 200, depth: int = 6, rate: float = 0.1) -> DataFrame:
    """Forecast each series' last 90 days from what was known before them.

    Boosting is fitted on all training days. Then every series is rolled
    forward day by day: lags that reach past its last training day take the
    forecasts, gap days included. Calendar, weather, campaign and price of a day
    count as known. Logs the error per horizon day.
    """
    data = holdout_features(spark, root)
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    prep = pp.fit_medians(train.where(F.col(TARGET).isNotNull()), FEATURES)
    filled = lambda df, cols: df.select(*[c for c in df.columns if c not in cols], *[pp.imputed(prep, c).alias(c) for c in cols])
    with binned(filled(train, FEATURES)) as rows:
        trees = fit_boosted(rows, rounds, depth, rate)[0]
    bounds = data.groupBy(*KEYS).agg(F.max(F.when(F.col("split") == "train", F.col(DATE))).alias("last_train"), F.max(DATE).alias("last_day"))
    bounds = bounds.where("last_day > last_train")
    days = bounds.select(*KEYS, F.explode(F.sequence(F.date_add("last_train", 1), F.col("last_day"))).alias(DATE))
    cal = calendar_columns(DATE)
    future = days.join(test.select(*KEYS, DATE, *EXOGENOUS), [*KEYS, DATE], "left").select(*KEYS, DATE, *EXOGENOUS, *[cal[c].alias(c) for c in CALENDAR])
    history = demand_rows(spark, root).join(bounds, KEYS).where(F.col(DATE) <= F.col("last_train")).where(F.col(TARGET).isNotNull())
    ahead = forecast_series(history, filled(future, [*CALENDAR, *EXOGENOUS]), *KEYS, DATE, TARGET, FEATURES, trees, prep.medians)
    out = f"{new_output_dir(spark, 'demand_horizon')}/forecasts"
    write_parquet(test.select(*KEYS, DATE, TARGET).join(ahead, [*KEYS, DATE]), out)
    found = spark.read.parquet(out).select(*KEYS, DATE, "horizon", TARGET, "forecast")
    for r in regression_metrics(found, TARGET, "forecast", by=["horizon"]).orderBy("horizon").collect():
        log.info("horizon %d: MAE %.3f, RMSE %.3f", r["horizon"], r["mae"], r["rmse"])
    return found


# Feature sets: all but the yearly position, and what each leaves out of them.
FEATURE_SETS = {"all": [], "no_lags": LAGS, "no_weather": ["temperature"]}


def compare_demand_feature_sets(spark: SparkSession, root: str, rounds: int = 200, depth: int = 6, rate: float = 0.1) -> DataFrame:
    """Error of the boosted demand model with all features, without lags and without weather.

    The sets are fitted side by side, in the same passes over the training rows.
    """
    train, test = holdout_frames(spark, root)
    sets = {name: [i for i, c in enumerate(CORRELATION_FEATURES) if c not in left_out] for name, left_out in FEATURE_SETS.items()}
    with binned(train, CORRELATION_FEATURES) as data:
        fitted = fit_boosted(data, rounds, depth, rate, list(sets.values()))
    rows = {}
    for (name, used), trees in zip(sets.items(), fitted, strict=True):
        m = regression_metrics(predict(test, trees, CORRELATION_FEATURES, [TARGET]), TARGET, "prediction").first()
        rows[name] = len(used), data.n, m["n"], m["mae"], m["rmse"], m["r2"]
    rmse = rows["all"][4]
    return spark.createDataFrame([(name, *r, 100 * (r[4] - rmse) / rmse) for name, r in rows.items()], (
        "feature_set string, n_features int, n_train bigint, n_test bigint, mae double, rmse double, r2 double, rmse_change_pct double"))


def demand_feature_importance(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Normalised importance of each feature in the holdout-trained forest, top ``top``."""
    train, _ = holdout_frames(spark, root)
    with binned(train) as data:
        found = _fit("random_forest", data).importance
    rows = sorted(zip(FEATURES, found.tolist(), strict=True), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(rows[:top])],
                                 "rank int, feature string, importance double")


def fold_frames(features: DataFrame, k: int = 5) -> DataFrame:
    """Every row with a target, tagged with its role in each expanding fold, pooled over series."""
    return expanding_fold_membership(features.where(F.col(TARGET).isNotNull()), DATE, KEYS, k)


def fold_rows(member: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of a fold, nulls filled with the fold's training medians."""
    rows = member.where(F.col("fold") == fold)
    return tuple(_impute(rows.where("role = 'train'"), rows.where("role = 'test'")))


def demand_cross_validation(spark: SparkSession, root: str, k: int = 5, trees: int = 100,
                            depth: int = 10) -> DataFrame:
    """Refit the forest on each expanding fold, all side by side; per-fold errors, their mean (-1) and std (-2)."""
    return cross_validate(feature_table(spark, root), k, trees, depth)


def cross_validate(features: DataFrame, k: int = 5, trees: int = 100, depth: int = 10) -> DataFrame:
    """The forest's errors on the expanding folds of a feature table."""
    spark = features.sparkSession
    member = stored(spark, fold_frames(features, k), "demand_folds")

    def score(fold: int) -> tuple:
        train, test = fold_rows(member, fold)
        with binned(train) as data:
            m = _evaluate(_fit("random_forest", data, trees, depth), test)
        return fold, data.n, m["n"], m["mae"], m["rmse"], m["r2"]

    with ThreadPoolExecutor(k) as pool:
        rows = list(pool.map(inheritable_thread_target(spark)(score), range(k)))
    scores = spark.createDataFrame(rows, "fold int, n_train bigint, n_test bigint, mae double, rmse double, r2 double")
    return fold_summary(scores, "fold", ["mae", "rmse", "r2"], ["n_train", "n_test"])


def grid_errors(test: DataFrame, trees: TreeArrays, grid: Sequence[tuple[int, int]]) -> list[float]:
    """RMSE on ``test`` of the forest cut to each (depth, number of trees) of ``grid``."""
    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            errors = trees.predict_cut(np.array(batch["x"].tolist(), float), grid) - batch[TARGET].to_numpy()[:, None]
            yield pd.DataFrame({"point": range(len(grid)), "n": len(batch), "s": (errors ** 2).sum(axis=0)})

    sums = test.select(TARGET, vector_to_array("features").alias("x")).mapInPandas(squares, "point int, n bigint, s double")
    found = {r["point"]: r["mse"] for r in sums.groupBy("point").agg((F.sum("s") / F.sum("n")).alias("mse")).collect()}
    return [found[i] ** 0.5 for i in range(len(grid))]


def grid_search_demand(spark: SparkSession, root: str, depths=(5, 10, 15), sizes=(50, 100), k: int = 5) -> DataFrame:
    """Exhaustive grid of forest depth and size, each scored by mean expanding-fold RMSE.

    Trees grow level by level and independently of each other, so the largest
    forest of a fold holds all others: cut at a smaller depth, it is the forest
    of that depth, and its first trees are a smaller forest. It is fitted once
    per fold, and every grid point is scored on all test rows.
    """
    member = stored(spark, fold_frames(feature_table(spark, root), k), "demand_folds")
    grid, errors = [(d, t) for d in depths for t in sizes], []
    for f in range(k):
        train, test = fold_rows(member, f)
        with binned(train) as data:
            errors.append(grid_errors(_vectors(test), _fit("random_forest", data, max(sizes), max(depths)), grid))
    results = [(d, t, float(np.mean(e)), float(np.std(e))) for (d, t), e in zip(grid, zip(*errors, strict=True), strict=True)]
    ranked = sorted(results, key=lambda r: (r[2], r[0], r[1]))
    rows = [(d, t, m, s, i + 1) for i, (d, t, m, s) in enumerate(ranked)]
    return spark.createDataFrame(rows, "max_depth int, trees int, mean_rmse double, std_rmse double, rank int")


def compare_demand_models(spark: SparkSession, root: str,
                          models=("linear_regression", "random_forest", "randomized_forest", "boosting"),
                          test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """One metric table across models and split schemes (temporal holdout against random)."""
    feats = stored(spark, feature_table(spark, root).where(F.col(TARGET).isNotNull()), "demand_features")
    temporal = temporal_holdout(feats, DATE, KEYS, HOLDOUT_DAYS)
    u = seeded_uniform(seed, F.concat(F.col("series_id"), F.lit(":"), F.col(DATE).cast("string")))
    random = feats.withColumn("split", F.when(u < test_share, F.lit("test")).otherwise(F.lit("train")))
    rows = []
    for scheme, data in (("temporal", temporal), ("random", random)):
        train, test = _impute(data.where("split = 'train'"), data.where("split = 'test'"))
        with binned(train) as packed:
            for kind in models:
                if kind == "linear_regression":
                    found = linear_regressor(_vectors(train), TARGET).transform(_vectors(test))
                    m = regression_metrics(found, TARGET, "prediction").first()
                else:
                    m = _evaluate(_fit(kind, packed), test)
                rows.append((kind, scheme, packed.n, m["n"], m["mae"], m["rmse"], m["r2"]))
    return spark.createDataFrame(rows, "model string, scheme string, n_train bigint, n_test bigint, "
                                       "mae double, rmse double, r2 double")



# Reference SQL (DuckDB, tables as views under their names).

_DEMAND = """d AS (SELECT * FROM demand_daily
           QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY series_id) = 1)"""

CALENDAR_SQL = f"""WITH {_DEMAND}
SELECT series_id, date, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year, CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend,
       CAST(date_diff('day', DATE '2023-01-01', date) AS INTEGER) AS days_since_start,
       CAST((month(date) * 100 + day(date) BETWEEN 508 AND 514) OR (month(date) * 100 + day(date) BETWEEN 1120 AND 1127)
            OR (month(date) * 100 + day(date) BETWEEN 1215 AND 1225) AS INTEGER) AS is_special_event
FROM d"""

SEASONAL_TERMS_SQL = f"""WITH {_DEMAND}
SELECT series_id, date, [-20, -10, 0, 10, 30, 40, 15][isodow(date)] AS weekly_effect,
       [-30, -15, 0, 5, 15, -10, -15, -5, 10, 15, 30, 50][month(date)] AS monthly_effect,
       cos(2 * pi() * (dayofyear(date) - 15) / 365) AS yearly_cos
FROM d"""

SEASONAL_PROFILE_SQL = f"""WITH {_DEMAND}
SELECT 'weekday' AS by, CAST(isodow(date) - 1 AS INTEGER) AS value, count(*) AS n, avg(units_sold) AS mean_units
FROM d GROUP BY 2
UNION ALL
SELECT 'month', CAST(month(date) AS INTEGER), count(*), avg(units_sold) FROM d GROUP BY 2"""

_LAGS = f"""{_DEMAND},
f AS (SELECT *, date_diff('day', DATE '1970-01-01', date) AS dn,
             min(date) OVER (PARTITION BY series_id) AS first_date FROM d),
l AS (SELECT series_id, date, units_sold, temperature, has_campaign, campaign_spend, avg_catalog_price,
             first(units_sold) OVER (PARTITION BY series_id ORDER BY dn RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS lag_1,
             first(units_sold) OVER (PARTITION BY series_id ORDER BY dn RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING) AS lag_7,
             CASE WHEN count(units_sold) OVER w7 = 7 THEN avg(units_sold) OVER w7 END AS rolling_7,
             CASE WHEN count(units_sold) OVER w30 = 30 THEN avg(units_sold) OVER w30 END AS rolling_30,
             first_date
      FROM f
      WINDOW w7 AS (PARTITION BY series_id ORDER BY dn RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING),
             w30 AS (PARTITION BY series_id ORDER BY dn RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING)),
lagged AS (SELECT * EXCLUDE (first_date) FROM l WHERE date_diff('day', first_date, date) >= 30)"""

LAG_FEATURES_SQL = f"WITH {_LAGS} SELECT * FROM lagged"

HOLDOUT_SPLIT_SQL = f"""WITH {_LAGS}
SELECT series_id, date,
       CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY date DESC) <= 90 THEN 'test' ELSE 'train' END
         AS split
FROM lagged"""

EXPANDING_FOLDS_SQL = f"""WITH {_LAGS},
p AS (SELECT series_id, date, row_number() OVER (PARTITION BY series_id ORDER BY date) - 1 AS pos,
             count(*) OVER (PARTITION BY series_id) AS n FROM lagged),
m AS (SELECT *, n // 6 AS m FROM p WHERE n // 6 > 0),
folds AS (SELECT m.*, f.fold, n - (5 - f.fold) * m AS ts FROM m, (SELECT range AS fold FROM range(5)) f)
SELECT series_id, CAST(fold AS INTEGER) AS fold,
       min(date) FILTER (WHERE pos < ts) AS train_start, max(date) FILTER (WHERE pos < ts) AS train_end,
       min(date) FILTER (WHERE pos >= ts AND pos < ts + m) AS test_start,
       max(date) FILTER (WHERE pos >= ts AND pos < ts + m) AS test_end,
       CAST(count(*) FILTER (WHERE pos < ts) AS INTEGER) AS n_train,
       CAST(count(*) FILTER (WHERE pos >= ts AND pos < ts + m) AS INTEGER) AS n_test
FROM folds GROUP BY series_id, fold"""

CORRELATIONS_SQL = f"""WITH {_LAGS},
x AS (SELECT units_sold, temperature, has_campaign, campaign_spend, avg_catalog_price,
             isodow(date) - 1 AS day_of_week, month(date) AS month, CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend,
             CAST((month(date) * 100 + day(date) BETWEEN 508 AND 514) OR (month(date) * 100 + day(date) BETWEEN 1120 AND 1127)
                  OR (month(date) * 100 + day(date) BETWEEN 1215 AND 1225) AS INTEGER) AS is_special_event,
             date_diff('day', DATE '2023-01-01', date) AS days_since_start, lag_1, lag_7, rolling_7, rolling_30
      FROM lagged),
long AS (SELECT units_sold, feature, CAST(v AS DOUBLE) AS v FROM x
         UNPIVOT INCLUDE NULLS (v FOR feature IN (temperature, has_campaign, campaign_spend, avg_catalog_price,
                                                  day_of_week, month, is_weekend, is_special_event, days_since_start,
                                                  lag_1, lag_7, rolling_7, rolling_30)))
SELECT feature, count(*) FILTER (WHERE v IS NOT NULL AND units_sold IS NOT NULL) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE v IS NOT NULL AND units_sold IS NOT NULL) >= 2
             AND stddev_pop(v) FILTER (WHERE units_sold IS NOT NULL) > 0
             AND stddev_pop(units_sold) FILTER (WHERE v IS NOT NULL) > 0
            THEN covar_pop(units_sold, v) / (stddev_pop(v) FILTER (WHERE units_sold IS NOT NULL)
                                            * stddev_pop(units_sold) FILTER (WHERE v IS NOT NULL)) END AS corr
FROM long GROUP BY feature"""
