"""Demand models on a small made-up table of two series."""

import datetime as dt
import logging
import math
import threading

import pytest

from kiln.plans import demand


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Sales with a weekly rhythm, invented for these tests."""
    start = dt.date(2023, 1, 1)
    rows = [(s, start + dt.timedelta(i), int(100 * k + 20 * (i % 7) + i % 3), 15.0 + i % 11, i % 5 == 0, float(i % 4), 9.5)
            for k, s in enumerate(("a", "b"), 1) for i in range(260)]
    root = str(tmp_path_factory.mktemp("demand"))
    spark.createDataFrame(rows, "series_id string, date date, units_sold int, temperature double, has_campaign boolean, campaign_spend double, avg_catalog_price double").selectExpr(
        "* except (has_campaign)", "cast(has_campaign as int) as has_campaign").write.parquet(f"{root}/demand_daily.parquet")
    return root


def jobs(spark, name, work):
    spark.sparkContext.setJobGroup(name, name)
    try:
        return work(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_feature_sets_share_their_passes(spark, made_up):
    rows, found = jobs(spark, "sets", lambda: {r.feature_set: r for r in demand.compare_demand_feature_sets(spark, made_up, rounds=25, depth=3, rate=0.3).collect()})
    assert {k: r.n_features for k, r in rows.items()} == {"all": 13, "no_lags": 9, "no_weather": 12}
    assert {(r.n_train, r.n_test) for r in rows.values()} == {(280, 180)} and rows["all"].rmse_change_pct == 0
    assert found < 25 * 3 + 80


def test_cross_validation_takes_few_passes(spark, made_up):
    rows, found = jobs(spark, "folds", lambda: {r.fold: r for r in demand.demand_cross_validation(spark, made_up, k=2, trees=8, depth=9).collect()})
    assert {f: (r.n_train, r.n_test) for f, r in rows.items() if f >= 0} == {0: (156, 152), 1: (308, 152)}
    assert math.isclose(rows[-1].rmse, (rows[0].rmse + rows[1].rmse) / 2) and rows[1].r2 > 0.8
    assert found < 90


def test_folds_are_fitted_side_by_side(spark, made_up, monkeypatch):
    both, fit = threading.Barrier(2, timeout=120), demand._fit
    monkeypatch.setattr(demand, "_fit", lambda *a: both.wait() in (0, 1) and fit(*a))
    assert demand.demand_cross_validation(spark, made_up, k=2, trees=2, depth=3).count() == 4


def test_forecast_job_boosts_few_rows_in_few_jobs(spark, made_up):
    rows, found = jobs(spark, "forecast", lambda: demand.demand_forecast_job(spark, made_up, models=("boosting",)).collect())
    assert [r.model for r in rows] == ["boosting"] and rows[0].r2 > 0.8 and found < 200


def test_forecast_job_validates_beside_the_models_on_the_same_features(spark, made_up, monkeypatch):
    all_fits, fit, features, made = threading.Barrier(6, timeout=120), demand._fit, demand.feature_table, []
    monkeypatch.setattr(demand, "_fit", lambda kind, data, *a: all_fits.wait() < 6 and fit(kind, data, 2, 3))
    monkeypatch.setattr(demand, "feature_table", lambda *a: made.append(a) or features(*a))
    assert demand.demand_forecast_job(spark, made_up, models=("random_forest",)).count() == 1 and len(made) == 1


def test_forecast_job_reports_importances(spark, made_up, caplog):
    with caplog.at_level(logging.INFO, "kiln.plans.demand"):
        (row,) = demand.demand_forecast_job(spark, made_up, models=("random_forest",)).collect()
    kind, found = next(r.args for r in caplog.records if "importances" in r.msg)
    assert kind == row.model == "random_forest" and {f for f, _ in found} == set(demand.FEATURES)
    assert math.isclose(sum(v for _, v in found), 1) and (row.n_train, row.n_test) == (280, 180)


def test_forecasts_do_not_see_later_sales(spark, made_up, tmp_path):
    later = "if(date > date'2023-06-19', 7, units_sold)"
    spark.read.parquet(f"{made_up}/demand_daily.parquet").selectExpr("* except (units_sold)", f"{later} as units_sold").write.parquet(f"{tmp_path}/demand_daily.parquet")
    seen = [{(r.series_id, r.date): (r.horizon, r.forecast) for r in demand.forecast_demand_horizon(spark, root, rounds=4, depth=3, rate=0.5).collect()} for root in (made_up, str(tmp_path))]
    assert len(seen[0]) == 180 and max(h for h, _ in seen[0].values()) == 90
    assert seen[0].keys() == seen[1].keys() and all(seen[1][k] == pytest.approx(v) for k, v in seen[0].items())


def test_forecasts_of_few_rows_take_few_jobs(spark, made_up):
    rows, found = jobs(spark, "horizon", lambda: demand.forecast_demand_horizon(spark, made_up, rounds=60, depth=4).count())
    assert rows == 180 and found < 100


def test_importances_name_all_features(spark, made_up):
    rows = demand.demand_feature_importance(spark, made_up).collect()
    assert [r.rank for r in rows] == list(range(1, 15)) and {r.feature for r in rows} == set(demand.FEATURES)
    assert math.isclose(sum(r.importance for r in rows), 1) and rows[0].importance >= rows[-1].importance >= 0
