"""Stored models, monthly retraining and registry audits on small rows with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kiln.operators import registry
from kiln.operators.registry import EVENT_SCHEMA
from kiln.operators.route_model import fit_route_model, load_route_model, predict_route_model, store_route_model
from kiln.operators.runs import runs_with_tags
from kiln.plans import lifecycle, tracking
from kiln.session import new_output_dir

DAY = dt.datetime(2024, 3, 1)
TRIP = ("trip_id bigint, PULocationID int, DOLocationID int, trip_distance double, lpep_pickup_datetime timestamp_ntz, "
        "lpep_dropoff_datetime timestamp_ntz, batch_month string")


def event(seq, day, action, name="m", **given):
    columns = [c.split()[0] for c in EVENT_SCHEMA.split(", ")]
    row = {"seq": seq, "ts": DAY + dt.timedelta(days=day), "name": name, "action": action, "tags": {}, **given}
    return tuple(row.get(c) for c in columns)


def trips(months):
    """Made-up trips: 10 minutes and 3 more for each mile, plus a month's own shift."""
    rows = []
    for month, (n, shift) in months.items():
        for i in range(n):
            start = dt.datetime(int(month[:4]), int(month[5:]), 1 + i % 28, 8)
            rows.append((len(rows), 1 + i % 3, 5, float(1 + i % 4), start, start + dt.timedelta(minutes=10 + 3 * (1 + i % 4) + shift * (i % 2)), month))
        rows.append((len(rows), 0, 5, 2.0, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 10), month))
    return rows


@pytest.fixture
def tables(spark, tmp_path):
    """A folder of tables: half of the months are noisy, March is missing."""
    shifts = {f"2024-{m:02d}": (40, s) for m, s in ((1, 8), (2, 4), (4, 1), (5, 1), (6, 9), (7, 1))}
    spark.createDataFrame(trips(shifts), TRIP).write.parquet(f"{tmp_path}/trips.parquet")
    events = [event(1, 0, "register", run_id="a", path="models/m/v1", tags={"data_month": "2024-01"}),
              event(2, 1, "register", run_id="b", path="models/m/v2", tags={"data_month": "2024-03"}),
              event(3, 2, "transition", version=1, stage="Production", archive_existing=True)]
    spark.createDataFrame(events, EVENT_SCHEMA).write.parquet(f"{tmp_path}/registry_events.parquet")
    return str(tmp_path)


def test_stored_model_predicts_as_before(spark):
    rows = spark.createDataFrame([("1_2", float(i % 7), 5.0 + i % 11) for i in range(50)] + [("2_3", 1.0, 9.0)], "PU_DO string, trip_distance double, duration double")
    model, path = fit_route_model(rows), f"{new_output_dir(spark, 'bundle_test')}/b"
    store_route_model(model, path, {"version": 3})
    loaded, metadata = load_route_model(spark, path)
    assert metadata["version"] == 3
    new = spark.createDataFrame([("1_2", 3.0), ("2_3", 0.0), ("9_9", 4.0)], "PU_DO string, trip_distance double")
    before, after = (predict_route_model(m, new).orderBy("PU_DO").collect() for m in (model, loaded))
    assert [r.prediction for r in after] == pytest.approx([r.prediction for r in before], rel=1e-12)


def test_scoring_with_the_production_bundle(spark, tables):
    store = new_output_dir(spark, "store_test")
    score = lambda: lifecycle.score_with_resolved_bundle(spark, tables, "m", "Production", "2024-02", store)
    assert score().count() == 41
    again = score()
    assert again.count() == 41
    assert {(r.model_version, r.model_stage) for r in again.collect()} == {("1", "Production")}
    assert spark.read.parquet(f"{store}/prediction_log").count() == 41
    for ref in ("Staging", "2"):
        assert lifecycle.score_with_resolved_bundle(spark, tables, "m", ref, "2024-02").count() == 0


def test_retraining_promotes_better_models_and_continues_versions(spark, tables):
    store = new_output_dir(spark, "store_test")
    run = lambda name: {r.train_month: r for r in lifecycle.retrain_and_promote_monthly(spark, tables, "m", store=store, execution=name).collect()}
    first = run("one")
    assert {m: r.version for m, r in first.items()} == {"2024-01": 3, "2024-04": 4, "2024-05": 5, "2024-06": 6}
    assert first["2024-01"].promoted and first["2024-01"].champion_rmse is None
    for r in first.values():
        assert r.promoted == (r.champion_version is None or (r.rmse < r.champion_rmse and r.mae < r.champion_mae))
    last = max(r.version for r in first.values() if r.promoted)
    assert {r.version: r.final_stage for r in first.values()} == {
        r.version: "Production" if r.version == last else "Archived" if r.promoted else "None" for r in first.values()}
    assert {m: r.version for m, r in run("one").items()} == {m: r.version for m, r in first.items()}
    assert {m: r.version for m, r in run("two").items()} == {m: r.version + 4 for m, r in first.items()}
    assert spark.read.parquet(f"{store}/runs").count() == 8
    rejected = spark.read.parquet(f"{store}/validated/execution=two/trips").where("not valid")
    assert rejected.count() == 6 and rejected.first().errors == ["PULocationID out of range"]


def test_stages_as_of_a_time_follow_sequence_not_date(spark):
    events = spark.createDataFrame([
        event(1, 0, "register"), event(2, 5, "register"), event(3, 2, "transition", version=1, stage="Staging"),
        event(4, 1, "transition", version=1, stage="Production"), event(5, 7, "transition", version=2, stage="Production", archive_existing=True)], EVENT_SCHEMA)
    history = registry.stage_history(events).collect()

    def stage(version, day):
        at = DAY + dt.timedelta(days=day)
        return [r.stage for r in history if r.version == version and r.since <= at and (r.until is None or at < r.until)]

    assert [stage(1, d) for d in (-1, 0, 1, 2, 6, 7)] == [[], ["None"], ["Production"], ["Production"], ["Production"], ["Archived"]]
    assert [stage(2, d) for d in (4, 5, 7)] == [[], ["None"], ["Production"]]


def test_audit_counts_every_log_row(spark, root):
    found = tracking.audit_scoring_stages(spark, root)
    log = spark.read.parquet(f"{root}/prediction_log.parquet")
    assert found.agg(F.sum("n")).first()[0] == log.count()
    assert found.where("agrees and registry_stage is null").count() == 0


def test_scorecard_keeps_versions_that_never_scored(spark, root):
    cards = tracking.model_release_scorecard(spark, root).collect()
    versions = tracking.model_versions(spark, root).count()
    assert len(cards) == versions and any(r.n_scored == 0 for r in cards)
    assert all(r.n_observed <= r.n_scored and (r.live_rmse is None) == (r.n_observed == 0) for r in cards)


def test_tags_match_exactly_and_missing_errors_rank_last(spark):
    schema = ("run_id string, experiment string, parent_run_id string, run_name string, status string, "
              "metrics map<string,double>, tags map<string,string>")
    rows = [("d", "e", None, "r", "FAILED", {}, {"by": "ana", "x": "1"}), ("c", "e", None, "r", "FINISHED", {"rmse": float("nan")}, {"by": "ana", "x": "1"}),
            ("b", "f", None, "r", "FINISHED", {"rmse": 2.0, "mae": 1.0}, {"by": "ana", "x": "1"}), ("a", "f", None, "r", "FINISHED", {"rmse": 2.0}, {"by": "ana", "x": "1"}),
            ("g", "e", None, "r", "FINISHED", {"rmse": 1.0}, {"by": "Ana ", "x": "1"}), ("h", "other", None, "r", "FINISHED", {"rmse": 1.0}, {"by": "ana", "x": "1"}),
            ("i", "e", None, "r", "FINISHED", {"rmse": 1.0}, {"by": "ana"})]
    table = spark.createDataFrame(rows + rows[:1], schema)
    ranks = lambda tags: {r.run_id: r["rank"] for r in runs_with_tags(table, ["e", "f"], tags).collect()}
    assert ranks({"by": "ana", "x": "1"}) == {"a": 1, "b": 2, "c": 3, "d": 4}
    assert len(ranks({})) == 6
