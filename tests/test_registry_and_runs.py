"""Registry replay and run queries on hand-made events."""

import datetime as dt

from kiln.operators import registry, runs

SCHEMA = ("seq bigint, ts timestamp_ntz, name string, action string, version int, run_id string, stage string, "
          "archive_existing boolean, alias string, path string, description string, tags map<string,string>")


def ev(seq, action, name="m", version=None, stage=None, flag=None, alias=None, ts_day=None):
    ts = dt.datetime(2024, 1, ts_day or seq)
    path = f"p/{seq}" if action == "register" else None
    return (seq, ts, name, action, version, f"r{seq}" if action == "register" else None, stage, flag, alias, path,
            None, {})


def test_stage_replay(spark):
    events = [
        ev(1, "register"), ev(2, "register"), ev(3, "register"),
        ev(4, "transition", version=1, stage="Production", flag=False),
        ev(5, "transition", version=2, stage="Production", flag=True),   # archives v1
        ev(6, "transition", version=3, stage="Staging", flag=True),
        ev(7, "transition", version=9, stage="Production", flag=True),   # never registered: ignored
        ev(8, "register", ts_day=1),                                     # ts out of order, seq decides
        ev(9, "alias", version=2, alias="champion"), ev(10, "alias", version=3, alias="champion"),
    ]
    df = spark.createDataFrame(events, SCHEMA)
    stages = {r["version"]: r["stage"] for r in registry.current_stages(df).collect()}
    assert stages == {1: "Archived", 2: "Production", 3: "Staging", 4: "None"}
    versions = {r["version"]: r["is_latest"] for r in registry.model_versions(df).collect()}
    assert versions == {1: False, 2: False, 3: False, 4: True}
    aliases = registry.current_aliases(df).collect()
    assert [(r["alias"], r["version"]) for r in aliases] == [("champion", 3)]
    resolved = {r["ref"]: (r["version"], r["path"]) for r in registry.resolve_models(df).collect()}
    assert resolved["latest"] == (4, "p/8") and resolved["Production"] == (2, "p/2")
    assert resolved["champion"] == (3, "p/3") and resolved["candidate"] == (None, None)


def test_transition_before_register_is_ignored(spark):
    events = [ev(1, "register"), ev(2, "transition", version=2, stage="Production", flag=True), ev(3, "register")]
    stages = {r["version"]: r["stage"] for r in registry.current_stages(spark.createDataFrame(events, SCHEMA)).collect()}
    assert stages == {1: "None", 2: "None"}


RUN_SCHEMA = ("run_id string, parent_run_id string, experiment string, run_name string, status string, "
              "start_time timestamp_ntz, end_time timestamp_ntz, params map<string,string>, "
              "metrics map<string,double>, tags map<string,string>, artifacts array<string>")


def run(rid, parent, status, rmse, minute):
    metrics = {} if rmse is None else {"rmse": rmse}
    t = dt.datetime(2024, 1, 1, 0, minute)
    return (rid, parent, "e", rid, status, t, t, {"lr": "0.1"}, metrics, {}, [])


def test_best_trial_history_and_repeats(spark):
    rows = [run("c1", "p", "FINISHED", 5.0, 1), run("c2", "p", "FAILED", None, 2), run("c3", "p", "FINISHED", 4.0, 3),
            run("c3", "p", "FINISHED", 4.0, 3), run("c4", "p", "FINISHED", float("nan"), 4),
            run("c5", "p", "FINISHED", 4.0, 5), run("d1", "ghost", "FINISHED", 9.0, 1)]
    df = spark.createDataFrame(rows, RUN_SCHEMA)
    best = {r["parent_run_id"]: r for r in runs.mark_best(df).collect()}
    assert best["p"]["best_run_id"] == "c3" and best["p"]["n_trials"] == 5 and best["ghost"]["best_rmse"] == 9.0
    hist = {r["run_id"]: (r["step"], r["rmse"], r["best_so_far"]) for r in runs.search_history(df).collect()}
    assert hist["c1"] == (1, 5.0, 5.0) and hist["c2"] == (2, None, 5.0) and hist["c4"] == (4, None, 4.0)
    top = runs.top_trials(df, 2).where("parent_run_id = 'p'").orderBy("rank").collect()
    assert [r["run_id"] for r in top] == ["c3", "c5"]
