"""Run-history and model-registry jobs over the runs and registry_events tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import registry, runs
from kiln.operators.prediction_log import PRED, TS, latest_outcomes
from kiln.session import new_output_dir
from kiln.sources.tables import read_table, write_parquet

TUNING = "trip-duration-tuning"
TRAINING = "trip-duration-training"


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "runs", keep_nan=True)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registry_events")


def search_runs(spark: SparkSession, root: str, experiment: str = TUNING, limit: int = 10) -> DataFrame:
    """Best finished runs of an experiment by RMSE with params and metrics as columns."""
    return runs.search_runs(_runs(spark, root), experiment, limit)


def search_runs_by_tag(spark: SparkSession, root: str, experiments: Sequence[str] = (TUNING, "trip-duration-forest"),
                       tags: Mapping[str, str] = MappingProxyType({"developer": "dev-ana"})) -> DataFrame:
    """Every run of several experiments that carries the given tags, best RMSE first."""
    return runs.runs_with_tags(_runs(spark, root), experiments, tags)


def list_experiments(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per experiment."""
    return runs.list_experiments(_runs(spark, root))


def run_details(spark: SparkSession, root: str, experiment: str = TRAINING) -> DataFrame:
    """Every recorded entry of an experiment's runs, one row per entry."""
    return runs.run_details(_runs(spark, root), experiment)


def mark_best_trials(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Best trial of each study; the runs table is rewritten with the best child tagged."""
    table = _runs(spark, root)
    best = runs.mark_best(table)
    out = output or f"{new_output_dir(spark, 'runs')}/runs"
    write_parquet(runs.tag_best(runs.unique_runs(table), best), out)
    return best


def search_history(spark: SparkSession, root: str) -> DataFrame:
    """Best RMSE so far after each trial of every study."""
    return runs.search_history(_runs(spark, root))


def top_trials(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five lowest-RMSE trials of each study with their parameters."""
    return runs.top_trials(_runs(spark, root), k)


def baseline_comparison(spark: SparkSession, root: str, experiment: str = TRAINING) -> DataFrame:
    """Each final fit against the previous one; approved only when every metric improves."""
    return runs.baseline_comparison(_runs(spark, root), experiment)


def model_versions(spark: SparkSession, root: str) -> DataFrame:
    """Registered versions per name, numbered in register order."""
    return registry.model_versions(_events(spark, root)).drop("_reg_seq")


def current_stages(spark: SparkSession, root: str) -> DataFrame:
    """Stage of every registered version after replaying the registry."""
    return registry.current_stages(_events(spark, root))


def current_aliases(spark: SparkSession, root: str) -> DataFrame:
    """The version each alias currently names."""
    return registry.current_aliases(_events(spark, root))


def resolve_models(spark: SparkSession, root: str) -> DataFrame:
    """Version and bundle path for latest, stages, aliases and version 1 of every model."""
    return registry.resolve_models(_events(spark, root))


def model_release_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One line per registered version: stage, error in training, and error on the trips it scored.

    The log is joined to its outcomes by prediction id and summed up per
    version before it meets the registry.
    """
    events = _events(spark, root)
    released = registry.model_versions(events).select("name", "version", "run_id").join(registry.current_stages(events), ["name", "version"])
    offline = runs.unique_runs(_runs(spark, root)).select("run_id", runs.metric("rmse").alias("offline_rmse"))
    log = read_table(spark, root, "prediction_log").select("id", "model_name", "model_version", PRED)
    observed = latest_outcomes(read_table(spark, root, "outcomes")).select(F.col("prediction_id").alias("id"), F.col("observed_duration_minutes").alias("y"))
    error = F.col("y") - F.col(PRED)
    live = log.join(observed, "id", "left").groupBy(F.col("model_name").alias("name"), F.col("model_version").alias("_text")).agg(
        F.count(F.lit(1)).alias("n_scored"), F.count("y").alias("n_observed"),
        F.sqrt(F.avg(error * error)).alias("live_rmse"), F.avg(F.abs(error)).alias("live_mae"))
    found = released.withColumn("_text", F.col("version").cast("string")).join(live, ["name", "_text"], "left").join(offline, "run_id", "left")
    return found.select(
        "name", "version", "stage", "run_id", "offline_rmse", F.coalesce("n_scored", F.lit(0)).alias("n_scored"),
        F.coalesce("n_observed", F.lit(0)).alias("n_observed"), "live_rmse", "live_mae", (F.col("live_rmse") - F.col("offline_rmse")).alias("rmse_gap"))


def audit_scoring_stages(spark: SparkSession, root: str) -> DataFrame:
    """The stage each scored batch claims, against the stage the registry gave its model version at that time."""
    batch = ["batch_id", TS, "model_name", "model_version", "model_stage"]
    scored = read_table(spark, root, "prediction_log").groupBy(*batch).agg(F.count(F.lit(1)).alias("n"))
    history = registry.stage_history(_events(spark, root)).select(
        F.col("name").alias("_name"), F.col("version").cast("string").alias("_version"), F.col("stage").alias("registry_stage"), "since", "until")
    then = ((F.col("model_name") == F.col("_name")) & (F.col("model_version") == F.col("_version"))
            & (F.col(TS) >= F.col("since")) & (F.col("until").isNull() | (F.col(TS) < F.col("until"))))
    return scored.join(history, then, "left").select(
        *batch, "n", "registry_stage", F.coalesce(F.col("registry_stage") == F.col("model_stage"), F.lit(False)).alias("agrees"))


# Reference SQL (DuckDB, tables as views under their names).

_RUNS = "r AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_id) = 1)"
_RMSE = "CASE WHEN status = 'FINISHED' AND NOT (lower(CAST(metrics['rmse'] AS VARCHAR)) = 'nan') THEN metrics['rmse'] END"

SEARCH_RUNS_SQL = f"""WITH {_RUNS}
SELECT row_number() OVER (ORDER BY {_RMSE}, run_id) AS rank, run_id, parent_run_id, {_RMSE} AS rmse,
       CASE WHEN NOT (lower(CAST(metrics['mae'] AS VARCHAR)) = 'nan') THEN metrics['mae'] END AS mae,
       params['learning_rate'] AS learning_rate, params['max_depth'] AS max_depth
FROM r WHERE experiment = 'trip-duration-tuning' AND {_RMSE} IS NOT NULL
QUALIFY rank <= 10"""

EXPERIMENT_SUMMARY_SQL = f"""WITH {_RUNS}
SELECT experiment, count(*) AS n_runs, count(*) FILTER (WHERE parent_run_id IS NULL) AS n_top,
       count(*) FILTER (WHERE parent_run_id IS NOT NULL) AS n_children,
       count(*) FILTER (WHERE status = 'FINISHED') AS n_finished,
       count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS n_running,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM r GROUP BY experiment"""

BEST_TRIALS_SQL = f"""WITH {_RUNS},
c AS (SELECT parent_run_id, run_id, experiment, {_RMSE} AS rmse FROM r WHERE parent_run_id IS NOT NULL),
n AS (SELECT parent_run_id, count(*) AS n_trials FROM c GROUP BY 1),
b AS (SELECT * FROM c WHERE rmse IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY parent_run_id ORDER BY rmse, run_id) = 1)
SELECT b.parent_run_id, b.experiment, n.n_trials, b.run_id AS best_run_id, b.rmse AS best_rmse
FROM b JOIN n USING (parent_run_id)"""

SEARCH_HISTORY_SQL = f"""WITH {_RUNS}
SELECT parent_run_id, run_id,
       row_number() OVER (PARTITION BY parent_run_id ORDER BY start_time, run_id) AS step,
       {_RMSE} AS rmse,
       min({_RMSE}) OVER (PARTITION BY parent_run_id ORDER BY start_time, run_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far
FROM r WHERE parent_run_id IS NOT NULL"""

TOP_TRIALS_SQL = f"""WITH {_RUNS}
SELECT parent_run_id, row_number() OVER (PARTITION BY parent_run_id ORDER BY {_RMSE}, run_id) AS rank,
       run_id, {_RMSE} AS rmse, params
FROM r WHERE parent_run_id IS NOT NULL AND {_RMSE} IS NOT NULL QUALIFY rank <= 5"""

BASELINE_COMPARISON_SQL = f"""WITH {_RUNS},
f AS (SELECT run_id, CASE WHEN NOT (lower(CAST(metrics['rmse'] AS VARCHAR)) = 'nan') THEN metrics['rmse'] END AS rmse,
             CASE WHEN NOT (lower(CAST(metrics['mae'] AS VARCHAR)) = 'nan') THEN metrics['mae'] END AS mae, start_time
      FROM r WHERE experiment = 'trip-duration-training' AND status = 'FINISHED'),
s AS (SELECT run_id, rmse, mae, lag(run_id) OVER w AS baseline_run_id, lag(rmse) OVER w AS prev_rmse,
             lag(mae) OVER w AS prev_mae FROM f WINDOW w AS (ORDER BY start_time, run_id)),
p AS (SELECT run_id, baseline_run_id, (prev_rmse - rmse) / nullif(prev_rmse, 0) * 100 AS rmse_improvement_pct,
             (prev_mae - mae) / nullif(prev_mae, 0) * 100 AS mae_improvement_pct
      FROM s WHERE baseline_run_id IS NOT NULL)
SELECT *, coalesce(rmse_improvement_pct > 0 AND mae_improvement_pct > 0, false) AS approved FROM p"""

VERSIONS_SQL = """
SELECT name, CAST(row_number() OVER (PARTITION BY name ORDER BY seq) AS INTEGER) AS version, run_id, path,
       description, tags, ts AS registered_at,
       row_number() OVER (PARTITION BY name ORDER BY seq) = count(*) OVER (PARTITION BY name) AS is_latest
FROM registry_events WHERE action = 'register'"""

ALIASES_SQL = """
SELECT name, alias, version, seq, ts AS set_at FROM registry_events WHERE action = 'alias'
QUALIFY row_number() OVER (PARTITION BY name, alias ORDER BY seq DESC) = 1"""

RUN_ENTRIES_SQL = f"""WITH {_RUNS},
t AS (SELECT * FROM r WHERE experiment = 'trip-duration-training')
SELECT run_id, 'param' AS kind, e.key AS name, e.value AS value, CAST(NULL AS DOUBLE) AS value_num
FROM t, unnest(map_entries(params)) u(e)
UNION ALL
SELECT run_id, 'metric', e.key, CAST(NULL AS VARCHAR), e.value FROM t, unnest(map_entries(metrics)) u(e)
UNION ALL
SELECT run_id, 'tag', e.key, e.value, CAST(NULL AS DOUBLE) FROM t, unnest(map_entries(tags)) u(e)
UNION ALL
SELECT run_id, 'artifact', a, CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM t, unnest(artifacts) u(a)"""


RUNS_BY_TAG_SQL = f"""WITH {_RUNS},
m AS (SELECT *, CASE WHEN NOT isnan(metrics['rmse']) AND lower(CAST(metrics['rmse'] AS VARCHAR)) <> 'nan' THEN metrics['rmse'] END AS e
      FROM r WHERE experiment IN ('trip-duration-tuning', 'trip-duration-forest') AND tags['developer'] = 'dev-ana')
SELECT CAST(row_number() OVER (ORDER BY e NULLS LAST, run_id) AS INTEGER) AS rank, run_id, experiment, parent_run_id,
       run_name, status, e AS rmse,
       CASE WHEN lower(CAST(metrics['mae'] AS VARCHAR)) <> 'nan' THEN metrics['mae'] END AS mae,
       tags['trial_number'] AS trial_number
FROM m"""
