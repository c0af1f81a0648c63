"""Questions over a table of tracked training runs.

A run row holds maps of params, metrics and tags and an array of artifact
paths. Repeated rows of one run id are copies and are collapsed first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.common import distinct_by, running_totals


def unique_runs(runs: DataFrame) -> DataFrame:
    return distinct_by(runs, ["run_id"])


def metric(name: str):
    """A metric value when present and a number (NaN counts as absent)."""
    v = F.try_element_at(F.col("metrics"), F.lit(name))
    return F.when(~F.isnan(v), v)


def finished_rmse():
    return F.when(F.col("status") == "FINISHED", metric("rmse"))


def search_runs(runs: DataFrame, experiment: str, limit: int = 10, params=("learning_rate", "max_depth")) -> DataFrame:
    """Best finished runs of an experiment by RMSE, with chosen params and metrics as columns."""
    rows = unique_runs(runs).where((F.col("experiment") == experiment) & finished_rmse().isNotNull())
    ordered = rows.select("run_id", "parent_run_id", finished_rmse().alias("rmse"), metric("mae").alias("mae"),
                          *[F.try_element_at(F.col("params"), F.lit(p)).alias(p) for p in params])
    top = ordered.orderBy("rmse", "run_id").limit(limit)
    return top.select(F.row_number().over(Window.orderBy("rmse", "run_id")).alias("rank"), *ordered.columns)


def runs_with_tags(runs: DataFrame, experiments: Sequence[str], tags: Mapping[str, str]) -> DataFrame:
    """Runs of the given experiments that have every given tag with exactly that value, ranked by RMSE.

    Runs without an RMSE come last, ties are ordered by run id. Ranks come from
    running totals over ranges of the RMSE, so no task sorts all runs.
    """
    rows = unique_runs(runs).where(F.col("experiment").isin(*experiments))
    for name, value in tags.items():
        rows = rows.where(F.try_element_at("tags", F.lit(name)) == F.lit(value))
    found = rows.select("run_id", "experiment", "parent_run_id", "run_name", "status", metric("rmse").alias("rmse"),
                        metric("mae").alias("mae"), F.try_element_at("tags", F.lit("trial_number")).alias("trial_number"))
    keyed = found.withColumn("_order", F.coalesce("rmse", F.lit(float("inf")))).withColumn("_row", F.lit(1))
    ranked = running_totals(keyed, "_order", ["_row"], tiebreak=["run_id"])
    return ranked.select(F.col("_row_cum").cast("int").alias("rank"), *found.columns)


def list_experiments(runs: DataFrame) -> DataFrame:
    """One summary row per experiment: runs, top-level and child runs, statuses, time span."""
    r = unique_runs(runs)
    return r.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("parent_run_id").isNull()).alias("n_top"),
        F.count_if(F.col("parent_run_id").isNotNull()).alias("n_children"),
        F.count_if(F.col("status") == "FINISHED").alias("n_finished"),
        F.count_if(F.col("status") == "FAILED").alias("n_failed"),
        F.count_if(F.col("status") == "RUNNING").alias("n_running"),
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"))


def run_details(runs: DataFrame, experiment: str) -> DataFrame:
    """Every param, metric, tag and artifact of an experiment's runs, one row per entry."""
    r = unique_runs(runs).where(F.col("experiment") == experiment)
    params = r.select("run_id", F.lit("param").alias("kind"), F.explode("params").alias("name", "value")).select(
        "run_id", "kind", "name", "value", F.lit(None).cast("double").alias("value_num"))
    metrics = r.select("run_id", F.lit("metric").alias("kind"), F.explode("metrics").alias("name", "value_num")).select(
        "run_id", "kind", "name", F.lit(None).cast("string").alias("value"), "value_num")
    tags = r.select("run_id", F.lit("tag").alias("kind"), F.explode("tags").alias("name", "value")).select(
        "run_id", "kind", "name", "value", F.lit(None).cast("double").alias("value_num"))
    arts = r.select("run_id", F.lit("artifact").alias("kind"), F.explode("artifacts").alias("name")).select(
        "run_id", "kind", "name", F.lit(None).cast("string").alias("value"), F.lit(None).cast("double").alias("value_num"))
    return params.unionByName(metrics).unionByName(tags).unionByName(arts)


def candidates(runs: DataFrame) -> DataFrame:
    """Finished child runs with a numeric RMSE."""
    return (unique_runs(runs).where(F.col("parent_run_id").isNotNull())
            .withColumn("rmse", finished_rmse()).where(F.col("rmse").isNotNull()))


def mark_best(runs: DataFrame) -> DataFrame:
    """Per study: the finished child with the lowest RMSE (ties to the smallest run id)."""
    children = unique_runs(runs).where(F.col("parent_run_id").isNotNull())
    n = children.groupBy("parent_run_id").agg(F.count(F.lit(1)).alias("n_trials"))
    best = candidates(runs).groupBy("parent_run_id").agg(
        F.min_by(F.struct("run_id", "experiment", "rmse"), F.struct("rmse", "run_id")).alias("_b"))
    return best.join(n, on="parent_run_id").select(
        "parent_run_id", F.col("_b.experiment").alias("experiment"), "n_trials",
        F.col("_b.run_id").alias("best_run_id"), F.col("_b.rmse").alias("best_rmse"))


def tag_best(runs: DataFrame, best: DataFrame, tag: str = "best") -> DataFrame:
    """The runs table with the best child of each study tagged ``best = 'true'``."""
    ids = best.select(F.col("best_run_id").alias("run_id")).withColumn("_best", F.lit(True))
    tagged = runs.join(ids, on="run_id", how="left")
    return tagged.withColumn("tags", F.when(F.col("_best"), F.map_concat(
        F.map_filter("tags", lambda k, v: k != tag), F.create_map(F.lit(tag), F.lit("true")))).otherwise(F.col("tags"))
    ).drop("_best").select(*runs.columns)


def search_history(runs: DataFrame) -> DataFrame:
    """Best RMSE so far after each trial of every study, trials in start order."""
    children = unique_runs(runs).where(F.col("parent_run_id").isNotNull())
    w = Window.partitionBy("parent_run_id").orderBy("start_time", "run_id")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = children.withColumn("rmse", finished_rmse())
    return scored.select("parent_run_id", "run_id", F.row_number().over(w).alias("step"), "rmse",
                         F.min("rmse").over(running).alias("best_so_far"))


def top_trials(runs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lowest-RMSE candidates of each study with their parameters."""
    w = Window.partitionBy("parent_run_id").orderBy("rmse", "run_id")
    return (candidates(runs).select("parent_run_id", F.row_number().over(w).alias("rank"), "run_id", "rmse", "params")
            .where(F.col("rank") <= k))


def baseline_comparison(runs: DataFrame, experiment: str) -> DataFrame:
    """Each finished run against the one before it: improvement in percent, approval."""
    r = unique_runs(runs).where((F.col("experiment") == experiment) & (F.col("status") == "FINISHED"))
    w = Window.partitionBy("experiment").orderBy("start_time", "run_id")
    seq = r.select("run_id", metric("rmse").alias("rmse"), metric("mae").alias("mae"),
                   F.lag("run_id").over(w).alias("baseline_run_id"),
                   F.lag(metric("rmse")).over(w).alias("prev_rmse"), F.lag(metric("mae")).over(w).alias("prev_mae"))

    def improvement(prev, cur):
        return F.try_divide(F.col(prev) - F.col(cur), F.col(prev)) * 100.0

    out = seq.where(F.col("baseline_run_id").isNotNull()).select(
        "run_id", "baseline_run_id", improvement("prev_rmse", "rmse").alias("rmse_improvement_pct"),
        improvement("prev_mae", "mae").alias("mae_improvement_pct"))
    return out.withColumn("approved", F.coalesce(
        (F.col("rmse_improvement_pct") > 0) & (F.col("mae_improvement_pct") > 0), F.lit(False)))
