"""Queries over the append-only prediction log and its late-arriving outcomes.

The log is laid out for scale as Parquet partitioned by batch: looking up a
batch prunes to one folder, and repairing or replacing a batch rewrites only
that folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.columns import band, round_half_up
from kiln.operators.common import attach_row, bounded_broadcast

LOG_COLUMNS = ["id", "PULocationID", "DOLocationID", "trip_distance", "predicted_duration_minutes",
               "model_name", "model_version", "model_stage", "batch_id", "prediction_timestamp", "run_id"]
PRED = "predicted_duration_minutes"
TS = "prediction_timestamp"


def batch_rows(log: DataFrame, batch_id: str) -> DataFrame:
    """Every row of one batch (both copies of a twice-appended batch)."""
    return log.where(F.col("batch_id") == F.lit(batch_id))


def recent_predictions(log: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None,
                       model_version: str | None = None, limit: int = 1000) -> DataFrame:
    """Newest-first page with optional inclusive time bounds and version; omits ``run_id``.

    The filters reach the scan and the ordered limit plans as a top-k per
    task followed by one small merge.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(TS) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col(TS) <= F.lit(end).cast("timestamp_ntz"))
    if model_version is not None:
        cond = cond & (F.col("model_version") == F.lit(model_version))
    cols = [c for c in LOG_COLUMNS if c != "run_id"]
    return log.where(cond).orderBy(F.col(TS).desc(), F.col("id").asc()).limit(limit).select(*cols)


def high_predictions(log: DataFrame, k: float = 3.0, spread: str = "variance") -> DataFrame:
    """Rows whose prediction exceeds ``mean + k * spread``, with the deviation in percent.

    ``spread`` is the population ``variance`` (the default: the long-standing
    report compares with three variances, not deviations) or the population
    ``stddev``. The statistics are one global
    aggregate joined back as a single broadcast row.
    """
    stat = F.var_pop(PRED) if spread == "variance" else F.stddev_pop(PRED)
    stats = log.agg(F.avg(PRED).alias("_m"), stat.alias("_s"))
    joined = attach_row(log, stats)
    return (joined.where(F.col(PRED) > F.col("_m") + F.lit(k) * F.col("_s"))
            .select("id", "batch_id", PRED, "trip_distance", "PULocationID", "DOLocationID",
                    round_half_up((F.col(PRED) - F.col("_m")) / F.col("_m") * 100.0, 2).alias("deviation_pct"))
            .orderBy(F.col(PRED).desc(), F.col("id")))


def latest_batch(log: DataFrame) -> DataFrame:
    """All rows of the batch holding the newest timestamp (ties: greatest batch id)."""
    chosen = log.agg(F.max_by("batch_id", F.struct(TS, "batch_id")).alias("_chosen"))
    return (log.join(bounded_broadcast(chosen), log["batch_id"] == chosen["_chosen"], "left_semi"))


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """One observed value per prediction: the latest non-null observation wins.

    Ties on ``observed_at`` go to the greater value, then the greater source
    text. ``max_by`` over a struct is associative, so the reduction is partial
    on the map side and any arrival order gives the same answer.
    """
    rows = outcomes.where(F.col("observed_duration_minutes").isNotNull())
    best = F.max_by(F.struct("observed_duration_minutes", "observed_at", "source"),
                    F.struct("observed_at", "observed_duration_minutes", "source"))
    return (rows.groupBy("prediction_id").agg(best.alias("_w"))
            .select("prediction_id", "_w.observed_duration_minutes", "_w.observed_at", "_w.source"))


def attach_outcomes(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Predictions joined to their current observed duration, with the error."""
    obs = latest_outcomes(outcomes).select(F.col("prediction_id").alias("id"),
                                           F.col("observed_duration_minutes").alias("y_true"))
    return (log.join(obs, on="id", how="inner")
            .select("id", "batch_id", TS, "model_version", "y_true",
                    F.col(PRED).alias("y_pred"), (F.col("y_true") - F.col(PRED)).alias("error")))


def merge_outcomes(current: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Upsert a slice of outcomes into a label table keyed by prediction id.

    The stored row is replaced by a later non-null observation (or an equal
    time with a greater value, then greater source); nulls never replace and
    exact repeats change nothing. The merge is a union followed by the same
    associative reduction, so it is order-independent and idempotent.
    """
    cols = ["prediction_id", "observed_duration_minutes", "observed_at", "source"]
    incoming = arriving.select(*cols)
    combined = incoming if current is None else current.select(*cols).unionByName(incoming)
    return latest_outcomes(combined)


def batch_summary(scored: DataFrame, by=("batch_id",), col: str = PRED) -> DataFrame:
    """Count, mean, min, max, range and population std per batch."""
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean"), F.min(col).alias("min"),
        F.max(col).alias("max"), (F.max(col) - F.min(col)).alias("range"),
        F.stddev_pop(col).alias("std"))


def log_statistics(log: DataFrame) -> DataFrame:
    """Rows, distinct batches, versions seen (text order) and the mean prediction."""
    return log.agg(
        F.count(F.lit(1)).alias("total_predictions"),
        F.count_distinct("batch_id").alias("total_batches"),
        F.sort_array(F.collect_set("model_version")).alias("versions"),
        F.avg(PRED).alias("mean_prediction"))


def daily_volume(log: DataFrame) -> DataFrame:
    """Predictions and distinct batches per calendar day, newest first."""
    return (log.groupBy(F.to_date(TS).alias("day"))
            .agg(F.count(F.lit(1)).alias("total_predictions"),
                 F.count_distinct("batch_id").alias("total_batches"))
            .orderBy(F.col("day").desc()))


def band_distribution(log: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Count and share per duration band of rows at or after ``as_of - days``."""
    since = as_of - dt.timedelta(days=days)
    recent = log.where(F.col(TS) >= F.lit(since).cast("timestamp_ntz"))
    counts = recent.groupBy(band(PRED).alias("band")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())  # at most four rows
    return counts.select("band", "n", round_half_up(F.col("n") * 100.0 / total, 2).alias("pct"))


def top_routes(log: DataFrame, k: int = 10) -> DataFrame:
    """Most frequently scored pickup-dropoff pairs, ranked."""
    counts = log.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), "PULocationID", "DOLocationID").limit(k)
    w = Window.orderBy(F.col("n").desc(), "PULocationID", "DOLocationID")
    return top.select(F.row_number().over(w).alias("rank"), "PULocationID", "DOLocationID", "n")


def version_stats(log: DataFrame, numeric_order: bool = False) -> DataFrame:
    """Per version: count, mean, min, max and change of the mean from the previous version.

    Versions are text, so by default '10' sorts before '2'; ``numeric_order``
    orders them as numbers instead. The lag runs over one row per version.
    """
    per = log.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"), F.avg(PRED).alias("_mean"),
        F.min(PRED).alias("_min"), F.max(PRED).alias("_max"))
    order = F.col("model_version").cast("int") if numeric_order else F.col("model_version")
    w = Window.orderBy(order, F.col("model_version"))
    return per.select(
        "model_version", "n",
        round_half_up("_mean", 2).alias("mean_pred"), round_half_up("_min", 2).alias("min_pred"),
        round_half_up("_max", 2).alias("max_pred"),
        round_half_up(F.col("_mean") - F.lag("_mean").over(w), 2).alias("change_vs_previous"),
    ).orderBy(F.col("model_version").desc())


def dedupe_log(log: DataFrame) -> DataFrame:
    """Keep one row (the lowest id) of every group of rows equal except for id.

    Grouping treats null as equal to null, matching the definition of a copy.
    """
    content = [c for c in log.columns if c != "id"]
    return log.groupBy(*content).agg(F.min("id").alias("id")).select(*log.columns)


def duplicated_batches(log: DataFrame) -> DataFrame:
    """Batch ids that hold at least one pair of copies."""
    content = [c for c in log.columns if c != "id"]
    return (log.groupBy(*content).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
            .select("batch_id").distinct())


def stamp_batch(scored: DataFrame, model_name: str, model_version: str, batch_id: str,
                ts: dt.datetime, stage: str = "Production", run_id: str | None = None,
                prediction_col: str = "prediction") -> DataFrame:
    """Add the model identity, batch id and one shared timestamp to scored rows."""
    return scored.select(
        "*",
        F.lit(model_name).alias("model_name"), F.lit(model_version).alias("model_version"),
        F.lit(stage).alias("model_stage"), F.lit(batch_id).alias("batch_id"),
        F.lit(ts).cast("timestamp_ntz").alias(TS), F.lit(run_id).cast("string").alias("run_id"),
    ).withColumnRenamed(prediction_col, PRED)
