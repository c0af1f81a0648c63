"""Jobs over the prediction log and the outcomes that arrive after scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import prediction_log as pl
from kiln.operators.metrics import (
    classification_report,
    confusion_matrix,
    roc_auc,
    threshold_sweep,
    within_tolerance,
)
from kiln.operators.common import exact_quantiles
from kiln.session import new_output_dir
from kiln.sources.tables import path_exists, read_table, write_parquet

# A trip longer than this many minutes is "long" for the long-trip alarm.
LONG_TRIP_MINUTES = 30.0


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prediction_log")


def batch_predictions(spark: SparkSession, root: str, batch_id: str = "20240311_030023") -> DataFrame:
    """All log rows of one batch; an unknown batch gives no rows."""
    return pl.batch_rows(_log(spark, root), batch_id)


def recent_predictions(spark: SparkSession, root: str,
                       start: dt.datetime | None = dt.datetime(2024, 3, 1),
                       end: dt.datetime | None = dt.datetime(2024, 3, 31, 23, 59, 59, 999999),
                       model_version: str | None = "3", limit: int = 1000) -> DataFrame:
    """Newest-first page of the log with optional bounds and version."""
    return pl.recent_predictions(_log(spark, root), start, end, model_version, limit)


def high_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Rows above the log mean plus three population variances."""
    return pl.high_predictions(_log(spark, root), 3.0, "variance")


def high_predictions_stddev(spark: SparkSession, root: str) -> DataFrame:
    """Rows above the log mean plus three population standard deviations."""
    return pl.high_predictions(_log(spark, root), 3.0, "stddev")


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the batch holding the newest prediction time."""
    return pl.latest_batch(_log(spark, root))


def attach_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Predictions with their current observed duration and the error."""
    return pl.attach_outcomes(_log(spark, root), read_table(spark, root, "outcomes"))


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: count, mean, min, max, range and population std of predictions."""
    return pl.batch_summary(_log(spark, root))


def log_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the whole log."""
    return pl.log_statistics(_log(spark, root))


def daily_prediction_volume(spark: SparkSession, root: str) -> DataFrame:
    """Predictions and distinct batches per calendar day."""
    return pl.daily_volume(_log(spark, root))


def duration_band_distribution(spark: SparkSession, root: str,
                               as_of: dt.datetime = dt.datetime(2025, 1, 1), days: int = 7) -> DataFrame:
    """Share of predictions per duration band over the days before ``as_of``."""
    return pl.band_distribution(_log(spark, root), as_of, days)


def top_routes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Most frequently scored pickup-dropoff routes."""
    return pl.top_routes(_log(spark, root), k)


def version_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per model version statistics and change of mean from the previous version (text order)."""
    return pl.version_stats(_log(spark, root))


def dedupe_prediction_log(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Repair the log after reruns: one copy of every duplicated row group.

    Only batches that hold copies are rewritten, each to a partition of its
    own; readers take these from there and all others from the log. A log that
    is itself partitioned by batch is repaired in place by
    ``rewrite_duplicated_batches``.
    """
    log = _log(spark, root).select(*pl.LOG_COLUMNS)
    out = output or new_output_dir(spark, "repaired_log")
    write_parquet(pl.duplicated_batches(log), f"{out}/affected")
    affected = spark.read.schema("batch_id string").parquet(f"{out}/affected")
    write_parquet(pl.dedupe_log(log.join(affected, "batch_id", "left_semi").select(log.columns)), f"{out}/batches", partition_by=["batch_id"])
    repaired = spark.read.schema(log.schema).parquet(f"{out}/batches")
    return log.join(affected, "batch_id", "left_anti").select(log.columns).unionByName(repaired)


def rewrite_duplicated_batches(spark: SparkSession, log_path: str, staging: str | None = None) -> int:
    """Repair a batch-partitioned log in place: rewrite only batches holding copies.

    The affected batches are deduplicated into a staging folder first (a
    job cannot overwrite the files it reads), then copied over their own
    partitions with dynamic partition overwrite, so each affected folder is
    replaced whole and untouched batches are never rewritten. Returns the
    number of batches rewritten.
    """
    log = spark.read.parquet(log_path)
    stage = staging or f"{new_output_dir(spark, 'log_repair')}/stage"
    write_parquet(pl.duplicated_batches(log), f"{stage}/batches")
    affected = spark.read.parquet(f"{stage}/batches")
    n = affected.count()
    if n == 0:
        return 0
    fixed = pl.dedupe_log(log.join(affected, on="batch_id", how="left_semi"))
    write_parquet(fixed.select(*pl.LOG_COLUMNS), f"{stage}/rows", partition_by=["batch_id"])
    staged = spark.read.parquet(f"{stage}/rows")
    (staged.select(*log.columns).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log_path))
    return n


def merge_outcome_slice(spark: SparkSession, table: str, arriving: DataFrame, staging: str,
                        block: int = 1_000_000) -> None:
    """Upsert one arriving slice of outcomes into the label table at ``table``.

    The table is partitioned by ``id_block = prediction_id div block``.
    Prediction ids grow with time and outcomes refer to recent predictions,
    so a slice touches few blocks: only those are read (a semi-join on the
    partition column lets dynamic partition pruning skip the rest), merged,
    written to ``staging`` and copied over their own partitions with dynamic
    partition overwrite. Merging the same slice again leaves the table as it
    was, because the reduction is idempotent.
    """
    reduced = pl.latest_outcomes(arriving).withColumn(
        "id_block", F.floor(F.col("prediction_id") / F.lit(block)).cast("long"))
    write_parquet(reduced, f"{staging}/slice")
    incoming = spark.read.parquet(f"{staging}/slice")
    if not path_exists(spark, table):
        write_parquet(incoming, table, partition_by=["id_block"])
        return
    stored = spark.read.schema(incoming.schema).parquet(table)
    touched = incoming.select("id_block").distinct()
    current = stored.join(touched, on="id_block", how="left_semi")
    merged = pl.merge_outcomes(current.drop("id_block"), incoming.drop("id_block")).withColumn(
        "id_block", F.floor(F.col("prediction_id") / F.lit(block)).cast("long"))
    write_parquet(merged, f"{staging}/merged", partition_by=["id_block"])
    write_parquet(spark.read.parquet(f"{staging}/merged"), table, partition_by=["id_block"])


def merge_outcomes(spark: SparkSession, root: str, output: str | None = None,
                   slice_by: str = "month") -> DataFrame:
    """Upsert outcomes slice by slice into a label table, one current value per prediction.

    Outcomes are taken in arrival slices (calendar months of ``observed_at``,
    a range that the scan can skip files by)
    and each is merged into the stored table by ``merge_outcome_slice``.
    Returns the final table with a flag telling whether the prediction id is
    in the log.
    """
    outcomes = read_table(spark, root, "outcomes")
    out = output or new_output_dir(spark, "labels")
    table = f"{out}/table"
    slices = [r[0] for r in outcomes.select(F.date_trunc(slice_by, "observed_at").alias("s"))
              .distinct().orderBy("s").collect()]
    for i, start in enumerate(slices):
        end = slices[i + 1] if i + 1 < len(slices) else dt.datetime.max
        arriving = outcomes.where((F.col("observed_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("observed_at") < F.lit(end).cast("timestamp_ntz")))
        merge_outcome_slice(spark, table, arriving, f"{out}/staging/{i:04d}")
    if slices:
        current = spark.read.parquet(table).drop("id_block")
    else:
        current = pl.merge_outcomes(None, outcomes)
    log_ids = _log(spark, root).select(F.col("id").alias("prediction_id")).distinct()
    known = log_ids.withColumn("known_prediction", F.lit(True))
    return (current.join(known, on="prediction_id", how="left")
            .select("prediction_id", "observed_duration_minutes", "observed_at", "source",
                    F.coalesce("known_prediction", F.lit(False)).alias("known_prediction")))


def _long_trip_scored(spark: SparkSession, root: str) -> DataFrame:
    scored = pl.attach_outcomes(_log(spark, root), read_table(spark, root, "outcomes"))
    return scored.select("model_version", "y_true", "y_pred",
                         (F.col("y_true") > LONG_TRIP_MINUTES).cast("int").alias("actual"),
                         (F.col("y_pred") > LONG_TRIP_MINUTES).cast("int").alias("predicted"))


def long_trip_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of the long-trip alarm per model version, empty cells as 0."""
    return confusion_matrix(_long_trip_scored(spark, root), "actual", "predicted", by=["model_version"])


def long_trip_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support of the long-trip alarm."""
    return classification_report(_long_trip_scored(spark, root), "actual", "predicted")


def long_trip_threshold_sweep(spark: SparkSession, root: str, thresholds=(20.0, 30.0, 40.0)) -> DataFrame:
    """Class-1 precision, recall and F1 of the alarm at several minute thresholds."""
    return threshold_sweep(_long_trip_scored(spark, root), "actual", "y_pred", thresholds).select(
        "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def long_trip_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of predicted minutes for spotting long trips, per version."""
    return roc_auc(_long_trip_scored(spark, root), "actual", "y_pred", by=["model_version"])


def within_tolerance_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Share of predictions within 5 and 10 minutes of the observation, per version."""
    scored = pl.attach_outcomes(_log(spark, root), read_table(spark, root, "outcomes"))
    return within_tolerance(scored, "y_true", "y_pred", (5, 10), by=["model_version"])


def performance_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Error per month of prediction time and model version once outcomes arrived."""
    scored = pl.attach_outcomes(_log(spark, root), read_table(spark, root, "outcomes"))
    e = F.col("error")
    return scored.groupBy(F.trunc(F.to_date(pl.TS), "month").alias("month"), "model_version").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(e).alias("bias"))


def outcome_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per outcome source: hours from prediction to observation (count, median, 90th percentile, max).

    Every outcome row of a logged prediction counts, corrections included,
    so the figures size how long error monitoring must wait for labels.
    Quantiles are exact and distributed.
    """
    log = _log(spark, root).select(F.col("id").alias("prediction_id"), pl.TS).dropDuplicates(["prediction_id"])
    rows = read_table(spark, root, "outcomes").join(log, on="prediction_id", how="inner")
    hours = F.timestamp_diff("MICROSECOND", F.col(pl.TS), F.col("observed_at")) / F.lit(3_600_000_000.0)
    timed = rows.select("source", hours.alias("hours"))
    base = timed.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.max("hours").alias("max_hours"))
    q = exact_quantiles(timed, "hours", [0.5, 0.9], by=["source"], out="_q").drop("n")
    return base.join(q, on="source", how="left").select(
        "source", "n", F.col("_q")[0].alias("median_hours"), F.col("_q")[1].alias("p90_hours"), "max_hours")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return with their default parameters.

_LATEST_OUTCOME = """
latest AS (
  SELECT prediction_id, observed_duration_minutes, observed_at, source
  FROM (SELECT *, row_number() OVER (PARTITION BY prediction_id
                  ORDER BY observed_at DESC, observed_duration_minutes DESC, source DESC) AS rn
        FROM outcomes WHERE observed_duration_minutes IS NOT NULL AND NOT (lower(CAST(observed_duration_minutes AS VARCHAR)) = 'nan'))
  WHERE rn = 1),
scored AS (
  SELECT l.id, l.batch_id, l.prediction_timestamp, l.model_version,
         o.observed_duration_minutes AS y_true, l.predicted_duration_minutes AS y_pred,
         o.observed_duration_minutes - l.predicted_duration_minutes AS error
  FROM prediction_log l JOIN latest o ON o.prediction_id = l.id)"""

BATCH_ROWS_SQL = "SELECT * FROM prediction_log WHERE batch_id = '20240311_030023'"

RECENT_PREDICTIONS_SQL = """
SELECT id, PULocationID, DOLocationID, trip_distance, predicted_duration_minutes, model_name,
       model_version, model_stage, batch_id, prediction_timestamp
FROM prediction_log
WHERE prediction_timestamp >= TIMESTAMP '2024-03-01 00:00:00'
  AND prediction_timestamp <= TIMESTAMP '2024-03-31 23:59:59.999999' AND model_version = '3'
ORDER BY prediction_timestamp DESC, id LIMIT 1000"""

HIGH_PREDICTIONS_VARIANCE_SQL = """
WITH s AS (SELECT avg(predicted_duration_minutes) AS m, var_pop(predicted_duration_minutes) AS v
           FROM prediction_log)
SELECT id, batch_id, predicted_duration_minutes, trip_distance, PULocationID, DOLocationID,
       round((predicted_duration_minutes - m) / m * 100, 2) AS deviation_pct
FROM prediction_log, s WHERE predicted_duration_minutes > m + 3 * v"""

HIGH_PREDICTIONS_STDDEV_SQL = """
WITH s AS (SELECT avg(predicted_duration_minutes) AS m, stddev_pop(predicted_duration_minutes) AS v
           FROM prediction_log)
SELECT id, batch_id, predicted_duration_minutes, trip_distance, PULocationID, DOLocationID,
       round((predicted_duration_minutes - m) / m * 100, 2) AS deviation_pct
FROM prediction_log, s WHERE predicted_duration_minutes > m + 3 * v"""

LATEST_BATCH_SQL = """
SELECT * FROM prediction_log WHERE batch_id = (
  SELECT batch_id FROM prediction_log ORDER BY prediction_timestamp DESC, batch_id DESC LIMIT 1)"""

ATTACHED_OUTCOMES_SQL = "WITH " + _LATEST_OUTCOME + " SELECT * FROM scored"

BATCH_SUMMARY_SQL = """
SELECT batch_id, count(*) AS n, avg(predicted_duration_minutes) AS mean,
       min(predicted_duration_minutes) AS min, max(predicted_duration_minutes) AS max,
       max(predicted_duration_minutes) - min(predicted_duration_minutes) AS range,
       stddev_pop(predicted_duration_minutes) AS std
FROM prediction_log GROUP BY batch_id"""

LOG_STATISTICS_SQL = """
SELECT count(*) AS total_predictions, count(DISTINCT batch_id) AS total_batches,
       list_sort(list_distinct(list(model_version))) AS versions,
       avg(predicted_duration_minutes) AS mean_prediction
FROM prediction_log"""

DAILY_VOLUME_SQL = """
SELECT CAST(prediction_timestamp AS DATE) AS day, count(*) AS total_predictions,
       count(DISTINCT batch_id) AS total_batches
FROM prediction_log GROUP BY 1 ORDER BY 1 DESC"""

BAND_DISTRIBUTION_SQL = """
WITH r AS (
  SELECT CASE WHEN predicted_duration_minutes < 10 THEN '0-10 min'
              WHEN predicted_duration_minutes < 20 THEN '10-20 min'
              WHEN predicted_duration_minutes < 30 THEN '20-30 min' ELSE '30+ min' END AS band
  FROM prediction_log WHERE prediction_timestamp >= TIMESTAMP '2024-12-25 00:00:00')
SELECT band, count(*) AS n, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct FROM r GROUP BY band"""

TOP_ROUTES_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, PULocationID, DOLocationID) AS rank,
       PULocationID, DOLocationID, count(*) AS n
FROM prediction_log GROUP BY PULocationID, DOLocationID QUALIFY rank <= 10"""

VERSION_STATS_SQL = """
WITH v AS (SELECT model_version, count(*) AS n, avg(predicted_duration_minutes) AS m,
                  min(predicted_duration_minutes) AS lo, max(predicted_duration_minutes) AS hi
           FROM prediction_log GROUP BY model_version)
SELECT model_version, n, round(m, 2) AS mean_pred, round(lo, 2) AS min_pred, round(hi, 2) AS max_pred,
       round(m - lag(m) OVER (ORDER BY model_version), 2) AS change_vs_previous
FROM v"""

DEDUPED_LOG_SQL = """
SELECT min(id) AS id, PULocationID, DOLocationID, trip_distance, predicted_duration_minutes, model_name,
       model_version, model_stage, batch_id, prediction_timestamp, run_id
FROM prediction_log
GROUP BY PULocationID, DOLocationID, trip_distance, predicted_duration_minutes, model_name,
         model_version, model_stage, batch_id, prediction_timestamp, run_id"""

MERGED_OUTCOMES_SQL = """
WITH w AS (
  SELECT prediction_id, observed_duration_minutes, observed_at, source,
         row_number() OVER (PARTITION BY prediction_id
                            ORDER BY observed_at DESC, observed_duration_minutes DESC, source DESC) AS rn
  FROM outcomes WHERE observed_duration_minutes IS NOT NULL AND NOT (lower(CAST(observed_duration_minutes AS VARCHAR)) = 'nan'))
SELECT prediction_id, observed_duration_minutes, observed_at, source,
       prediction_id IN (SELECT id FROM prediction_log) AS known_prediction
FROM w WHERE rn = 1"""

LONG_TRIP_CONFUSION_SQL = "WITH " + _LATEST_OUTCOME + """,
labelled AS (SELECT model_version, CAST(y_true > 30 AS INTEGER) AS actual,
                    CAST(y_pred > 30 AS INTEGER) AS predicted FROM scored),
grid AS (SELECT DISTINCT model_version, a.actual, p.predicted FROM labelled,
         (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT g.model_version, g.actual, g.predicted, count(l.actual) AS n
FROM grid g LEFT JOIN labelled l
  ON l.model_version = g.model_version AND l.actual = g.actual AND l.predicted = g.predicted
GROUP BY 1, 2, 3"""

LONG_TRIP_SWEEP_SQL = "WITH " + _LATEST_OUTCOME + """,
c AS (SELECT t.threshold,
             count(*) FILTER (WHERE y_true > 30 AND y_pred >= t.threshold) AS tp,
             count(*) FILTER (WHERE y_true <= 30 AND y_pred >= t.threshold) AS fp,
             count(*) FILTER (WHERE y_true > 30 AND y_pred < t.threshold) AS fn,
             count(*) FILTER (WHERE y_true <= 30 AND y_pred < t.threshold) AS tn
      FROM scored, (VALUES (20.0), (30.0), (40.0)) t(threshold) GROUP BY t.threshold),
s AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
                coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT CAST(threshold AS DOUBLE) AS threshold, tp, fp, fn, tn, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM s"""

LONG_TRIP_AUC_SQL = "WITH " + _LATEST_OUTCOME + """,
c AS (SELECT model_version, y_pred, count(*) FILTER (WHERE y_true > 30) AS pos,
             count(*) FILTER (WHERE y_true <= 30) AS neg FROM scored GROUP BY 1, 2),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY y_pred
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
        FROM c)
SELECT model_version, sum(pos) AS n_pos, sum(neg) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY model_version"""

WITHIN_TOLERANCE_SQL = "WITH " + _LATEST_OUTCOME + """
SELECT model_version, count(*) AS n, avg(CASE WHEN abs(error) <= 5 THEN 1.0 ELSE 0.0 END) AS within_5,
       avg(CASE WHEN abs(error) <= 10 THEN 1.0 ELSE 0.0 END) AS within_10
FROM scored GROUP BY model_version"""

PERFORMANCE_BY_MONTH_SQL = "WITH " + _LATEST_OUTCOME + """
SELECT CAST(date_trunc('month', prediction_timestamp) AS DATE) AS month, model_version, count(*) AS n,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM scored GROUP BY 1, 2"""

OUTCOME_LATENCY_SQL = """
WITH l AS (SELECT id, any_value(prediction_timestamp) AS prediction_timestamp FROM prediction_log GROUP BY id),
t AS (SELECT o.source, date_diff('microsecond', l.prediction_timestamp, o.observed_at) / 3600000000.0 AS hours
      FROM outcomes o JOIN l ON l.id = o.prediction_id)
SELECT source, count(*) AS n, quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours,
       max(hours) AS max_hours
FROM t GROUP BY source"""

LONG_TRIP_REPORT_SQL = "WITH " + _LATEST_OUTCOME + """,
c AS (SELECT count(*) FILTER (WHERE y_true > 30 AND y_pred > 30) AS tp,
             count(*) FILTER (WHERE y_true <= 30 AND y_pred > 30) AS fp,
             count(*) FILTER (WHERE y_true > 30 AND y_pred <= 30) AS fn,
             count(*) FILTER (WHERE y_true <= 30 AND y_pred <= 30) AS tn FROM scored),
k AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
             tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS n FROM c),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
             coalesce((tp + tn) / nullif(n, 0), 0) AS acc,
             coalesce(s0 / nullif(n, 0), 0) AS w0, coalesce(s1 / nullif(n, 0), 0) AS w1 FROM k)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n FROM f"""
