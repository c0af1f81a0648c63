"""Streaming jobs as functions of (spark, root): request scoring, log monitoring, file scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.columns import month_bounds
from kiln.operators.prediction_log import PRED, TS, latest_outcomes
from kiln.plans.logs import _LATEST_OUTCOME
from kiln.plans.requests import MODEL_NAME, MODEL_VERSION, route_model_of_month
from kiln.session import new_output_dir
from kiln.sources.tables import read_table, write_parquet
from kiln.streaming.error_watch import watch_errors
from kiln.streaming.file_scoring import score_landed_files
from kiln.streaming.monitor import baseline_shares, monitor_log
from kiln.streaming.request_scoring import score_requests


def score_request_stream(spark: SparkSession, root: str, model_name: str = MODEL_NAME,
                         model_version: str = MODEL_VERSION, output: str | None = None) -> DataFrame:
    """Stream the posted requests: validate, score accepted trips, write responses and rejects.

    Results and progress lie below ``output``. A further call with the same
    folder goes on where the last one ended.
    """
    out = output or new_output_dir(spark, "request_stream")
    model = route_model_of_month(spark, root)
    return score_requests(spark, root, model, model_name, model_version, f"{out}/out", f"{out}/checkpoint")


def monitor_prediction_stream(spark: SparkSession, root: str, baseline=(2024, 1), output: str | None = None) -> DataFrame:
    """Stream the prediction log into daily duration-band shares; closed days are compared with a baseline.

    A further call with the same ``output`` goes on where the last one ended.
    """
    out = output or new_output_dir(spark, "log_monitor")
    start = dt.datetime(*baseline, 1)
    end = dt.datetime(baseline[0] + (baseline[1] == 12), baseline[1] % 12 + 1, 1)
    base = baseline_shares(read_table(spark, root, "prediction_log"), start, end)
    return monitor_log(spark, root, f"{out}/out", f"{out}/checkpoint", baseline=base)


def monitor_error_stream(spark: SparkSession, root: str, baseline=(2024, 1), output: str | None = None) -> DataFrame:
    """Stream predictions and outcomes into daily errors per model version; days worse than a baseline month are flagged.

    An outcome counts whenever it arrives, and a correction replaces what it
    corrects. A further call with the same ``output`` goes on where the last one ended.
    """
    out = output or new_output_dir(spark, "error_watch")
    start, end = month_bounds(*baseline)
    log = read_table(spark, root, "prediction_log").where((F.col(TS) >= F.lit(start).cast("timestamp_ntz")) & (F.col(TS) < F.lit(end).cast("timestamp_ntz")))
    observed = latest_outcomes(read_table(spark, root, "outcomes")).withColumnRenamed("prediction_id", "id")
    usual = log.join(observed, "id").groupBy("model_name").agg(F.avg(F.abs(F.col("observed_duration_minutes") - F.col(PRED))).alias("baseline_mae"))
    write_parquet(usual, f"{out}/baseline")
    return watch_errors(spark, root, f"{out}/out", f"{out}/checkpoint", spark.read.schema(usual.schema).parquet(f"{out}/baseline"))


def score_new_files(spark: SparkSession, root: str, landing: str, train=(2024, 1),
                    output: str | None = None) -> DataFrame:
    """Score each monthly trips file landing in ``landing`` once, with the route model of ``train``."""
    out = output or new_output_dir(spark, "file_scoring")
    model = route_model_of_month(spark, root, *train)
    schema = spark.read.parquet(f"{root.rstrip('/')}/trips.parquet").schema
    return score_landed_files(spark, landing, model, train, f"{out}/log", f"{out}/checkpoint", schema)


# Reference SQL (DuckDB, tables as views under their names) of the final
# result the log monitor reaches once every available row has been processed.

BAND_MIX_SQL = """
WITH b AS (SELECT date_trunc('day', prediction_timestamp) AS window_start,
                  CASE WHEN predicted_duration_minutes < 10 THEN '0-10 min'
                       WHEN predicted_duration_minutes < 20 THEN '10-20 min'
                       WHEN predicted_duration_minutes < 30 THEN '20-30 min' ELSE '30+ min' END AS band
           FROM prediction_log)
SELECT window_start, band, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share
FROM b GROUP BY 1, 2"""

DAILY_ERROR_SQL = f"""WITH {_LATEST_OUTCOME}
SELECT CAST(prediction_timestamp AS DATE) AS day, model_name, p.model_version, count(*) AS n_scored, count(o.observed_duration_minutes) AS n_observed,
       avg(abs(o.observed_duration_minutes - p.predicted_duration_minutes)) AS mae, avg(o.observed_duration_minutes - p.predicted_duration_minutes) AS bias
FROM prediction_log p LEFT JOIN latest o ON o.prediction_id = p.id GROUP BY ALL"""
