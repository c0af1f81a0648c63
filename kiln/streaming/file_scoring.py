"""Scheduled batch scoring re-expressed as a file stream.

Each monthly trips file that lands in a folder is scored once with the route
model into the prediction log, as one log batch named after the file's month.
Progress lives in the stream checkpoint, so a restart resumes after the last
committed file, and a replayed micro-batch overwrites its own epoch folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.columns import cross_key, month_label
from kiln.operators.prediction_log import TS, batch_summary
from kiln.operators.route_model import RouteModel, predict_route_model
from kiln.sources.tables import path_exists
from kiln.streaming.common import run_available, write_epoch

log = logging.getLogger(__name__)

PRED = "predicted_duration_minutes"


def scorable(df: DataFrame) -> DataFrame:
    """Rows with both zones and a finite distance (no duration needed)."""
    d = F.col("trip_distance")
    return df.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull() & d.isNotNull()
                    & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))))


def score_landed_files(spark: SparkSession, landing: str, model: RouteModel, after: tuple[int, int],
                       log_path: str, checkpoint: str, schema, model_name: str = "trip-duration-route",
                       model_version: str = "1") -> DataFrame:
    """Score every monthly file in ``landing`` newer than ``after`` into ``log_path``.

    Log rows name the model and the time of scoring. Returns those written so
    far: trip id, batch id and prediction.
    """
    cutoff = month_label(*after)
    routes = model.routes.cache()
    overall = model.overall.cache()
    fixed = RouteModel(routes=routes, overall=overall)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = scorable(batch.where(F.col("batch_month") > F.lit(cutoff)))
        keyed = rows.select("trip_id", "batch_month", "PULocationID", "DOLocationID", "trip_distance",
                            cross_key("PULocationID", "DOLocationID").alias("PU_DO"))
        scored = predict_route_model(fixed, keyed, out=PRED).select(
            "trip_id", "PULocationID", "DOLocationID", "trip_distance", F.col("batch_month").alias("batch_id"), PRED, F.lit(model_name).alias("model_name"),
            F.lit(model_version).alias("model_version"), F.lit("Production").alias("model_stage"), F.localtimestamp().alias(TS)).cache()
        if scored.isEmpty():
            scored.unpersist()
            return
        write_epoch(scored, log_path, epoch_id, partition_by=["batch_id"])
        for r in batch_summary(scored, col=PRED).collect():
            log.info("scored batch %s: %s", r["batch_id"], r.asDict())
        scored.unpersist()

    # A month may land in many part files. Each micro-batch brings the routes to every task anew, so it takes files by size.
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", 256 * 1024 * 1024).parquet(f"{landing}/*")
    run_available(stream.writeStream.foreachBatch(handle), checkpoint)
    routes.unpersist()
    overall.unpersist()
    result = f"trip_id bigint, batch_id string, {PRED} double"
    return spark.read.schema(result).parquet(log_path).select("trip_id", "batch_id", PRED) if path_exists(spark, log_path) else spark.createDataFrame([], result)
