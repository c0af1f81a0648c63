"""Online scoring re-expressed as a stream over posted request bodies.

Each micro-batch parses and validates its requests, scores the trips of
accepted ones, writes one row per scored trip, one nested response per
accepted request, and the rejected requests with their reasons, each to its
own table. A request is never split across micro-batches, because the
stream's unit is the request row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.columns import cross_key
from kiln.operators import validation as val
from kiln.operators.route_model import RouteModel, predict_route_model
from kiln.streaming.common import run_available, table_stream, write_epoch

PRED = "predicted_duration_minutes"


def score_requests(spark: SparkSession, root: str, model: RouteModel, model_name: str, model_version: str,
                   output: str, checkpoint: str) -> DataFrame:
    """Run the request stream over the ``trip_requests`` table of ``root``; return scored trips."""
    fixed = RouteModel(routes=model.routes.cache(), overall=model.overall.cache())
    schema = f"request_id bigint, position int, PULocationID int, DOLocationID int, trip_distance double, {PRED} double, model_name string, model_version string"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        checked = val.validate_requests(batch).cache()
        accepted = checked.where("accepted").select("request_id")
        trips = val.parse_requests(batch).join(accepted, on="request_id", how="left_semi")
        keyed = trips.withColumn("PU_DO", cross_key("PULocationID", "DOLocationID"))
        scored = predict_route_model(fixed, keyed, out=PRED).drop("PU_DO").cache()
        rows = scored.select("request_id", "position", "PULocationID", "DOLocationID", "trip_distance",
                             F.round(PRED, 2).alias(PRED), F.lit(model_name).alias("model_name"),
                             F.lit(model_version).alias("model_version"))
        write_epoch(rows, f"{output}/trips", epoch_id)
        write_epoch(val.nest_responses(scored, accepted, model_name, model_version), f"{output}/responses", epoch_id)
        write_epoch(checked.where(~F.col("accepted")), f"{output}/rejected", epoch_id)
        scored.unpersist()
        checked.unpersist()

    run_available(table_stream(spark, root, "trip_requests").writeStream.foreachBatch(handle), checkpoint)
    fixed.routes.unpersist()
    fixed.overall.unpersist()
    return spark.read.schema(schema).parquet(f"{output}/trips").drop("epoch")
