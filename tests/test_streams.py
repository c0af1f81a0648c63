"""Streams: equal to the batch form, and a restart adds nothing twice."""

import datetime as dt

from pyspark.sql import functions as F

from kiln.operators.route_model import fit_route_model
from kiln.session import new_output_dir
from kiln.streaming.file_scoring import score_landed_files
from kiln.streaming.monitor import monitor_log

TRIPS = ("trip_id bigint, PULocationID int, DOLocationID int, trip_distance double, batch_month string")


def month_rows(month, n, start):
    return [(start + i, 1 + i % 3, 2 + i % 2, 1.0 + (i % 7), month) for i in range(n)]


def test_file_stream_scores_each_file_once_across_restarts(spark):
    landing = new_output_dir(spark, "landing_test")
    out = new_output_dir(spark, "file_stream_test")
    train = spark.createDataFrame([("1_2", 2.0, 10.0), ("1_2", 4.0, 16.0), ("2_3", 3.0, 12.0)],
                                  "PU_DO string, trip_distance double, duration double")
    model = fit_route_model(train)
    schema = spark.createDataFrame([], TRIPS).schema
    files = {"2024-01": month_rows("2024-01", 5, 0), "2024-02": month_rows("2024-02", 8, 100),
             "2024-03": month_rows("2024-03", 6, 200) + month_rows("2024-03", 2, 200)}
    for m in ("2024-01", "2024-02"):
        spark.createDataFrame(files[m], TRIPS).coalesce(1).write.parquet(f"{landing}/{m}")
    first = score_landed_files(spark, landing, model, (2024, 1), f"{out}/log", f"{out}/cp", schema)
    assert first.count() == 8
    spark.createDataFrame(files["2024-03"], TRIPS).coalesce(1).write.parquet(f"{landing}/2024-03")
    second = score_landed_files(spark, landing, model, (2024, 1), f"{out}/log", f"{out}/cp", schema)
    assert second.count() == 16
    assert second.where("batch_id = '2024-03'").count() == 8
    again = score_landed_files(spark, landing, model, (2024, 1), f"{out}/log", f"{out}/cp", schema)
    assert again.count() == 16


def test_monitor_stream_equals_batch_counts(spark, root):
    out = new_output_dir(spark, "monitor_test")
    streamed = monitor_log(spark, root, f"{out}/o", f"{out}/cp")
    log = spark.read.parquet(f"{root}/prediction_log.parquet")
    from kiln.functions.columns import band
    batch = log.groupBy(F.date_trunc("day", "prediction_timestamp").alias("window_start"),
                        band("predicted_duration_minutes").alias("band")).count()
    joined = streamed.join(batch, on=["window_start", "band"], how="full")
    assert joined.where(F.col("n").isNull() | F.col("count").isNull() | (F.col("n") != F.col("count"))).count() == 0
    shares = streamed.groupBy("window_start").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in shares)
    assert streamed.agg(F.min("window_start")).first()[0] >= dt.datetime(2024, 1, 1)
