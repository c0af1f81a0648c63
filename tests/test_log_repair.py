"""Prediction-log repair, outcome merging and data versions: laws on small tables."""

import datetime as dt
import random

from pyspark.sql import functions as F

from kiln.operators import prediction_log as pl
from kiln.plans.logs import rewrite_duplicated_batches
from kiln.session import new_output_dir
from kiln.sources.manifest import manifest

LOG_SCHEMA = ("id bigint, PULocationID int, DOLocationID int, trip_distance double, predicted_duration_minutes double, "
              "model_name string, model_version string, model_stage string, batch_id string, "
              "prediction_timestamp timestamp_ntz, run_id string")


def log_rows():
    rows, i = [], 0
    for b in range(4):
        ts = dt.datetime(2024, 1, 1, b)
        batch = [(1 + j, 2, 1.5 * j, 10.0 + j, "m", "1", "Production", f"b{b}", ts, None if b == 2 else "r")
                 for j in range(5)]
        copies = 2 if b in (1, 2) else 1
        for _ in range(copies):
            for r in batch:
                i += 1
                rows.append((i, *r))
    return rows


def test_dedupe_law(spark):
    df = spark.createDataFrame(log_rows(), LOG_SCHEMA)
    kept = pl.dedupe_log(df)
    content = [c for c in df.columns if c != "id"]
    assert kept.count() == df.select(*content).distinct().count() == 20
    assert kept.groupBy(*content).count().where("count > 1").count() == 0
    assert kept.where("batch_id = 'b0'").count() == 5
    assert sorted(r["id"] for r in kept.where("batch_id = 'b1'").collect()) == [6, 7, 8, 9, 10]


def test_rewrite_duplicated_batches_in_place(spark):
    path = f"{new_output_dir(spark, 'test_log')}/log"
    spark.createDataFrame(log_rows(), LOG_SCHEMA).write.partitionBy("batch_id").parquet(path)
    assert rewrite_duplicated_batches(spark, path) == 2
    fixed = spark.read.parquet(path)
    assert fixed.count() == 20
    assert rewrite_duplicated_batches(spark, path) == 0


OUT_SCHEMA = "prediction_id bigint, observed_duration_minutes double, observed_at timestamp_ntz, source string"


def test_merge_is_order_independent_and_idempotent(spark):
    rnd = random.Random(5)
    rows = []
    for pid in range(40):
        for _ in range(rnd.randint(1, 4)):
            v = None if rnd.random() < 0.15 else float(rnd.randint(1, 60))
            rows.append((pid, v, dt.datetime(2024, 1, rnd.randint(1, 3)), rnd.choice(["meter", "app"])))
    rows += rows[:5]  # exact repeats
    slices = [rows[i::3] for i in range(3)]
    frames = [spark.createDataFrame(s, OUT_SCHEMA) for s in slices]
    a = None
    for f in frames:
        a = pl.merge_outcomes(a, f)
    b = None
    for f in reversed(frames):
        b = pl.merge_outcomes(b, f)
    again = pl.merge_outcomes(a, frames[1])
    for x, y in ((a, b), (a, again)):
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
    whole = pl.latest_outcomes(spark.createDataFrame(rows, OUT_SCHEMA))
    assert a.exceptAll(whole).count() == 0


def test_manifest_ignores_layout_and_sees_changes(spark):
    df = spark.range(2000).select("id", (F.col("id") % 7).alias("a"),
                                  F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id")).alias("b"))
    h = manifest(df).first()["content_hash"]
    assert manifest(df.repartition(7).orderBy(F.rand(1))).first()["content_hash"] == h
    changed = df.withColumn("a", F.when(F.col("id") == 17, 99).otherwise(F.col("a")))
    assert manifest(changed).first()["content_hash"] != h
    assert manifest(df.union(df.limit(1))).first()["content_hash"] != h
    x = spark.createDataFrame([(None, 1)], "p int, q int")
    y = spark.createDataFrame([(1, None)], "p int, q int")
    assert manifest(x).first()["content_hash"] != manifest(y).first()["content_hash"]


def test_stored_merge_rewrites_only_touched_blocks_and_is_idempotent(spark):
    from kiln.plans.logs import merge_outcome_slice
    out = new_output_dir(spark, "label_merge_test")
    first = [(1, 10.0, dt.datetime(2024, 1, 1), "meter"), (2_000_001, 20.0, dt.datetime(2024, 1, 1), "app")]
    later = [(1, 12.0, dt.datetime(2024, 1, 5), "app"), (1, None, dt.datetime(2024, 1, 9), "app")]
    merge_outcome_slice(spark, f"{out}/t", spark.createDataFrame(first, OUT_SCHEMA), f"{out}/s0")
    merge_outcome_slice(spark, f"{out}/t", spark.createDataFrame(later, OUT_SCHEMA), f"{out}/s1")
    merge_outcome_slice(spark, f"{out}/t", spark.createDataFrame(later, OUT_SCHEMA), f"{out}/s2")
    got = {r["prediction_id"]: r["observed_duration_minutes"] for r in spark.read.parquet(f"{out}/t").collect()}
    assert got == {1: 12.0, 2_000_001: 20.0}


def test_rerun_of_a_scored_batch_replaces_it(spark, root):
    from kiln.plans.trips import score_prediction_batch
    log_path = f"{new_output_dir(spark, 'rerun_test')}/log"
    first = score_prediction_batch(spark, root, 2024, 2, batch_id="b1", log_path=log_path).count()
    other = score_prediction_batch(spark, root, 2024, 3, batch_id="b2", log_path=log_path).count()
    again = score_prediction_batch(spark, root, 2024, 2, batch_id="b1", log_path=log_path).count()
    stored = spark.read.parquet(log_path)
    assert first == again
    assert stored.where("batch_id = 'b1'").count() == first
    assert stored.where("batch_id = 'b2'").count() == other
