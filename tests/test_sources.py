"""Table sources and sinks: CSV round trip with a declared schema, newest-file loading, month reads."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from kiln.session import new_output_dir
from kiln.sources.tables import read_csv, read_latest, read_month, write_csv

SCHEMA = "trip_id bigint, pickup timestamp_ntz, zone string, distance double"


def test_csv_round_trip_keeps_rows_and_types(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 8, 0, 0, 123456), "161", 2.5),
            (2, dt.datetime(2024, 1, 2, 9, 30), None, None),
            (3, dt.datetime(2024, 1, 3, 0, 0), "ñandú, \"quoted\"", -1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = write_csv(df, f"{new_output_dir(spark, 'csv_test')}/csv")
    back = read_csv(spark, path, SCHEMA)
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


def test_read_latest_takes_the_newest_file(spark):
    folder = new_output_dir(spark, "latest_test")
    for i in range(3):
        spark.createDataFrame([(i,)], "batch int").coalesce(1).write.parquet(f"{folder}/b{i}")
        time.sleep(1.1)
    local = folder.replace("file:", "", 1)
    files = sorted(os.path.join(r, f) for r, _, fs in os.walk(local) for f in fs if f.endswith(".parquet"))
    assert len(files) == 3
    got = read_latest(spark, f"{folder}/*", glob="*.parquet")
    assert [r["batch"] for r in got.collect()] == [2]


def test_month_read_pushes_the_file_label_to_the_scan(spark, root):
    df = read_month(spark, root, 2024, 3)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "batch_month" in plan and "EqualTo(batch_month,2024-03)" in plan
    assert df.agg(F.countDistinct("batch_month")).first()[0] == 1


def test_prepared_month_writes_table_manifest_and_csv(spark, root):
    from kiln.plans.trips import prepare_trip_dataset
    from kiln.sources.manifest import manifest
    out = new_output_dir(spark, "prepare_test")
    rows = prepare_trip_dataset(spark, root, 2024, 1, output=out)
    stored = spark.read.json(f"{out}/manifest/2024-01").first()
    assert stored["rows"] == rows.count() and stored["content_hash"] == manifest(rows).first()["content_hash"]
    assert sorted(spark.read.parquet(f"{out}/table").columns) == sorted(rows.columns + ["year", "month"])
    back = read_csv(spark, f"{out}/csv/2024-01", rows.schema)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
