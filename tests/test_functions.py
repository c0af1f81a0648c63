"""Column expressions against plain Python."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from kiln.functions.columns import band, cross_key, duration_minutes, event_flag, seeded_uniform


def python_u(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32


def test_seeded_uniform_matches_md5(spark):
    keys = ["USER-000000001", "", "ñandú", "x" * 500]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select("k", seeded_uniform(42, "k").alias("u"))
    for r in rows.collect():
        assert abs(r["u"] - python_u(42, r["k"])) < 1e-15


def test_duration_is_exact_to_the_microsecond(spark):
    a = dt.datetime(2024, 1, 1, 0, 0, 0)
    b = dt.datetime(2024, 1, 1, 0, 1, 0, 1)
    df = spark.createDataFrame([(a, b), (b, a), (a, None)], "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(duration_minutes("s", "e")).collect()]
    assert got[0] == 1 + 1 / 60_000_000
    assert got[1] == -(1 + 1 / 60_000_000)
    assert got[2] is None


def test_bands_are_left_closed_and_keep_null(spark):
    vals = [-5.0, 0.0, 9.999, 10.0, 19.99, 20.0, 29.999, 30.0, 1e6, None]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    got = [r[0] for r in df.select(band("p")).collect()]
    assert got == ["0-10 min", "0-10 min", "0-10 min", "10-20 min", "10-20 min", "20-30 min", "20-30 min",
                   "30+ min", "30+ min", None]


def test_event_flag_ends_included(spark):
    days = {dt.date(2024, 5, 7): 0, dt.date(2024, 5, 8): 1, dt.date(2024, 5, 14): 1, dt.date(2024, 5, 15): 0,
            dt.date(2023, 11, 20): 1, dt.date(2023, 11, 28): 0, dt.date(2024, 12, 25): 1, dt.date(2024, 12, 26): 0}
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", event_flag("d").alias("f"))
    assert {r["d"]: r["f"] for r in df.collect()} == days


def test_cross_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(161, 236), (None, 5), (1, None)], "a int, b int")
    assert [r[0] for r in df.select(cross_key("a", "b")).collect()] == ["161_236", None, None]


def test_weekday_monday_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    assert [r[0] for r in df.select(F.weekday("d")).collect()] == [0, 6]


def test_json_numbers_are_decimal(spark):
    from kiln.functions.columns import json_number

    texts = ["5", " 5.2 ", "-.5", "1e3", "5d", "5.2f", "NaN", "Infinity", "", None, "0x10", "1e999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(json_number("t")).collect()] == [5.0, 5.2, -0.5, 1000.0] + [None] * 8
