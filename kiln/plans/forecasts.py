"""Jobs over stored weather-forecast payloads (JSON text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.columns import json_number
from kiln.sources.tables import read_table


def _valid(payload):
    return F.json_object_keys(payload).isNotNull()


def first_forecast_reading(spark: SparkSession, root: str) -> DataFrame:
    """First hourly temperature of each payload; null when missing, malformed or not numeric."""
    p = read_table(spark, root, "forecast_payloads")
    first = F.get_json_object("payload", "$.hourly.temperature_2m[0]")
    return p.select("payload_id", "station", "fetched_at",
                    F.when(_valid(F.col("payload")), json_number(first)).alias("first_temperature"))


def hourly_temperature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per station and hour of day, the mean forecast temperature over all payloads."""
    p = read_table(spark, root, "forecast_payloads").where(_valid(F.col("payload")))
    times = F.from_json(F.get_json_object("payload", "$.hourly.time"), "array<string>")
    temps = F.from_json(F.get_json_object("payload", "$.hourly.temperature_2m"), "array<string>")
    pairs = p.select("station", F.explode(F.arrays_zip(times.alias("t"), temps.alias("v"))).alias("pair"))
    readings = pairs.select("station", F.col("pair.t").alias("t"), json_number(F.col("pair.v")).alias("temp")).where(
        F.col("t").isNotNull() & F.col("temp").isNotNull())
    hour = F.substring("t", 12, 2).try_cast("int")
    return readings.groupBy("station", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("temp").alias("mean_temperature")).where(F.col("hour").isNotNull())


# Reference SQL (DuckDB, tables as views under their names).

FIRST_READING_SQL = """
SELECT payload_id, station, fetched_at,
       CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
            THEN TRY_CAST(json_extract_string(payload, '$.hourly.temperature_2m[0]') AS DOUBLE) END
         AS first_temperature
FROM forecast_payloads"""

HOURLY_PROFILE_SQL = """
WITH p AS (SELECT station, payload FROM forecast_payloads
           WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
pairs AS (SELECT station,
                 json_extract_string(payload, '$.hourly.time[' || i || ']') AS t,
                 TRY_CAST(json_extract_string(payload, '$.hourly.temperature_2m[' || i || ']') AS DOUBLE) AS v
          FROM p, range(0, CAST(greatest(coalesce(json_array_length(payload, '$.hourly.time'), 0),
                                         coalesce(json_array_length(payload, '$.hourly.temperature_2m'), 0))
                                AS BIGINT)) r(i))
SELECT station, TRY_CAST(substr(t, 12, 2) AS INTEGER) AS hour, count(*) AS n, avg(v) AS mean_temperature
FROM pairs
WHERE t IS NOT NULL AND v IS NOT NULL AND NOT isinf(v) AND lower(CAST(v AS VARCHAR)) <> 'nan'
  AND TRY_CAST(substr(t, 12, 2) AS INTEGER) IS NOT NULL
GROUP BY 1, 2"""
