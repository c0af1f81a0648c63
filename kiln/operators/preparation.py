"""Cleaning trip records into model-ready rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.columns import cross_key, duration_minutes, nan_to_null

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"

# Trip durations kept for training, in minutes, both ends included.
MIN_DURATION = 1.0
MAX_DURATION = 60.0


def with_duration(trips: DataFrame, start: str = PICKUP, end: str = DROPOFF,
                  name: str = "duration") -> DataFrame:
    return trips.withColumn(name, duration_minutes(start, end))


def clean_trips(trips: DataFrame, lo: float = MIN_DURATION, hi: float = MAX_DURATION,
                keep=()) -> DataFrame:
    """Training rows: duration in [lo, hi] minutes, zones as text, route key.

    One output row per kept input row (repeats stay). Zones become decimal
    strings so that an encoder treats them as categories; ``PU_DO`` is null
    when either zone is null; NaN distances become null. Columns named in
    ``keep`` are carried along in front.
    """
    dur = duration_minutes(PICKUP, DROPOFF)
    return (trips
            .where(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()
                   & dur.between(lo, hi))
            .select(
                *keep, "trip_id", PICKUP, DROPOFF,
                F.col("PULocationID").cast("string").alias("PULocationID"),
                F.col("DOLocationID").cast("string").alias("DOLocationID"),
                cross_key("PULocationID", "DOLocationID").alias("PU_DO"),
                nan_to_null("trip_distance").alias("trip_distance"),
                dur.alias("duration")))


def filter_range(df: DataFrame, col: str, lo: float = MIN_DURATION, hi: float = MAX_DURATION) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``; nulls drop."""
    return df.where(F.col(col).between(lo, hi))


def duration_filter_report(trips: DataFrame, by: str = "batch_month",
                           lo: float = MIN_DURATION, hi: float = MAX_DURATION) -> DataFrame:
    """Per group: rows in, kept, and why the others were dropped.

    A single aggregate with conditional counts: one pass, partial aggregation
    on the map side, and ``n_in = n_kept + n_null_time + n_short + n_long``.
    """
    dur = duration_minutes(PICKUP, DROPOFF)
    null_time = F.col(PICKUP).isNull() | F.col(DROPOFF).isNull()
    return trips.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_in"),
        F.count_if(~null_time & dur.between(lo, hi)).alias("n_kept"),
        F.count_if(null_time).alias("n_null_time"),
        F.count_if(~null_time & (dur < lo)).alias("n_short"),
        F.count_if(~null_time & (dur > hi)).alias("n_long"),
    )
