"""Streaming drift watch over the prediction log: daily duration-band mix.

Two queries share the log stream. The first keeps running counts per day
and band in update mode; its state is one row per (day, band), so it stays
small however many predictions arrive, and the final table keeps the
latest count of each key. The second runs in append mode behind a
watermark: a day is emitted once the watermark passes its end, its band
shares are compared with a baseline, and a drift flag is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.columns import DURATION_BANDS, DURATION_TOP_BAND, band
from kiln.streaming.common import run_available, table_stream, write_epoch

PRED = "predicted_duration_minutes"
TS = "prediction_timestamp"


def band_counts(stream: DataFrame, lateness: str) -> DataFrame:
    """Counts per tumbling day and band, behind a watermark of ``lateness``."""
    events = stream.select(F.col(TS).cast("timestamp").alias("_ts"), band(PRED).alias("band"))
    return (events.withWatermark("_ts", lateness)
            .groupBy(F.window("_ts", "1 day").alias("w"), "band").agg(F.count(F.lit(1)).alias("n")))


def baseline_shares(log: DataFrame, start, end) -> DataFrame:
    base = log.where((F.col(TS) >= F.lit(start).cast("timestamp_ntz")) & (F.col(TS) < F.lit(end).cast("timestamp_ntz")))
    counts = base.groupBy(band(PRED).alias("band")).agg(F.count(F.lit(1)).alias("_c"))
    return counts.select("band", (F.col("_c") / F.sum("_c").over(Window.partitionBy())).alias("baseline_share"))


def with_shares(counts: DataFrame) -> DataFrame:
    day = Window.partitionBy("window_start")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(day))


def flag_drift(counts: DataFrame, baseline: DataFrame, tolerance: float) -> DataFrame:
    """Shares of all bands on each day, flagged where they left the baseline; a band without rows has share 0."""
    bands = F.explode(F.array(*[F.lit(label) for label in (*[b for _, b in DURATION_BANDS], DURATION_TOP_BAND)]))
    days = counts.select("window_start").distinct().select("window_start", bands.alias("band"))
    filled = days.join(counts, ["window_start", "band"], "left").fillna(0, ["n"])
    return with_shares(filled).join(F.broadcast(baseline), on="band", how="left").withColumn(
        "drift", F.abs(F.col("share") - F.coalesce("baseline_share", F.lit(0.0))) > F.lit(tolerance))


def monitor_log(spark: SparkSession, root: str, output: str, checkpoint: str, lateness: str = "400 days",
                baseline=None, tolerance: float = 0.1, alert_lateness: str = "2 days") -> DataFrame:
    """Run both queries over the ``prediction_log`` table of ``root`` and return day-band shares.

    ``lateness`` bounds how late a row may arrive and still count in the
    final table; it must exceed the stream's disorder (a batch appended
    again later carries its old timestamps). ``alert_lateness`` is the
    shorter allowance after which a day is closed, emitted once and compared
    with ``baseline`` shares; rows later than that still reach the final
    counts but not the alert already sent.
    """
    def keep_counts(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "band", "n"),
                    f"{output}/counts", epoch_id)

    counts = band_counts(table_stream(spark, root, "prediction_log"), lateness)
    run_available(counts.writeStream.outputMode("update").foreachBatch(keep_counts), f"{checkpoint}/counts")

    if baseline is not None:
        def flag_closed(batch: DataFrame, epoch_id: int) -> None:
            closed = batch.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "band", "n")
            write_epoch(flag_drift(closed, baseline, tolerance), f"{output}/closed_days", epoch_id)

        closed = band_counts(table_stream(spark, root, "prediction_log"), alert_lateness)
        run_available(closed.writeStream.outputMode("append").foreachBatch(flag_closed), f"{checkpoint}/closed")

    stored = spark.read.parquet(f"{output}/counts")
    latest = stored.groupBy("window_start", "band").agg(F.max_by("n", "epoch").alias("n"))
    return with_shares(latest).select("window_start", "band", F.col("n").cast("bigint").alias("n"), "share")
