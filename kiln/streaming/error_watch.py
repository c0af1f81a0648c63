"""Streaming watch of model error: days stay current while observed durations and corrections arrive.

Predictions and outcomes are one stream. Each micro-batch is first stored as its
own epoch. Then the change it makes to each day is worked out for the
predictions it touches, from the rows stored before it and with it, and written
under the same epoch. A day's figures are the sum of its changes. Everything an
epoch writes follows from stored rows up to that epoch, so a replayed one writes
the same again, and no stored row is ever rewritten.

Errors are summed as decimals: taking back the error of a corrected observation
leaves nothing behind, and the order of arrival doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.common import bounded_broadcast
from kiln.operators.prediction_log import PRED, TS
from kiln.sources.tables import nan_as_null, path_exists
from kiln.streaming.common import MAX_FILES, run_available, table_stream, write_epoch

DAY_KEY = ["day", "model_name", "model_version"]
# Ids grow with time, so an outcome's prediction lies in one of few blocks of ids.
ID_BLOCK = 1_000_000
STORED = ("id bigint, day date, model_name string, model_version string, predicted double, observed double, observed_at timestamp_ntz, "
          "source string, kind string, id_block bigint, epoch int")
CHANGES = "day date, model_name string, model_version string, n_scored bigint, n_observed bigint, n_error bigint, absolute decimal(38,12), signed decimal(38,12), epoch int"


def arrivals(spark: SparkSession, root: str, max_files: int) -> DataFrame:
    """Log rows and observed values as one stream; outcomes without a value say nothing and are left out."""
    scored = nan_as_null(table_stream(spark, root, "prediction_log", max_files)).select(
        "id", F.to_date(TS).alias("day"), "model_name", "model_version", F.col(PRED).alias("predicted"), F.lit("prediction").alias("kind"))
    observed = nan_as_null(table_stream(spark, root, "outcomes", max_files)).where("observed_duration_minutes is not null").select(
        F.col("prediction_id").alias("id"), F.col("observed_duration_minutes").alias("observed"), "observed_at", "source", F.lit("outcome").alias("kind"))
    return scored.unionByName(observed, allowMissingColumns=True).withColumn("id_block", F.floor(F.col("id") / ID_BLOCK))


def day_changes(stored: DataFrame, epoch: int) -> DataFrame:
    """What the rows of one epoch change in the figures of each day, given all rows stored up to it."""
    place, new = ["id_block", "id"], F.col("epoch") == epoch
    scored, outcomes = (stored.where((F.col("kind") == kind) & (F.col("epoch") <= epoch)) for kind in ("prediction", "outcome"))
    # A new prediction, or a stored one with a new outcome.
    touched = scored.where(new).unionByName(scored.where(~new).join(outcomes.where(new).select(*place), place, "left_semi"))
    order = F.struct("observed_at", "observed", "source")
    values = outcomes.join(touched.select(*place), place, "left_semi").groupBy(*place).agg(
        F.max(order)["observed"].alias("after"), F.max(F.when(~new, order))["observed"].alias("before"))
    rows = touched.join(values, place, "left").withColumn("before", F.when(~new, F.col("before")))

    def error(value: str) -> Column:
        return (F.col(value) - F.col("predicted")).try_cast("decimal(38,12)")

    def change(measure) -> Column:
        return F.sum(F.coalesce(measure("after"), F.lit(0)) - F.coalesce(measure("before"), F.lit(0)))

    return rows.groupBy(*DAY_KEY).agg(
        F.count_if(new).alias("n_scored"), change(lambda v: F.col(v).isNotNull().cast("bigint")).alias("n_observed"),
        change(lambda v: error(v).isNotNull().cast("bigint")).alias("n_error"),
        change(lambda v: F.abs(error(v))).cast("decimal(38,12)").alias("absolute"), change(error).cast("decimal(38,12)").alias("signed"))


def day_errors(changes: DataFrame) -> DataFrame:
    """Current figures of each day and model version; ``bias`` is the mean of observed minus predicted."""
    total = changes.groupBy(*DAY_KEY).agg(*[F.sum(c).alias(c) for c in ("n_scored", "n_observed", "n_error", "absolute", "signed")])
    mean = lambda c: F.try_divide(F.col(c).cast("double"), F.col("n_error"))
    return total.select(*DAY_KEY, "n_scored", "n_observed", mean("absolute").alias("mae"), mean("signed").alias("bias"))


def watch_errors(spark: SparkSession, root: str, output: str, checkpoint: str, baseline: DataFrame, tolerance: float = 0.25,
                 min_observed: int = 30, max_files: int = MAX_FILES) -> DataFrame:
    """Run the stream over the ``prediction_log`` and ``outcomes`` tables of ``root``; return the figures of all days.

    ``baseline`` has one ``baseline_mae`` for each ``model_name``. A day that an
    epoch changed is written to ``degraded`` when its error exceeds that by more
    than ``tolerance`` (a share) over at least ``min_observed`` observations.
    """
    rows, changes = f"{output}/rows", f"{output}/changes"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, rows, epoch_id, partition_by=["kind", "id_block"])
        stored = spark.read.schema(STORED).parquet(rows)
        write_epoch(day_changes(stored, epoch_id), changes, epoch_id)
        upto = spark.read.schema(CHANGES).parquet(changes).where(F.col("epoch") <= epoch_id)
        changed = upto.where(F.col("epoch") == epoch_id).select(*DAY_KEY)
        now = day_errors(upto).join(changed, DAY_KEY, "left_semi").join(bounded_broadcast(baseline), "model_name")
        worse = now.where((F.col("n_observed") >= min_observed) & (F.col("mae") > (1 + tolerance) * F.col("baseline_mae")))
        write_epoch(worse, f"{output}/degraded", epoch_id)

    run_available(arrivals(spark, root, max_files).writeStream.foreachBatch(handle), checkpoint)
    found = spark.read.schema(CHANGES).parquet(changes) if path_exists(spark, changes) else spark.createDataFrame([], CHANGES)
    return day_errors(found)
