"""Trip-duration data jobs: loading monthly files, cleaning, profiling, the route model.

Every public function takes ``(spark, root)`` first, where ``root`` is the
folder holding the tables, and returns a DataFrame. Jobs that persist
results write under the session's storage root and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.columns import batch_key, cross_key, month_label, next_month
from kiln.operators import preparation as prep
from kiln.operators import profile
from kiln.operators.common import bounded_broadcast
from kiln.operators.metrics import regression_metrics
from kiln.operators.prediction_log import batch_summary, log_statistics, stamp_batch
from kiln.operators.route_model import (
    fit_route_model,
    overall_statistics,
    predict_route_model,
    route_moments,
    route_table,
    training_rows,
)
from kiln.operators.validation import row_errors, validate_rows
from kiln.session import new_output_dir
from kiln.sources.manifest import manifest, write_manifest
from kiln.sources.tables import read_month, read_table, write_csv, write_parquet

log = logging.getLogger(__name__)

NUMERIC_TRIP_COLUMNS = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count",
                        "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type",
                        "trip_type"]


def trips_of_month(spark: SparkSession, root: str, year: int = 2024, month: int = 1) -> DataFrame:
    """One monthly file as delivered (late rows included), NaN as null."""
    return read_month(spark, root, year, month)


def cleaned_month(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """Cleaned training rows of one monthly file."""
    return prep.clean_trips(read_month(spark, root, year, month))


def cleaned_all(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows of every monthly file, with the file label kept."""
    return prep.clean_trips(read_table(spark, root, "trips"), keep=["batch_month"])


def prepare_trip_dataset(spark: SparkSession, root: str, year: int = 2024, month: int = 1,
                         output: str | None = None) -> DataFrame:
    """Clean one monthly file into the training table and record its data version.

    Writes, under ``output`` (a fresh folder under the storage root when not
    given): the cleaned rows as Parquet partitioned by year and month, a JSON
    manifest (rows, columns, names, content hash) beside it, and a UTF-8 CSV
    export with a header. Logs count, mean and median duration. Returns the
    cleaned rows read back from the written table.
    """
    out = output or new_output_dir(spark, "prepared_trips")
    cleaned = cleaned_month(spark, root, year, month)
    table = f"{out}/table"
    write_parquet(cleaned.withColumn("year", F.lit(year)).withColumn("month", F.lit(month)),
                  table, partition_by=["year", "month"])
    schema = cleaned.withColumn("year", F.lit(year)).withColumn("month", F.lit(month)).schema
    stored = (spark.read.schema(schema).parquet(table)
              .where((F.col("year") == year) & (F.col("month") == month)).drop("year", "month"))
    label = month_label(year, month)
    write_manifest(manifest(stored, "batch_month", label), f"{out}/manifest/{label}")
    write_csv(stored, f"{out}/csv/{label}")
    stats = profile.period_summary(stored.withColumn("_all", F.lit(label)), "_all", "duration").first()
    if stats is not None:
        log.info("prepared %s: %s rows, mean %.3f, median %.3f min", label, stats["n"],
                 stats["mean_duration"], stats["median_duration"])
    return stored


def trip_month_split(spark: SparkSession, root: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Row counts and pickup span of a training month and the month after it."""
    ny, nm = next_month(year, month)
    sides = [("train", month_label(year, month)), ("valid", month_label(ny, nm))]
    trips = read_table(spark, root, "trips")
    labels = [lab for _, lab in sides]
    dur = prep.duration_minutes(prep.PICKUP, prep.DROPOFF)
    rows = trips.where(F.col("batch_month").isin(labels) & F.col(prep.PICKUP).isNotNull()
                       & F.col(prep.DROPOFF).isNotNull() & dur.between(prep.MIN_DURATION, prep.MAX_DURATION))
    stats = rows.groupBy("batch_month").agg(F.count(F.lit(1)).alias("n"),
                                            F.min(prep.PICKUP).alias("first_pickup"),
                                            F.max(prep.PICKUP).alias("last_pickup"))
    spine = bounded_broadcast(spark.createDataFrame(sides, "side string, batch_month string"))
    return (spine.join(stats, on="batch_month", how="left")
            .select("side", "batch_month", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "first_pickup", "last_pickup"))


def trip_durations_clean(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly file: rows in, rows kept by the 1-60 minute rule, and why others dropped."""
    return prep.duration_filter_report(read_table(spark, root, "trips"))


def trip_quality_gate(spark: SparkSession, root: str, year: int = 2024, month: int = 1,
                      min_rows: int = 1000, max_null_pct: float = 10.0) -> DataFrame:
    """Warn-only verdict on one monthly file: row count and share of null cells."""
    month_rows = read_month(spark, root, year, month, keep_nan=True)
    return profile.quality_gate(month_rows, min_rows=min_rows, max_null_pct=max_null_pct)


def monthly_duration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly file: count, mean and exact median of cleaned durations."""
    return profile.period_summary(cleaned_all(spark, root), "batch_month", "duration")


def approx_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per monthly file: exact count and sketch-based p50, p90, p99 of cleaned durations."""
    q = profile.approx_quantiles(cleaned_all(spark, root), ["batch_month"], "duration",
                                 probs=(0.5, 0.9, 0.99), accuracy=accuracy)
    return q.select("batch_month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def duration_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of cleaned durations of all months, empty bins included."""
    return profile.histogram(cleaned_all(spark, root), "duration", bins)


def describe_trips(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each numeric trip column."""
    return profile.describe(read_table(spark, root, "trips"), NUMERIC_TRIP_COLUMNS)


def column_info_trips(spark: SparkSession, root: str) -> DataFrame:
    """Type and non-null count of every trips column, as stored."""
    return profile.column_info(read_table(spark, root, "trips", keep_nan=True))


def distinct_trip_types(spark: SparkSession, root: str, col: str = "trip_type") -> DataFrame:
    """Distinct values of a categorical trips column, null included, with counts."""
    return profile.distinct_values(read_table(spark, root, "trips", keep_nan=True), col)


def dataset_manifest(spark: SparkSession, root: str, year: int = 2024, month: int = 1,
                     output: str | None = None) -> DataFrame:
    """Data version of one monthly file: rows, columns and a layout-independent hash.

    The manifest is stored as JSON under ``output`` (``manifest/YYYY-MM``),
    the same layout ``prepare_trip_dataset`` uses beside the cleaned table,
    and the stored row is returned.
    """
    label = month_label(year, month)
    out = output or new_output_dir(spark, "manifests")
    path = f"{out}/manifest/{label}"
    write_manifest(manifest(trips_of_month(spark, root, year, month), "batch_month", label), path)
    return spark.read.schema("batch_month string, rows bigint, cols int, columns array<string>, "
                             "content_hash string").json(path)


def validate_trip_rows(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Row-level validation of scoring inputs; valid and rejected rows are written apart.

    One pass writes every row with its errors, partitioned by the verdict, so
    ``valid=true`` and ``valid=false`` are the two tables and the rules run
    once. Returns one row per input row: trip id, failed rules in order,
    validity.
    """
    trips = read_table(spark, root, "trips", keep_nan=True)
    out = output or new_output_dir(spark, "validated_trips")
    checked = trips.withColumn("errors", row_errors(trips)).withColumn("valid", F.size("errors") == 0)
    write_parquet(checked, f"{out}/rows", partition_by=["valid"])
    return spark.read.parquet(f"{out}/rows").select("trip_id", "errors", F.col("valid").cast("boolean").alias("valid"))


def route_training(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    return training_rows(cleaned_month(spark, root, year, month))


def route_linear_model(spark: SparkSession, root: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Per training route: rows, mean distance, mean duration and the shared slope."""
    return route_table(fit_route_model(route_training(spark, root, year, month)))


def _scorable_cleaned(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    return cleaned_month(spark, root, year, month).where(
        F.col("trip_distance").isNotNull() & F.col("PULocationID").isNotNull()
        & F.col("DOLocationID").isNotNull())


def regression_metrics_by_day(spark: SparkSession, root: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Error of next-month route-model predictions per pickup day."""
    model = fit_route_model(route_training(spark, root, year, month))
    ny, nm = next_month(year, month)
    scored = predict_route_model(model, _scorable_cleaned(spark, root, ny, nm))
    return regression_metrics(scored.withColumn("day", F.to_date(prep.PICKUP)), "duration", "prediction",
                              by=["day"])


def route_model_backtest(spark: SparkSession, root: str, year: int = 2024,
                         first_month: int = 1, last_month: int = 11) -> DataFrame:
    """Fit the route model on each month and measure its error on the next, in one plan.

    All months are fitted at once by adding the month to the route key, so
    the backtest is a handful of grouped aggregates over the whole year
    rather than one job per month.
    """
    cleaned = cleaned_all(spark, root)
    months = [month_label(year, m) for m in range(first_month, last_month + 1)]
    nexts = {month_label(year, m): month_label(*next_month(year, m)) for m in range(first_month, last_month + 1)}
    pairs = bounded_broadcast(spark.createDataFrame(list(nexts.items()), "train_month string, test_month string"))
    train = cleaned.where(F.col("batch_month").isin(months) & F.col("PU_DO").isNotNull()
                          & F.col("trip_distance").isNotNull())
    x, y = "trip_distance", "duration"
    moments = route_moments(train.withColumnRenamed("batch_month", "train_month"), ["train_month", "PU_DO"], x, y)
    routes = moments.select("train_month", "PU_DO", F.col("mean_distance").alias("mx"), F.col("mean_duration").alias("my"))
    overall = moments.groupBy("train_month").agg(*overall_statistics()).withColumnsRenamed(
        {"mean_distance_all": "mx_all", "mean_duration_all": "my_all"})
    test = (cleaned.where(F.col("PU_DO").isNotNull() & F.col("trip_distance").isNotNull())
            .withColumnRenamed("batch_month", "test_month").join(pairs, on="test_month"))
    scored = (test.join(overall, on="train_month")
              .join(routes, on=["train_month", "PU_DO"], how="left"))
    pred = (F.coalesce("my", "my_all") + F.coalesce(F.col("slope"), F.lit(0.0))
            * (F.col(x) - F.coalesce("mx", "mx_all")))
    scored = scored.withColumn("prediction", pred).withColumn("_unseen", F.col("mx").isNull())
    err = F.col(y) - F.col("prediction")
    metrics = scored.groupBy("train_month", "test_month").agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if("_unseen").alias("n_unseen"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(err * err), F.var_pop(y))).alias("r2"))
    return (overall.join(pairs, on="train_month").join(metrics, on=["train_month", "test_month"], how="left")
            .select("train_month", "test_month", "n_train",
                    F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
                    F.coalesce("n_unseen", F.lit(0)).cast("bigint").alias("n_unseen"),
                    "slope", "mae", "rmse", "r2"))


def route_feature_catalog(spark: SparkSession, root: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Index and name of each encoded feature: route indicators and the distance.

    Names sort by code point (Spark orders strings by UTF-8 bytes, which is
    the same order); the vocabulary is bounded by the zone domain.
    """
    routes = (cleaned_month(spark, root, year, month).where(F.col("PU_DO").isNotNull())
              .select(F.concat(F.lit("PU_DO="), F.col("PU_DO")).alias("feature")).distinct()
              .withColumn("kind", F.lit("indicator")))
    numeric = spark.createDataFrame([("trip_distance", "numeric")], "feature string, kind string")
    names = routes.unionByName(numeric)
    return names.select((F.row_number().over(Window.orderBy("feature")) - 1).cast("int").alias("index"),
                        "feature", "kind")


SIGNATURE = [("PULocationID", "int"), ("DOLocationID", "int"), ("trip_distance", "double")]


def signature_check(schemas: dict[str, T.StructType], signature=SIGNATURE) -> list[tuple]:
    """Rows comparing each table's schema with a model input signature."""
    rows = []
    for table, schema in schemas.items():
        actual = {f.name: f.dataType.simpleString() for f in schema.fields}
        for col, expected in signature:
            got = actual.get(col)
            status = "missing" if got is None else ("ok" if got == expected else "type_mismatch")
            rows.append((table, col, expected, got, status))
        names = {c for c, _ in signature}
        for f in schema.fields:
            if f.name not in names:
                rows.append((table, f.name, None, f.dataType.simpleString(), "extra"))
    return rows


def check_signature(spark: SparkSession, root: str, tables=("trips", "prediction_log")) -> DataFrame:
    """Compare table schemas with the model's recorded input signature (schema only, no scan)."""
    schemas = {t: spark.read.parquet(f"{root.rstrip('/')}/{t}.parquet").schema for t in tables}
    return spark.createDataFrame(
        signature_check(schemas),
        "table string, column string, expected_type string, actual_type string, status string")


def quality_over_time(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Monthly input-quality trend: volume, null shares, out-of-range share, volume change."""
    trips = read_table(spark, root, "trips", keep_nan=True)
    d = F.col("trip_distance")

    def zone_bad(z):
        return F.col(z).isNotNull() & ~F.col(z).between(1, 265)

    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    out_of_range = zone_bad("PULocationID") | zone_bad("DOLocationID") | (d.isNotNull() & finite & ((d <= 0) | (d > 100)))
    per = trips.groupBy(F.col("batch_month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((d.isNull() | F.isnan(d)).cast("double")).alias("null_distance_share"),
        F.avg((F.col("PULocationID").isNull() | F.col("DOLocationID").isNull()).cast("double")).alias("null_zone_share"),
        F.avg(F.coalesce(out_of_range, F.lit(False)).cast("double")).alias("out_of_range_share"))
    spine = bounded_broadcast(spark.createDataFrame([(month_label(year, m),) for m in range(1, 13)], "month string"))
    w = Window.orderBy("month")
    joined = spine.join(per, on="month", how="left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
    prev = F.lag("rows").over(w)
    return joined.select("month", "rows", "null_distance_share", "null_zone_share", "out_of_range_share",
                         F.when(prev > 0, (F.col("rows") - prev) * 100.0 / prev).alias("volume_change_pct"))


def scorable_rows(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """Rows of one monthly file that a route model can score: both zones and a finite distance, no duration needed."""
    rows = read_month(spark, root, year, month)
    d = F.col("trip_distance")
    rows = rows.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull() & d.isNotNull()
                      & (F.abs(d) != F.lit(float("inf"))))
    return rows.select("trip_id", "PULocationID", "DOLocationID", "trip_distance",
                       cross_key("PULocationID", "DOLocationID").alias("PU_DO"))


def score_month(spark: SparkSession, root: str, year: int = 2024, month: int = 2) -> DataFrame:
    """Route-model predictions for every scorable row of one monthly file.

    The model is fitted on the previous month's cleaned rows, without which
    nothing is scored.
    """
    py, pm = (year - 1, 12) if month == 1 else (year, month - 1)
    model = fit_route_model(route_training(spark, root, py, pm))
    scored = predict_route_model(model, scorable_rows(spark, root, year, month))
    return scored.drop("PU_DO").where(F.col("prediction").isNotNull())


def score_prediction_batch(spark: SparkSession, root: str, year: int = 2024, month: int = 2,
                           batch_id: str | None = None, as_of: dt.datetime | None = None,
                           model_name: str = "trip-duration-route", model_version: str = "1",
                           log_path: str | None = None) -> DataFrame:
    """Score one monthly file and append it to the prediction log as one batch.

    The log is Parquet partitioned by ``batch_id`` and written with dynamic
    partition overwrite, so rerunning a batch replaces it instead of
    duplicating it. Logs the batch summary and the log totals afterwards.
    """
    as_of = as_of or dt.datetime(*next_month(year, month), 1)
    batch_id = batch_id or spark.range(1).select(batch_key(F.lit(as_of).cast("timestamp_ntz"))).first()[0]
    scored = stamp_batch(score_month(spark, root, year, month), model_name, model_version, batch_id, as_of)
    cols = ["trip_id", "PULocationID", "DOLocationID", "trip_distance", "predicted_duration_minutes",
            "model_name", "model_version", "model_stage", "batch_id", "prediction_timestamp"]
    path = log_path or f"{new_output_dir(spark, 'prediction_log')}/log"
    write_parquet(scored.select(*cols, "run_id"), path, partition_by=["batch_id"], mode="overwrite")
    stored = spark.read.schema(scored.select(*cols, "run_id").schema).parquet(path)
    batch = stored.where(F.col("batch_id") == batch_id)
    summary = batch_summary(batch).first()
    totals = log_statistics(stored.withColumnRenamed("trip_id", "id")).first()
    log.info("batch %s: %s", batch_id, summary.asDict() if summary else None)
    log.info("log totals: %s", totals.asDict() if totals else None)
    return batch.select(*cols)


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return with their default parameters.

_DURATION = "date_diff('microsecond', lpep_pickup_datetime, lpep_dropoff_datetime) / 60000000.0"
_CLEAN = f"""
clean AS (
  SELECT batch_month, trip_id, lpep_pickup_datetime, lpep_dropoff_datetime,
         CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID,
         CAST(PULocationID AS VARCHAR) || '_' || CAST(DOLocationID AS VARCHAR) AS PU_DO,
         CASE WHEN (lower(CAST(trip_distance AS VARCHAR)) = 'nan') THEN NULL ELSE trip_distance END AS trip_distance,
         {_DURATION} AS duration
  FROM trips
  WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
    AND {_DURATION} BETWEEN 1 AND 60)"""
_ROUTE_FIT = """
train AS (SELECT * FROM clean WHERE batch_month = '{m}' AND PU_DO IS NOT NULL AND trip_distance IS NOT NULL),
routes AS (SELECT PU_DO, count(*) AS n, avg(trip_distance) AS mx, avg(duration) AS my FROM train GROUP BY PU_DO),
overall AS (SELECT avg(t.trip_distance) AS mx_all, avg(t.duration) AS my_all,
                   sum((t.trip_distance - r.mx) * (t.duration - r.my))
                   / nullif(sum((t.trip_distance - r.mx) * (t.trip_distance - r.mx)), 0) AS slope
            FROM train t JOIN routes r USING (PU_DO))"""


def _nan(c):
    return f"CASE WHEN (lower(CAST({c} AS VARCHAR)) = 'nan') THEN NULL ELSE {c} END AS {c}"


MONTH_FILE_SQL = f"""
SELECT trip_id, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, {_nan('RatecodeID')},
       PULocationID, DOLocationID, passenger_count, {_nan('trip_distance')}, {_nan('fare_amount')},
       {_nan('tip_amount')}, {_nan('total_amount')}, payment_type, {_nan('trip_type')}, batch_month
FROM trips WHERE batch_month = '2024-01'"""

CLEANED_MONTH_SQL = f"""WITH {_CLEAN}
SELECT trip_id, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, PU_DO,
       trip_distance, duration FROM clean WHERE batch_month = '2024-01'"""

MONTH_SPLIT_SQL = f"""WITH {_CLEAN},
sides AS (SELECT * FROM (VALUES ('train', '2024-01'), ('valid', '2024-02')) s(side, batch_month))
SELECT s.side, s.batch_month, count(c.trip_id) AS n, min(c.lpep_pickup_datetime) AS first_pickup,
       max(c.lpep_pickup_datetime) AS last_pickup
FROM sides s LEFT JOIN clean c USING (batch_month) GROUP BY s.side, s.batch_month"""

DURATION_FILTER_SQL = f"""
SELECT batch_month, count(*) AS n_in,
       count(*) FILTER (WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
                        AND {_DURATION} BETWEEN 1 AND 60) AS n_kept,
       count(*) FILTER (WHERE lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL) AS n_null_time,
       count(*) FILTER (WHERE {_DURATION} < 1) AS n_short,
       count(*) FILTER (WHERE {_DURATION} > 60) AS n_long
FROM trips GROUP BY batch_month"""

_TRIP_COLUMNS = ["trip_id", "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
                 "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "fare_amount",
                 "tip_amount", "total_amount", "payment_type", "trip_type", "batch_month"]
_FLOAT_COLUMNS = {"RatecodeID", "trip_distance", "fare_amount", "tip_amount", "total_amount", "trip_type"}
_NAN_TEST = " OR (lower(CAST({c} AS VARCHAR)) = 'nan')"
_NULL_CELLS = " + ".join(
    f"count(*) FILTER (WHERE {c} IS NULL{_NAN_TEST.format(c=c) if c in _FLOAT_COLUMNS else ''})"
    for c in _TRIP_COLUMNS)

QUALITY_GATE_SQL = f"""
WITH m AS (SELECT count(*) AS rows, {_NULL_CELLS} AS null_cells
           FROM trips WHERE batch_month = '2024-01'),
p AS (SELECT rows, rows * 16 AS cells, null_cells,
             CASE WHEN rows > 0 THEN null_cells * 100.0 / (rows * 16) END AS null_pct FROM m)
SELECT rows, cells, null_cells, null_pct, rows < 1000 AS warn_rows, coalesce(null_pct > 10, false) AS warn_nulls,
       NOT (rows < 1000) AND NOT coalesce(null_pct > 10, false) AS passed FROM p"""

MONTHLY_DURATION_SQL = f"""WITH {_CLEAN}
SELECT batch_month, count(*) AS n, avg(duration) AS mean_duration, median(duration) AS median_duration
FROM clean GROUP BY batch_month"""

DURATION_HISTOGRAM_SQL = f"""WITH {_CLEAN},
r AS (SELECT min(duration) AS lo, max(duration) AS hi FROM clean),
edges AS (SELECT CAST(range AS INTEGER) AS bin, lo + range * ((hi - lo) / 20) AS lo,
                 CASE WHEN range = 19 THEN hi ELSE lo + (range + 1) * ((hi - lo) / 20) END AS hi
          FROM range(20), r)
SELECT bin, lo, hi, count(duration) AS n
FROM edges LEFT JOIN clean ON duration >= lo AND (duration < hi OR bin = 19)
GROUP BY ALL"""

_NUMERIC = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
            "fare_amount", "tip_amount", "total_amount", "payment_type", "trip_type"]
DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN (lower(CAST(CAST({c} AS DOUBLE) AS VARCHAR)) = 'nan') THEN NULL ELSE CAST({c} AS DOUBLE) END AS v FROM trips)"""
    for c in _NUMERIC)

DISTINCT_TRIP_TYPE_SQL = "SELECT CAST(trip_type AS VARCHAR) AS value, count(*) AS n FROM trips GROUP BY 1"

ROUTE_MODEL_SQL = f"WITH {_CLEAN}, " + _ROUTE_FIT.format(m="2024-01") + """
SELECT PU_DO, n, mx AS mean_distance, my AS mean_duration, slope FROM routes, overall"""

DAILY_ROUTE_ERROR_SQL = f"WITH {_CLEAN}, " + _ROUTE_FIT.format(m="2024-01") + """,
test AS (SELECT c.*, coalesce(r.my, o.my_all) + coalesce(o.slope, 0) * (c.trip_distance - coalesce(r.mx, o.mx_all)) AS p
         FROM clean c LEFT JOIN routes r USING (PU_DO), overall o
         WHERE c.batch_month = '2024-02' AND c.trip_distance IS NOT NULL
           AND c.PULocationID IS NOT NULL AND c.DOLocationID IS NOT NULL)
SELECT CAST(lpep_pickup_datetime AS DATE) AS day, count(*) AS n, avg(abs(duration - p)) AS mae,
       sqrt(avg((duration - p) * (duration - p))) AS rmse,
       1 - avg((duration - p) * (duration - p)) / nullif(var_pop(duration), 0) AS r2,
       100 * avg(CASE WHEN duration <> 0 THEN abs(duration - p) / abs(duration) END) AS mape,
       count(*) FILTER (WHERE duration = 0) AS n_mape_skipped
FROM test GROUP BY 1"""

ROUTE_CATALOG_SQL = f"""WITH {_CLEAN},
names AS (SELECT DISTINCT 'PU_DO=' || PU_DO AS feature, 'indicator' AS kind FROM clean
          WHERE batch_month = '2024-01' AND PU_DO IS NOT NULL
          UNION ALL SELECT 'trip_distance', 'numeric')
SELECT CAST(row_number() OVER (ORDER BY feature) - 1 AS INTEGER) AS index, feature, kind FROM names"""

QUALITY_TREND_SQL = """
WITH months AS (SELECT printf('2024-%02d', m) AS month FROM range(1, 13) t(m)),
agg AS (
  SELECT batch_month AS month, count(*) AS rows,
         avg(CASE WHEN trip_distance IS NULL OR (lower(CAST(trip_distance AS VARCHAR)) = 'nan') THEN 1.0 ELSE 0.0 END) AS null_distance_share,
         avg(CASE WHEN PULocationID IS NULL OR DOLocationID IS NULL THEN 1.0 ELSE 0.0 END) AS null_zone_share,
         avg(CASE WHEN (PULocationID IS NOT NULL AND PULocationID NOT BETWEEN 1 AND 265)
                    OR (DOLocationID IS NOT NULL AND DOLocationID NOT BETWEEN 1 AND 265)
                    OR (trip_distance IS NOT NULL AND NOT (lower(CAST(trip_distance AS VARCHAR)) = 'nan') AND NOT isinf(trip_distance)
                        AND (trip_distance <= 0 OR trip_distance > 100)) THEN 1.0 ELSE 0.0 END) AS out_of_range_share
  FROM trips GROUP BY batch_month),
j AS (SELECT m.month, coalesce(a.rows, 0) AS rows, a.null_distance_share, a.null_zone_share, a.out_of_range_share
      FROM months m LEFT JOIN agg a USING (month))
SELECT month, rows, null_distance_share, null_zone_share, out_of_range_share,
       CASE WHEN lag(rows) OVER (ORDER BY month) > 0
            THEN 100.0 * (rows - lag(rows) OVER (ORDER BY month)) / lag(rows) OVER (ORDER BY month) END
         AS volume_change_pct
FROM j"""

ROW_ERRORS_SQL = """
SELECT trip_id, errors, len(errors) = 0 AS valid FROM (
  SELECT trip_id, list_filter([
    CASE WHEN PULocationID IS NULL THEN 'PULocationID missing' END,
    CASE WHEN PULocationID NOT BETWEEN 1 AND 265 THEN 'PULocationID out of range' END,
    CASE WHEN DOLocationID IS NULL THEN 'DOLocationID missing' END,
    CASE WHEN DOLocationID NOT BETWEEN 1 AND 265 THEN 'DOLocationID out of range' END,
    CASE WHEN trip_distance IS NULL OR (lower(CAST(trip_distance AS VARCHAR)) = 'nan') THEN 'trip_distance missing' END,
    CASE WHEN NOT (lower(CAST(trip_distance AS VARCHAR)) = 'nan') AND (trip_distance <= 0 OR trip_distance > 100)
         THEN 'trip_distance out of range' END], lambda x: x IS NOT NULL) AS errors
  FROM trips)"""

SCORED_BATCH_SQL = f"WITH {_CLEAN}, " + _ROUTE_FIT.format(m="2024-01") + """
SELECT t.trip_id, t.PULocationID, t.DOLocationID, t.trip_distance,
       coalesce(r.my, o.my_all) + coalesce(o.slope, 0) * (t.trip_distance - coalesce(r.mx, o.mx_all))
         AS predicted_duration_minutes,
       'trip-duration-route' AS model_name, '1' AS model_version, 'Production' AS model_stage,
       '20240301_000000' AS batch_id, TIMESTAMP '2024-03-01 00:00:00' AS prediction_timestamp
FROM trips t LEFT JOIN routes r ON r.PU_DO = CAST(t.PULocationID AS VARCHAR) || '_' || CAST(t.DOLocationID AS VARCHAR),
     overall o
WHERE t.batch_month = '2024-02' AND t.PULocationID IS NOT NULL AND t.DOLocationID IS NOT NULL
  AND t.trip_distance IS NOT NULL AND NOT (lower(CAST(t.trip_distance AS VARCHAR)) = 'nan') AND NOT isinf(t.trip_distance)"""

COLUMN_INFO_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column, '{t}' AS data_type, count({c}) AS non_null, count(*) AS rows "
    f"FROM trips" for i, (c, t) in enumerate(zip(_TRIP_COLUMNS, [
        "bigint", "int", "timestamp_ntz", "timestamp_ntz", "string", "double", "int", "int", "int", "double",
        "double", "double", "double", "int", "double", "string"])))


def _backtest_month(m: int) -> str:
    train, test = month_label(2024, m), month_label(*next_month(2024, m))
    return f"""
SELECT '{train}' AS train_month, '{test}' AS test_month,
       (SELECT count(*) FROM clean WHERE batch_month = '{train}' AND PU_DO IS NOT NULL AND trip_distance IS NOT NULL)
         AS n_train,
       count(c.trip_id) AS n_test, count(c.trip_id) FILTER (WHERE r.mx IS NULL) AS n_unseen,
       (SELECT slope FROM ov{m}) AS slope,
       avg(abs(c.duration - p)) AS mae, sqrt(avg((c.duration - p) * (c.duration - p))) AS rmse,
       1 - avg((c.duration - p) * (c.duration - p)) / nullif(var_pop(c.duration), 0) AS r2
FROM (SELECT c.*, r.mx, coalesce(r.my, o.my_all) + coalesce(o.slope, 0) * (c.trip_distance - coalesce(r.mx, o.mx_all)) AS p
      FROM clean c LEFT JOIN rt{m} r USING (PU_DO), ov{m} o
      WHERE c.batch_month = '{test}' AND c.PU_DO IS NOT NULL AND c.trip_distance IS NOT NULL) c
LEFT JOIN rt{m} r USING (PU_DO)"""


def _backtest_fit(m: int) -> str:
    train = month_label(2024, m)
    return f"""
tr{m} AS (SELECT * FROM clean WHERE batch_month = '{train}' AND PU_DO IS NOT NULL AND trip_distance IS NOT NULL),
rt{m} AS (SELECT PU_DO, avg(trip_distance) AS mx, avg(duration) AS my FROM tr{m} GROUP BY PU_DO),
ov{m} AS (SELECT avg(t.trip_distance) AS mx_all, avg(t.duration) AS my_all,
                 sum((t.trip_distance - r.mx) * (t.duration - r.my))
                 / nullif(sum((t.trip_distance - r.mx) * (t.trip_distance - r.mx)), 0) AS slope
          FROM tr{m} t JOIN rt{m} r USING (PU_DO))"""


BACKTEST_SQL = ("WITH " + _CLEAN + "," + ",".join(_backtest_fit(m) for m in range(1, 12))
                + " UNION ALL ".join(_backtest_month(m) for m in range(1, 12)))
