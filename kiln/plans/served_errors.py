"""Where served predictions go wrong: by route coverage, by zone and band, and against a refitted model.

Log rows are reduced to sums per route before they meet anything else, so a
busy pickup zone never ends up in one task and the later joins are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.columns import band, cross_key, month_bounds
from kiln.operators.common import attach_row, bounded_broadcast
from kiln.operators.prediction_log import PRED, TS, latest_outcomes
from kiln.operators.registry import model_versions
from kiln.operators.route_model import overall_statistics, route_moments
from kiln.plans.logs import _LATEST_OUTCOME
from kiln.plans.training import run_id_for
from kiln.plans.trips import _CLEAN, cleaned_all
from kiln.session import new_output_dir
from kiln.sources.tables import read_table, write_parquet

# Observed durations a model may learn from, in minutes, both ends included.
LABEL_RANGE = (1.0, 60.0)


def observed_values(outcomes: DataFrame) -> DataFrame:
    """``id`` of each prediction with its current observed duration ``y``."""
    return latest_outcomes(outcomes).select(F.col("prediction_id").alias("id"), F.col("observed_duration_minutes").alias("y"))


def audit_training_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How often each model version scores routes its training month never held, and how far off it is there.

    A version's routes are those its route model was fitted on, in the month
    that its register event names. ``unchecked`` rows belong to versions that
    aren't registered or whose month is unknown or without training rows.
    """
    log = read_table(spark, root, "prediction_log").select("id", "model_name", "model_version", PRED, cross_key("PULocationID", "DOLocationID").alias("route"))
    error = F.col("y") - F.col(PRED)
    scored = log.join(observed_values(read_table(spark, root, "outcomes")), "id", "left").groupBy("model_name", "model_version", "route").agg(
        F.count(F.lit(1)).alias("n"), F.count("y").alias("n_y"), F.count(error).alias("n_error"), F.sum(F.abs(error)).alias("absolute"), F.sum(error).alias("signed"))
    versions = model_versions(read_table(spark, root, "registry_events")).select(
        F.col("name").alias("model_name"), F.col("version").cast("string").alias("model_version"), F.try_element_at("tags", F.lit("data_month")).alias("month"))
    routes = cleaned_all(spark, root).where(F.col("PU_DO").isNotNull() & F.col("trip_distance").isNotNull()).select(
        F.col("batch_month").alias("month"), F.col("PU_DO").alias("route")).distinct()
    months = routes.select("month", F.lit(True).alias("has_routes")).distinct()
    checked = (scored.join(versions, ["model_name", "model_version"], "left").join(months, "month", "left")
               .join(routes.withColumn("known", F.lit(True)), ["month", "route"], "left"))
    status = F.when(F.col("has_routes").isNull(), "unchecked").when(F.col("known"), "known").otherwise("new")
    found = checked.groupBy("model_name", "model_version", status.alias("route_status")).agg(*[F.sum(c).alias(c) for c in ("n", "n_y", "n_error", "absolute", "signed")])
    version = Window.partitionBy("model_name", "model_version")
    return found.select("model_name", "model_version", "route_status", F.col("n").alias("n_scored"), (F.col("n") / F.sum("n").over(version)).alias("share"),
                        F.col("n_y").alias("n_observed"), F.try_divide("absolute", "n_error").alias("mae"), F.try_divide("signed", "n_error").alias("bias"))


def explain_error_change(spark: SparkSession, root: str, reference: tuple[int, int] = (2024, 1), current: tuple[int, int] = (2024, 10)) -> DataFrame:
    """Zones, routes and predicted bands that account for a change of the mean absolute error between two months.

    A value's contribution is its part of the current month's mean less its
    part of the reference month's, so within a dimension the contributions add
    up to the whole change. A missing zone is a value of its own (null).
    """
    def within(month: tuple[int, int]) -> Column:
        start, end = month_bounds(*month)
        return (F.col(TS) >= F.lit(start).cast("timestamp_ntz")) & (F.col(TS) < F.lit(end).cast("timestamp_ntz"))

    log = read_table(spark, root, "prediction_log").where(within(reference) | within(current))
    rows = log.join(observed_values(read_table(spark, root, "outcomes")), "id")
    size, sides = F.abs(F.col("y") - F.col(PRED)), {"ref": within(reference), "cur": within(current)}
    measures = {f"{k}_{side}": f for side, here in sides.items() for k, f in (
        ("n", F.count_if(here)), ("known", F.count_if(here & size.isNotNull())), ("sum", F.coalesce(F.sum(F.when(here, size)), F.lit(0.0))))}
    cells = rows.groupBy("PULocationID", "DOLocationID", band(PRED).alias("band")).agg(*[f.alias(c) for c, f in measures.items()])
    dimensions = {"pickup_zone": F.col("PULocationID").cast("string"), "dropoff_zone": F.col("DOLocationID").cast("string"),
                  "route": cross_key("PULocationID", "DOLocationID"), "predicted_band": F.col("band")}
    values = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in dimensions.items()]))
    found = cells.select(values, *measures).groupBy("dimension", "value").agg(*[F.sum(c).alias(c) for c in measures])
    totals = cells.agg(F.sum("n_ref").alias("all_ref"), F.sum("n_cur").alias("all_cur"))
    return attach_row(found, totals).where("all_ref > 0 and all_cur > 0").select(
        "dimension", "value", "n_ref", "n_cur", F.try_divide("sum_ref", "known_ref").alias("mae_ref"), F.try_divide("sum_cur", "known_cur").alias("mae_cur"),
        (F.col("sum_cur") / F.col("all_cur") - F.col("sum_ref") / F.col("all_ref")).alias("contribution"))


def label_periods(outcomes: DataFrame) -> DataFrame:
    """Each observed value ``y`` of a prediction with the months on whose first day it was the latest known one.

    ``since`` is the first such month and ``until`` the last, or null for a
    value that still holds. An outcome counts from the month after it came.
    """
    month = F.trunc("observed_at", "month")
    valued = outcomes.where(F.col("observed_duration_minutes").isNotNull() & F.col("observed_at").isNotNull())
    best = F.max(F.struct("observed_at", "observed_duration_minutes", "source"))
    monthly = valued.groupBy(F.col("prediction_id").alias("id"), month.alias("month")).agg(best["observed_duration_minutes"].alias("y"))
    return monthly.select("id", "y", F.add_months("month", 1).alias("since"), F.lead("month").over(Window.partitionBy("id").orderBy("month")).alias("until"))


def monthly_refits(log: DataFrame, outcomes: DataFrame, months: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Route models fitted, for the first day of each month, on what had been scored and observed by then.

    Returns means per ``month`` and ``route``, and slope and overall means per
    ``month``. Rows are summed up once per route and period of their label; the
    models of all months are put together from these sums.
    """
    labelled = log.join(label_periods(outcomes), "id").where(F.col("y").between(*LABEL_RANGE))
    since = F.greatest("since", F.add_months("month", 1))
    parts = route_moments(labelled.select("route", "x", "y", since.alias("since"), "until"), ["route", "since", "until"], "x", "y")
    valid = (F.col("month") >= F.col("since")) & (F.col("until").isNull() | (F.col("month") <= F.col("until")))
    parts = parts.join(bounded_broadcast(months), valid)
    group = Window.partitionBy("month", "route")
    mean = lambda c: F.sum(F.col("n") * F.col(c)).over(group) / F.sum("n").over(group)
    parts = parts.withColumns({"mx": mean("mean_distance"), "my": mean("mean_duration")})
    dx, dy = F.col("mean_distance") - F.col("mx"), F.col("mean_duration") - F.col("my")
    whole = lambda c: F.sum(F.col("n") * c) / F.sum("n")
    routes = parts.groupBy("month", "route").agg(
        F.first("mx").alias("mean_distance"), F.first("my").alias("mean_duration"), whole(F.col("_var") + dx * dx).alias("_var"),
        whole(F.col("_cov") + dx * dy).alias("_cov"), F.sum("n").alias("n"))
    return routes.select("month", "route", "mean_distance", "mean_duration"), routes.groupBy("month").agg(*overall_statistics())


def retrain_on_observed_outcomes(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Replay each month: would a model refitted on the durations observed so far have beaten the served one?

    Rows without both zones and a distance can't be scored by a route model and
    take no part. Each refit is recorded as a run with its errors below ``output``.
    """
    started = dt.datetime.now()
    log = read_table(spark, root, "prediction_log").select(
        "id", F.trunc(TS, "month").alias("month"), cross_key("PULocationID", "DOLocationID").alias("route"), F.col("trip_distance").alias("x"), PRED)
    log = log.where(F.col("route").isNotNull() & F.col("x").isNotNull())
    outcomes = read_table(spark, root, "outcomes")
    months = log.select("month").distinct()
    routes, overall = monthly_refits(log.drop(PRED), outcomes, months)
    test = log.join(observed_values(outcomes), "id").where(F.col("y").between(*LABEL_RANGE))
    scored = test.join(bounded_broadcast(overall), "month").join(routes, ["month", "route"], "left")
    refitted = F.coalesce("mean_duration", "mean_duration_all") + F.coalesce("slope", F.lit(0.0)) * (F.col("x") - F.coalesce("mean_distance", "mean_distance_all"))
    errors = {"served": F.col("y") - F.col(PRED), "retrained": F.col("y") - refitted}
    found = scored.groupBy("month", F.col("n_train").cast("bigint").alias("n_train")).agg(F.count(F.lit(1)).alias("n_test"), *[
        f.alias(f"{who}_{k}") for who, e in errors.items() for k, f in (("mae", F.avg(F.abs(e))), ("rmse", F.sqrt(F.avg(e * e))))])
    found = found.withColumn("retrain", F.col("retrained_rmse") < F.col("served_rmse"))
    out = output or new_output_dir(spark, "outcome_retraining")
    write_parquet(found, f"{out}/months")
    stored = spark.read.schema(found.schema).parquet(f"{out}/months")
    label = F.date_format("month", "yyyy-MM")
    text = lambda *pairs: F.create_map(*[F.lit(p) if isinstance(p, str) else p for p in pairs])
    runs = stored.select(
        F.md5(F.concat(F.lit(run_id_for("outcome-retraining", root)), label)).alias("run_id"), F.lit(None).cast("string").alias("parent_run_id"),
        F.lit("trip-duration-outcome-retraining").alias("experiment"), F.concat(F.lit("refit-"), label).alias("run_name"), F.lit("FINISHED").alias("status"),
        F.lit(started).cast("timestamp_ntz").alias("start_time"), F.localtimestamp().alias("end_time"),
        text("observed_before", F.col("month").cast("string"), "n_train", F.col("n_train").cast("string")).alias("params"),
        text("rmse", F.col("retrained_rmse"), "mae", F.col("retrained_mae"), "served_rmse", F.col("served_rmse"), "served_mae", F.col("served_mae")).alias("metrics"),
        text("retrain", F.col("retrain").cast("string")).alias("tags"), F.array().cast("array<string>").alias("artifacts"))
    write_parquet(runs, f"{out}/runs")
    return stored


# Reference SQL (DuckDB, tables as views under their names).

TRAINING_COVERAGE_SQL = f"""WITH {_CLEAN}, {_LATEST_OUTCOME},
v AS (SELECT name, CAST(row_number() OVER (PARTITION BY name ORDER BY seq) AS VARCHAR) AS version, tags['data_month'] AS m
      FROM registry_events WHERE action = 'register'),
t AS (SELECT DISTINCT batch_month AS m, PU_DO FROM clean WHERE PU_DO IS NOT NULL AND trip_distance IS NOT NULL),
l AS (SELECT p.model_name, p.model_version, o.observed_duration_minutes AS y, o.observed_duration_minutes - p.predicted_duration_minutes AS e,
             CASE WHEN v.m IS NULL OR v.m NOT IN (SELECT m FROM t) THEN 'unchecked'
                  WHEN (v.m, p.PULocationID || '_' || p.DOLocationID) IN (SELECT (m, PU_DO) FROM t) THEN 'known' ELSE 'new' END AS route_status
      FROM prediction_log p LEFT JOIN v ON v.name = p.model_name AND v.version = p.model_version LEFT JOIN latest o ON o.prediction_id = p.id)
SELECT model_name, model_version, route_status, count(*) AS n_scored, count(*) / sum(count(*)) OVER (PARTITION BY model_name, model_version) AS share,
       count(y) AS n_observed, avg(abs(e)) AS mae, avg(e) AS bias
FROM l GROUP BY model_name, model_version, route_status"""

ERROR_CHANGE_SQL = f"""WITH {_LATEST_OUTCOME},
r AS (SELECT strftime(p.prediction_timestamp, '%Y-%m') = '2024-10' AS cur, abs(o.observed_duration_minutes - p.predicted_duration_minutes) AS e,
             CAST(p.PULocationID AS VARCHAR) AS pu, CAST(p.DOLocationID AS VARCHAR) AS dz, p.predicted_duration_minutes AS d
      FROM prediction_log p JOIN latest o ON o.prediction_id = p.id WHERE strftime(p.prediction_timestamp, '%Y-%m') IN ('2024-01', '2024-10')),
x AS (SELECT cur, e, 'pickup_zone' AS dimension, pu AS value FROM r UNION ALL SELECT cur, e, 'dropoff_zone', dz FROM r
      UNION ALL SELECT cur, e, 'route', pu || '_' || dz FROM r
      UNION ALL SELECT cur, e, 'predicted_band', CASE WHEN d < 10 THEN '0-10 min' WHEN d < 20 THEN '10-20 min' WHEN d < 30 THEN '20-30 min' ELSE '30+ min' END FROM r),
n AS (SELECT count(*) FILTER (cur) AS c, count(*) FILTER (NOT cur) AS f FROM r)
SELECT dimension, value, count(*) FILTER (NOT cur) AS n_ref, count(*) FILTER (cur) AS n_cur, avg(e) FILTER (NOT cur) AS mae_ref, avg(e) FILTER (cur) AS mae_cur,
       coalesce(sum(e) FILTER (cur), 0) / any_value(c) - coalesce(sum(e) FILTER (NOT cur), 0) / any_value(f) AS contribution
FROM x, n WHERE c > 0 AND f > 0 GROUP BY ALL"""

# One plain fit per month, on the rows and labels known before it.
OBSERVED_RETRAINING_SQL = f"""WITH {_LATEST_OUTCOME},
p AS (SELECT *, date_trunc('month', prediction_timestamp) AS m, PULocationID || '_' || DOLocationID AS r FROM prediction_log),
ms AS (SELECT DISTINCT m FROM p),
known AS (SELECT ms.m, o.prediction_id, arg_max(o.observed_duration_minutes, (o.observed_at, o.observed_duration_minutes, o.source)) AS y
          FROM ms JOIN outcomes o ON o.observed_at < ms.m AND o.observed_duration_minutes IS NOT NULL GROUP BY ALL),
tr AS (SELECT k.m, p.r, p.trip_distance AS x, k.y FROM known k JOIN p ON p.id = k.prediction_id AND p.prediction_timestamp < k.m WHERE k.y BETWEEN 1 AND 60),
g AS (SELECT m, r, avg(x) AS mx, avg(y) AS my FROM tr GROUP BY ALL),
a AS (SELECT m, count(*) AS n_train, avg(x) AS ax, avg(y) AS ay, coalesce(sum((x - mx) * (y - my)) / nullif(sum((x - mx) * (x - mx)), 0), 0) AS s
      FROM tr JOIN g USING (m, r) GROUP BY m),
te AS (SELECT m, n_train, o.observed_duration_minutes - p.predicted_duration_minutes AS e,
              o.observed_duration_minutes - (coalesce(my, ay) + s * (p.trip_distance - coalesce(mx, ax))) AS f
       FROM p JOIN latest o ON o.prediction_id = p.id JOIN a USING (m) LEFT JOIN g USING (m, r) WHERE o.observed_duration_minutes BETWEEN 1 AND 60)
SELECT CAST(m AS DATE) AS month, n_train, count(*) AS n_test, avg(abs(e)) AS served_mae, sqrt(avg(e * e)) AS served_rmse,
       avg(abs(f)) AS retrained_mae, sqrt(avg(f * f)) AS retrained_rmse, sqrt(avg(f * f)) < sqrt(avg(e * e)) AS retrain
FROM te GROUP BY ALL"""
