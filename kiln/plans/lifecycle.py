"""The life of a registered duration model: retrained monthly, promoted, stored, and scored from its bundle."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.columns import month_label, next_month
from kiln.operators import registry as reg
from kiln.operators.preparation import clean_trips
from kiln.operators.prediction_log import stamp_batch
from kiln.operators.route_model import (
    RouteModel,
    fit_route_model,
    load_route_model,
    predict_route_model,
    store_route_model,
    training_rows,
)
from kiln.operators.validation import row_errors
from kiln.plans.training import MODEL_NAME, RUNS_SCHEMA, run_id_for
from kiln.plans.trips import cleaned_all, route_training, scorable_rows
from kiln.session import new_output_dir
from kiln.sources.tables import path_exists, read_table, write_parquet

log = logging.getLogger(__name__)

SCORED = ("trip_id bigint, PULocationID int, DOLocationID int, trip_distance double, predicted_duration_minutes double, "
          "model_name string, model_version string, model_stage string")


def bundle_path(store: str, path: str) -> str:
    """A registered path; one that is not absolute lies below ``store``."""
    return path if path.startswith("/") or ":" in path.split("/")[0] else f"{store}/{path}"


def score_with_resolved_bundle(spark: SparkSession, root: str, model_name: str = MODEL_NAME, ref: str = "Production",
                               month: str = "2024-12", store: str | None = None) -> DataFrame:
    """Score a month of trips with the stored bundle that the registry resolves for a reference.

    The version's model is fitted on the month its register event names, stored
    under the registered path below ``store``, and loaded from there. The rows
    go to the prediction log as one batch, which a rerun replaces. Predictions
    that differ from those of the model before it was stored are counted and
    logged. Nothing is scored when the reference resolves to no version, or its
    training month is unknown or empty.
    """
    events = read_table(spark, root, "registry_events")
    found = reg.resolve_models(events, refs=(ref,)).where((F.col("name") == model_name) & F.col("version").isNotNull())
    version = found.join(reg.model_versions(events).select("name", "version", F.try_element_at("tags", F.lit("data_month")).alias("month")),
                         ["name", "version"]).join(reg.current_stages(events), ["name", "version"]).first()
    if version is None or version["month"] is None:
        return spark.createDataFrame([], SCORED)
    fitted = fit_route_model(route_training(spark, root, *map(int, version["month"].split("-"))))
    # Sums over rows may differ in the last digit when they are repeated, so the fit is kept while it is compared.
    fitted = RouteModel(fitted.routes.cache(), fitted.overall.cache())
    if fitted.routes.isEmpty():
        return spark.createDataFrame([], SCORED)
    out = store or new_output_dir(spark, "scored_bundle")
    path = bundle_path(out, version["path"])
    store_route_model(fitted, path, {"model_name": model_name, "version": version["version"], "train_month": version["month"]})
    loaded, _ = load_route_model(spark, path)
    rows = predict_route_model(fitted, scorable_rows(spark, root, *map(int, month.split("-"))), out="before")
    rows = predict_route_model(loaded, rows)
    as_of = dt.datetime(*next_month(*map(int, month.split("-"))), 1)
    batch = f"{month}-{model_name}-v{version['version']}"
    scored = stamp_batch(rows, model_name, str(version["version"]), batch, as_of).withColumn("model_stage", F.lit(version["stage"]))
    write_parquet(scored, f"{out}/prediction_log", partition_by=["batch_id"])
    stored = spark.read.schema(scored.schema).parquet(f"{out}/prediction_log").where(F.col("batch_id") == batch)
    changed = stored.where(~F.col("before").eqNullSafe(F.col("predicted_duration_minutes"))).count()
    log.log(logging.WARNING if changed else logging.INFO, "batch %s: %d predictions changed by storing the model", batch, changed)
    fitted.routes.unpersist()
    fitted.overall.unpersist()
    return stored.select(*[c.split()[0] for c in SCORED.split(", ")])


def validated_months(spark: SparkSession, root: str, out: str, months: list[str]) -> DataFrame:
    """Cleaned training rows that pass row validation; the others are stored with their reasons.

    One pass over the trips writes both tables, each with a folder per month.
    """
    trips = read_table(spark, root, "trips", keep_nan=True).where(F.col("batch_month").isin(months))
    checked = clean_trips(trips.withColumn("errors", row_errors(trips)), keep=["batch_month", "errors"])
    checked = checked.withColumn("valid", F.size("errors") == 0)
    write_parquet(checked, f"{out}/trips", partition_by=["valid", "batch_month"])
    return spark.read.schema(checked.schema).parquet(f"{out}/trips").where("valid").drop("errors", "valid")


def appended(spark: SparkSession, folder: str, schema: str, execution: str) -> DataFrame:
    """Rows that other executions appended to a stored table."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, execution string").parquet(folder).where(F.col("execution") != execution).drop("execution")


def retrain_and_promote_monthly(spark: SparkSession, root: str, model_name: str = MODEL_NAME, year: int = 2024,
                                store: str | None = None, execution: str | None = None) -> DataFrame:
    """Retrain on each month, and promote a model that beats the champion on the month after it.

    Below ``store`` lie the appended runs and registry events, the bundles under
    their registered paths, and the trips that failed validation. An execution
    owns one partition of each table: repeated under its name, it replaces its
    own rows; another one continues the version numbers.
    """
    out, execution = store or new_output_dir(spark, "retraining"), execution or uuid.uuid4().hex
    rows = validated_months(spark, root, f"{out}/validated/execution={execution}", [month_label(year, m) for m in range(1, 13)])
    filled = {r[0] for r in rows.where("PU_DO is not null and trip_distance is not null").select("batch_month").distinct().collect()}
    earlier = read_table(spark, root, "registry_events").unionByName(appended(spark, f"{out}/registry_events", reg.EVENT_SCHEMA, execution))
    seq = earlier.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    version = reg.model_versions(earlier).where(F.col("name") == model_name).agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
    events, runs, results, champion = [], [], [], None
    for month in range(1, 12):
        train, test = month_label(year, month), month_label(year, month + 1)
        if not {train, test} <= filled:
            continue
        version += 1
        started, path, run_id = dt.datetime.now(), f"models/{model_name}/v{version}", run_id_for("retrain", execution, model_name, train)
        fitted = fit_route_model(rows.where(F.col("batch_month") == train))
        store_route_model(fitted, bundle_path(out, path), {"model_name": model_name, "version": version, "run_id": run_id, "train_month": train})
        both = rows.where((F.col("batch_month") == test) & F.col("PU_DO").isNotNull() & F.col("trip_distance").isNotNull())
        for who, at in (("new", path), ("champion", champion and champion[1])):
            if at:
                both = predict_route_model(load_route_model(spark, bundle_path(out, at))[0], both, out=who)
        error = lambda who: F.col("duration") - F.col(who)
        sides = ["new", "champion"] if champion else ["new"]
        errors = both.agg(*[e.alias(f"{who}_{k}") for who in sides for k, e in (
            ("rmse", F.sqrt(F.avg(error(who) ** 2))), ("mae", F.avg(F.abs(error(who)))))]).first().asDict()
        new, old = ([errors.get(f"{who}_{k}") for k in ("rmse", "mae")] for who in ("new", "champion"))
        promoted = champion is None or (new[0] < old[0] and new[1] < old[1])
        results.append((train, version, *new, champion and champion[0], *old, promoted))
        runs.append((run_id, None, "trip-duration-training", f"retrain-{train}", "FINISHED", started, dt.datetime.now(), {"train_month": train},
                     dict(zip(("rmse", "mae"), new, strict=True)), {"purpose": "registered"}, ["routes", "overall", "metadata"]))
        event = lambda action, **given: tuple({"seq": seq + len(events) + 1, "ts": dt.datetime.now(), "name": model_name, "action": action, "tags": {}, **given}.get(
            c.split()[0]) for c in reg.EVENT_SCHEMA.split(", "))
        events.append(event("register", run_id=run_id, path=path, description=f"monthly retrain {train}", tags={"data_month": train}))
        if promoted:
            events.append(event("transition", version=version, stage="Production", archive_existing=True))
            champion = version, path
    for name, appended_rows, schema in (("runs", runs, RUNS_SCHEMA), ("registry_events", events, reg.EVENT_SCHEMA)):
        write_parquet(spark.createDataFrame(appended_rows, schema).withColumn("execution", F.lit(execution)), f"{out}/{name}", partition_by=["execution"])
    own = spark.read.schema(reg.EVENT_SCHEMA).parquet(f"{out}/registry_events/execution={execution}")
    stages = reg.current_stages(earlier.unionByName(own)).where(F.col("name") == model_name)
    table = spark.createDataFrame(results, "train_month string, version int, rmse double, mae double, champion_version int, champion_rmse double, "
                                           "champion_mae double, promoted boolean")
    return table.join(stages.select("version", F.col("stage").alias("final_stage")), "version").select(*table.columns, "final_stage")


def choose_rollback_version(spark: SparkSession, root: str, model_name: str = MODEL_NAME, test_month: str = "2024-12",
                            store: str | None = None) -> DataFrame:
    """Measure every registered version on one recent month, and name the best that wasn't trained on it.

    Each version scores the same rows from its bundle below ``store``, which is
    fitted on the version's month and stored where it doesn't lie there yet.
    Versions of one month share one fit, so their errors are equal to the last
    digit and the tie goes to the highest. All of them score in one pass.
    """
    events, out = read_table(spark, root, "registry_events"), store or new_output_dir(spark, "rollback")
    stages = reg.current_stages(events).where(F.col("name") == model_name)
    month = F.try_element_at("tags", F.lit("data_month")).alias("data_month")
    versions = reg.model_versions(events).select("name", "version", "path", month).join(stages, ["name", "version"]).orderBy("version").collect()
    clean = training_rows(cleaned_all(spark, root))
    filled = {r[0] for r in clean.select("batch_month").distinct().collect()}
    test, models = clean.where(F.col("batch_month") == test_month).select("PU_DO", "trip_distance", "duration"), {}
    errors = []
    for v in versions:
        if v["data_month"] not in filled:
            continue
        path = bundle_path(out, v["path"] or f"models/{model_name}/v{v['version']}")
        if not path_exists(spark, f"{path}/metadata/_SUCCESS"):
            fitted = models.get(v["data_month"]) or fit_route_model(clean.where(F.col("batch_month") == v["data_month"]))
            store_route_model(fitted, path, {"model_name": model_name, "version": v["version"], "train_month": v["data_month"]})
        model = models[v["data_month"]] = load_route_model(spark, path)[0]
        test = predict_route_model(model, test, out=f"v{v['version']}")
        error = F.col("duration") - F.col(f"v{v['version']}")
        errors += [F.avg(F.abs(error)).alias(f"mae{v['version']}"), F.sqrt(F.avg(error * error)).alias(f"rmse{v['version']}")]
    found = test.agg(F.count(F.lit(1)).alias("n"), *errors).first().asDict()
    rows = [(v["version"], v["stage"], v["data_month"], found["n"], found.get(f"mae{v['version']}"), found.get(f"rmse{v['version']}")) for v in versions]
    eligible = [r for r in rows if r[5] is not None and r[2] < test_month]
    best = min(eligible, key=lambda r: (r[5], -r[0]), default=None)
    return spark.createDataFrame([(*r, r in eligible, r is best) for r in rows],
                                 "version int, stage string, data_month string, n_test bigint, mae double, rmse double, eligible boolean, best boolean")
