"""Errors of served predictions on small made-up logs, with results worked out by plain code."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from kiln.operators.registry import EVENT_SCHEMA
from kiln.operators.splits import exact_split
from kiln.plans import served_errors, streams
from kiln.streaming.error_watch import watch_errors

LOG = "id bigint, PULocationID int, DOLocationID int, trip_distance double, predicted_duration_minutes double, model_name string, model_version string, prediction_timestamp timestamp_ntz"
OUTCOME = "prediction_id bigint, observed_duration_minutes double, observed_at timestamp_ntz, source string"


def made_up_log(n=240, seed=5):
    """Predictions of five months; outcomes come late, twice, without value, or before their prediction."""
    draw, log, outcomes = random.Random(seed), [], []
    for i in range(n):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(days=draw.randrange(150))
        log.append((i, draw.choice([1, 1, 2]), 7, draw.random() * 9, draw.random() * 40, "m", draw.choice("12"), at))
        for _ in range(draw.choice([0, 1, 1, 2, 3])):
            outcomes.append((i, draw.choice([None, 0.5, 70.0, *[draw.random() * 50] * 6]), at + dt.timedelta(days=draw.randrange(-3, 70)), draw.choice("ab")))
    return log, outcomes + outcomes[:9]


def write(spark, root, log, outcomes, parts=1):
    spark.createDataFrame(log, LOG).repartition(parts).write.parquet(f"{root}/prediction_log.parquet")
    spark.createDataFrame(outcomes, OUTCOME).repartition(parts).write.parquet(f"{root}/outcomes.parquet")
    return str(root)


def latest(outcomes, before=dt.datetime.max):
    best = {}
    for i, y, at, source in outcomes:
        if y is not None and at < before:
            best[i] = max(best.get(i, (dt.datetime.min,)), (at, y, source))
    return {i: b[1] for i, b in best.items()}


def refit_errors(log, outcomes, month):
    """Least squares with one level per route, fitted on what was known before ``month``."""
    known, final = latest(outcomes, month), latest(outcomes)
    train = [(r[1], r[3], known[r[0]]) for r in log if r[7] < month and 1 <= known.get(r[0], 0) <= 60]
    test = [(r[1], r[3], final[r[0]], r[4]) for r in log if (r[7].year, r[7].month) == (month.year, month.month) and 1 <= final.get(r[0], 0) <= 60]
    if not train or not test:
        return None
    mean = lambda v: sum(v) / len(v)
    groups = defaultdict(list)
    for g, x, y in train:
        groups[g].append((x, y))
    centre = {g: (mean([x for x, _ in v]), mean([y for _, y in v])) for g, v in groups.items()}
    spread = sum((x - centre[g][0]) ** 2 for g, x, _ in train)
    slope = sum((x - centre[g][0]) * (y - centre[g][1]) for g, x, y in train) / spread if spread else 0
    overall = mean([t[1] for t in train]), mean([t[2] for t in train])
    misses = [y - (centre.get(g, overall)[1] + slope * (x - centre.get(g, overall)[0])) for g, x, y, _ in test]
    return len(train), len(test), mean([abs(y - p) for _, _, y, p in test]), math.sqrt(mean([e * e for e in misses]))


def test_refits_use_only_what_was_observed_by_then(spark, tmp_path):
    log, outcomes = made_up_log()
    found = served_errors.retrain_on_observed_outcomes(spark, write(spark, tmp_path, log, outcomes), output=f"{tmp_path}/out").collect()
    expected = {m: refit_errors(log, outcomes, dt.datetime(2024, m, 1)) for m in range(1, 7)}
    assert {r.month.month for r in found} == {m for m, e in expected.items() if e}
    for r in found:
        assert (r.n_train, r.n_test, r.served_mae, r.retrained_rmse) == pytest.approx(expected[r.month.month])
    runs = spark.read.parquet(f"{tmp_path}/out/runs").collect()
    assert {r.metrics["rmse"] for r in runs} == {r.retrained_rmse for r in found} and len({r.run_id for r in runs}) == len(found)


def test_contributions_add_up_to_the_change(spark, tmp_path):
    log, outcomes = made_up_log()
    found = served_errors.explain_error_change(spark, write(spark, tmp_path, log, outcomes), (2024, 1), (2024, 4)).collect()
    final = latest(outcomes)
    means = {m: [abs(final[r[0]] - r[4]) for r in log if r[7].month == m and r[0] in final] for m in (1, 4)}
    change = sum(means[4]) / len(means[4]) - sum(means[1]) / len(means[1])
    for dimension in ("pickup_zone", "dropoff_zone", "route", "predicted_band"):
        assert sum(r.contribution for r in found if r.dimension == dimension) == pytest.approx(change)
    assert served_errors.explain_error_change(spark, str(tmp_path), (2024, 1), (2025, 4)).isEmpty()


def daily_figures(log, outcomes):
    final, days = latest(outcomes), defaultdict(list)
    for r in log:
        days[r[7].date(), r[6]].append(final[r[0]] - r[4] if r[0] in final else None)
    return {k: (len(v), sum(e is not None for e in v), sum(e for e in v if e is not None)) for k, v in days.items()}


def test_error_stream_ignores_arrival_order_and_restarts(spark, tmp_path):
    log, outcomes = made_up_log()
    usual = spark.createDataFrame([("m", 1.0)], "model_name string, baseline_mae double")
    root = write(spark, tmp_path, log[:150], outcomes[::-1][:200], parts=4)
    run = lambda: watch_errors(spark, root, f"{tmp_path}/out", f"{tmp_path}/checkpoint", usual, min_observed=1, max_files=1)
    run()
    spark.createDataFrame(log[150:], LOG).write.mode("append").parquet(f"{root}/prediction_log.parquet")
    spark.createDataFrame(outcomes[::-1][200:], OUTCOME).write.mode("append").parquet(f"{root}/outcomes.parquet")
    for _ in range(2):
        found = {(r.day, r.model_version): (r.n_scored, r.n_observed, (r.bias or 0) * r.n_observed) for r in run().collect()}
        expected = daily_figures(log, outcomes)
        assert found.keys() == expected.keys()
        for k, figures in expected.items():
            assert found[k] == pytest.approx(figures, abs=1e-6)
    assert spark.read.parquet(f"{tmp_path}/out/degraded").where("mae <= 1.25").isEmpty()


def test_error_stream_of_a_table_that_holds_nothing(spark, tmp_path):
    assert streams.monitor_error_stream(spark, write(spark, tmp_path, [], []), output=f"{tmp_path}/out").isEmpty()


@pytest.mark.parametrize("n", [0, 1, 5, 15, 101])
def test_exact_split_takes_a_fifth_rounded_up(spark, n):
    rows = spark.range(n).select(F.concat(F.lit("k"), "id").alias("key"))
    chosen = [{r.key for r in exact_split(rows.repartition(p), "key").where("split = 'test'").collect()} for p in (1, 7)]
    assert chosen[0] == chosen[1] and len(chosen[0]) == -(-n // 5)
