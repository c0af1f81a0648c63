"""Drift and service monitoring jobs over trips, the prediction log and the access log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.columns import month_bounds
from kiln.operators import drift
from kiln.operators import preparation as prep
from kiln.operators.common import attach_row, exact_quantiles
from kiln.operators.prediction_log import PRED, TS, attach_outcomes
from kiln.session import new_output_dir
from kiln.sources.tables import read_month, read_table, write_parquet

NUMERIC = ["trip_distance", "duration"]
ZONES = ["PULocationID", "DOLocationID"]
CATEGORIES = ["PULocationID", "DOLocationID", "VendorID", "payment_type"]


def _months(spark: SparkSession, root: str, ref: tuple[int, int], cur: tuple[int, int]):
    keep = ["VendorID", "payment_type"]
    a = prep.clean_trips(read_month(spark, root, *ref), keep=keep)
    b = prep.clean_trips(read_month(spark, root, *cur), keep=keep)
    return a, b


def moment_shift(spark: SparkSession, root: str, ref=(2024, 1), cur=(2024, 7)) -> DataFrame:
    """Mean and sample std of distance and duration in a reference and a current month."""
    a, b = _months(spark, root, ref, cur)
    return drift.moments(drift.long_form(a, b, NUMERIC))


def ks_drift(spark: SparkSession, root: str, ref=(2024, 1), cur=(2024, 7)) -> DataFrame:
    """Two-sample KS per column (zone ids as ordered numbers) with the asymptotic p-value."""
    a, b = _months(spark, root, ref, cur)
    return drift.ks_test(drift.long_form(a, b, NUMERIC + ZONES))


def chi_square_drift(spark: SparkSession, root: str, ref=(2024, 1), cur=(2024, 7)) -> DataFrame:
    """Chi-square test of categorical drift per column."""
    a, b = _months(spark, root, ref, cur)
    return drift.chi_square(drift.long_form(a, b, CATEGORIES, cast="string"))


def psi_drift(spark: SparkSession, root: str, ref=(2024, 1), cur=(2024, 7)) -> DataFrame:
    """Population stability index of distance and duration on reference-decile bins."""
    a, b = _months(spark, root, ref, cur)
    long = drift.long_form(a, b, NUMERIC)
    return drift.psi(drift.binned_shares(long, drift.decile_edges(long)))


def js_divergence(spark: SparkSession, root: str, ref=(2024, 1), cur=(2024, 7)) -> DataFrame:
    """Jensen-Shannon divergence (bits): decile bins for numbers, category shares for zones."""
    a, b = _months(spark, root, ref, cur)
    num = drift.long_form(a, b, NUMERIC)
    num_js = drift.js_divergence(drift.binned_shares(num, drift.decile_edges(num)))
    cat_js = drift.js_divergence(drift.category_shares(drift.long_form(a, b, ZONES, cast="string")))
    return num_js.unionByName(cat_js)


def drift_report(spark: SparkSession, root: str, ref=(2024, 1), cur=(2024, 7),
                 output: str | None = None) -> DataFrame:
    """Per-column verdict: KS for numbers, chi-square for zones; written stamped with both periods."""
    a, b = _months(spark, root, ref, cur)
    ks = drift.ks_test(drift.long_form(a, b, NUMERIC)).select(
        "column", F.lit("ks").alias("test"), "statistic", "p_value", "drift")
    chi = drift.chi_square(drift.long_form(a, b, ZONES, cast="string")).select(
        "column", F.lit("chi2").alias("test"), "statistic", "p_value", "drift")
    report = ks.unionByName(chi)
    out = output or new_output_dir(spark, "drift_report")
    stamped = report.withColumn("reference_period", F.lit("%04d-%02d" % ref)).withColumn(
        "current_period", F.lit("%04d-%02d" % cur))
    write_parquet(stamped, out, partition_by=["reference_period", "current_period"])
    return spark.read.parquet(out).select("column", "test", "statistic", "p_value", "drift")


def prediction_drift_by_day(spark: SparkSession, root: str, baseline=(2024, 1)) -> DataFrame:
    """Daily KS statistic and PSI of predicted durations against a baseline month of the log."""
    log = read_table(spark, root, "prediction_log")
    start, end = month_bounds(*baseline)
    in_base = (F.col(TS) >= F.lit(start).cast("timestamp_ntz")) & (F.col(TS) < F.lit(end).cast("timestamp_ntz"))
    base = log.where(in_base).select(F.col(PRED).alias("value"))
    later = log.where(F.col(TS) >= F.lit(end).cast("timestamp_ntz")).select(
        F.to_date(TS).alias("day"), F.col(PRED).alias("value"))
    ks = drift.ks_against_baseline(later, base, "day")
    edges = exact_quantiles(base, "value", [i / 10 for i in range(1, 10)], out="_q").select(
        F.array_distinct("_q").alias("edges"))
    binned = attach_row(later, edges).withColumn("bin", F.size(F.filter("edges", lambda e: e < F.col("value"))))
    q = binned.groupBy("day", "bin").agg(F.count(F.lit(1)).alias("c"))
    q = q.withColumn("q", F.col("c") / F.sum("c").over(Window.partitionBy("day")))
    base_b = attach_row(base, edges).withColumn("bin", F.size(F.filter("edges", lambda e: e < F.col("value"))))
    p = base_b.groupBy("bin").agg(F.count(F.lit(1)).alias("cp"))
    p = p.withColumn("p", F.col("cp") / F.sum("cp").over(Window.partitionBy()))
    nbins = edges.select((F.size("edges") + 1).alias("nb"))
    days = later.select("day").distinct()
    grid = attach_row(days, nbins).select("day", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bin"))
    shares = (grid.join(q.select("day", "bin", "q"), on=["day", "bin"], how="left")
              .join(p.select("bin", "p"), on="bin", how="left"))
    pp = F.greatest(F.coalesce("p", F.lit(0.0)), F.lit(drift.PSI_FLOOR))
    qq = F.greatest(F.coalesce("q", F.lit(0.0)), F.lit(drift.PSI_FLOOR))
    psi = shares.groupBy("day").agg(F.sum((qq - pp) * F.log(qq / pp)).alias("psi"))
    return ks.join(psi, on="day").select("day", F.col("n").cast("bigint").alias("n"), "ks_statistic", "psi")


def service_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per day and endpoint: calls, exact latency percentiles and 4xx and 5xx shares."""
    calls = read_table(spark, root, "service_calls").withColumn("day", F.to_date("ts"))
    s = F.col("status_code")
    counts = calls.groupBy("day", "endpoint").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.avg(s.between(400, 499).cast("double")).alias("share_4xx"),
        F.avg(s.between(500, 599).cast("double")).alias("share_5xx"))
    lat = exact_quantiles(calls, "latency_ms", [0.5, 0.95], by=["day", "endpoint"], out="_q")
    return counts.join(lat.drop("n"), on=["day", "endpoint"], how="left").select(
        "day", "endpoint", "n_calls", F.col("_q")[0].alias("p50_latency_ms"), F.col("_q")[1].alias("p95_latency_ms"),
        "share_4xx", "share_5xx")


def retrain_signals(spark: SparkSession, root: str, year: int = 2024, max_age_days: int = 90,
                    psi_limit: float = 0.2, degradation: float = 1.2,
                    model_name: str = "trip-duration-regressor") -> DataFrame:
    """Per month: model age, input drift against the previous month, error against the first month.

    Flags: ``stale`` when the newest registered version is older than
    ``max_age_days`` at the end of the month; ``drifted`` when the PSI of trip
    distance or duration against the previous month exceeds ``psi_limit``;
    ``degraded`` when the month's prediction MAE exceeds ``degradation``
    times the first month's. ``retrain`` when any flag is set.
    """
    from kiln.operators.registry import model_versions
    months = [(year, m) for m in range(1, 13)]
    labels = ["%04d-%02d" % ym for ym in months]
    spine = spark.createDataFrame([(lab, dt.date(y, m, 1)) for lab, (y, m) in zip(labels, months)],
                                  "period string, month_start date")
    month_end = F.last_day("month_start")
    versions = model_versions(read_table(spark, root, "registry_events")).where(F.col("name") == model_name)
    reg = (versions.select(F.to_date("registered_at").alias("reg_day"))
           .groupBy(F.date_format("reg_day", "yyyy-MM").alias("period"))
           .agg(F.max("reg_day").alias("reg_in_month")))
    earlier = reg.where(F.col("period") < labels[0]).agg(F.max("reg_in_month").alias("before_start"))
    carried = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    age = (attach_row(spine.join(reg, on="period", how="left"), earlier)
           .withColumn("last_registered", F.coalesce(
               F.last("reg_in_month", ignorenulls=True).over(carried), F.col("before_start")))
           .withColumn("model_age_days", F.datediff(month_end, F.col("last_registered"))))
    trips = prep.clean_trips(read_table(spark, root, "trips"), keep=["batch_month"])
    cur = trips.select(F.col("batch_month").alias("period"), *NUMERIC)
    prev = trips.select(F.date_format(F.add_months(F.to_date(F.concat("batch_month", F.lit("-01"))), 1),
                                      "yyyy-MM").alias("period"), *NUMERIC)
    stacked = []
    for side, frame in ((drift.REFERENCE, prev), (drift.CURRENT, cur)):
        stacked.append(frame.select("period", F.lit(side).alias("side"), F.inline(F.array(
            *[F.struct(F.lit(c).alias("col"), F.col(c).cast("double").alias("value")) for c in NUMERIC]))))
    long = stacked[0].unionByName(stacked[1]).where(F.col("value").isNotNull())
    long = long.withColumn("column", F.concat_ws("|", "period", "col")).drop("col")
    shares = drift.binned_shares(long.drop("period"), drift.decile_edges(long.drop("period")))
    psi = (drift.psi(shares).withColumn("period", F.split("column", r"\|")[0])
           .groupBy("period").agg(F.max("psi").alias("max_input_psi")))
    scored = attach_outcomes(read_table(spark, root, "prediction_log"), read_table(spark, root, "outcomes"))
    err = scored.groupBy(F.date_format(TS, "yyyy-MM").alias("period")).agg(F.avg(F.abs("error")).alias("mae"))
    first = err.agg(F.max(F.when(F.col("period") == labels[0], F.col("mae"))).alias("first_mae"))
    out = attach_row(age.join(psi, on="period", how="left").join(err, on="period", how="left"), first)
    return out.select(
        "period", "model_age_days", "max_input_psi", "mae",
        F.coalesce(F.col("model_age_days") > max_age_days, F.lit(True)).alias("stale"),
        F.coalesce(F.col("max_input_psi") > psi_limit, F.lit(False)).alias("drifted"),
        F.coalesce(F.col("mae") > F.col("first_mae") * degradation, F.lit(False)).alias("degraded"),
    ).withColumn("retrain", F.col("stale") | F.col("drifted") | F.col("degraded")).orderBy("period")


# Reference SQL (DuckDB, tables as views under their names).

_TWO_MONTHS = """
two AS (SELECT CASE WHEN batch_month = '2024-01' THEN 'reference' ELSE 'current' END AS side,
               CASE WHEN (lower(CAST(trip_distance AS VARCHAR)) = 'nan') THEN NULL ELSE trip_distance END AS trip_distance,
               date_diff('microsecond', lpep_pickup_datetime, lpep_dropoff_datetime) / 60000000.0 AS duration
        FROM trips
        WHERE batch_month IN ('2024-01', '2024-07') AND lpep_pickup_datetime IS NOT NULL
          AND lpep_dropoff_datetime IS NOT NULL
          AND date_diff('microsecond', lpep_pickup_datetime, lpep_dropoff_datetime) / 60000000.0 BETWEEN 1 AND 60)"""

MOMENTS_SQL = f"""WITH {_TWO_MONTHS}
SELECT 'trip_distance' AS column, side, count(trip_distance) AS n, avg(trip_distance) AS mean,
       stddev_samp(trip_distance) AS std FROM two WHERE trip_distance IS NOT NULL GROUP BY side
UNION ALL
SELECT 'duration', side, count(duration), avg(duration), stddev_samp(duration) FROM two GROUP BY side"""

SERVICE_METRICS_SQL = """
SELECT CAST(ts AS DATE) AS day, endpoint, count(*) AS n_calls,
       quantile_cont(latency_ms, 0.5) AS p50_latency_ms, quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
       avg(CASE WHEN status_code BETWEEN 400 AND 499 THEN 1.0 ELSE 0.0 END) AS share_4xx,
       avg(CASE WHEN status_code BETWEEN 500 AND 599 THEN 1.0 ELSE 0.0 END) AS share_5xx
FROM service_calls GROUP BY 1, 2"""

_NAN = "(lower(CAST({c} AS VARCHAR)) = 'nan')"
_PAIR = """
pair AS (SELECT CASE WHEN batch_month = '2024-01' THEN 'reference' ELSE 'current' END AS side,
                CASE WHEN {nan} THEN NULL ELSE trip_distance END AS trip_distance,
                date_diff('microsecond', lpep_pickup_datetime, lpep_dropoff_datetime) / 60000000.0 AS duration,
                CAST(PULocationID AS DOUBLE) AS PULocationID, CAST(DOLocationID AS DOUBLE) AS DOLocationID
         FROM trips
         WHERE batch_month IN ('2024-01', '2024-07') AND lpep_pickup_datetime IS NOT NULL
           AND lpep_dropoff_datetime IS NOT NULL
           AND date_diff('microsecond', lpep_pickup_datetime, lpep_dropoff_datetime) / 60000000.0 BETWEEN 1 AND 60),
long AS (SELECT side, "column", value FROM pair
         UNPIVOT (value FOR "column" IN (trip_distance, duration, PULocationID, DOLocationID))
         WHERE value IS NOT NULL)""".format(nan=_NAN.format(c="trip_distance"))

KS_SQL = f"""WITH {_PAIR},
c AS (SELECT "column", value, count(*) FILTER (WHERE side = 'reference') AS cr,
             count(*) FILTER (WHERE side = 'current') AS cc FROM long GROUP BY 1, 2),
cum AS (SELECT "column", sum(cr) OVER w / sum(cr) OVER t AS fr, sum(cc) OVER w / sum(cc) OVER t AS fc,
               sum(cr) OVER t AS n_ref, sum(cc) OVER t AS n_cur
        FROM c WINDOW w AS (PARTITION BY "column" ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                      t AS (PARTITION BY "column")),
d AS (SELECT "column", CAST(max(n_ref) AS BIGINT) AS n_ref, CAST(max(n_cur) AS BIGINT) AS n_cur,
             max(abs(fr - fc)) AS statistic FROM cum GROUP BY 1),
l AS (SELECT *, statistic * sqrt(n_ref * n_cur / (n_ref + n_cur)) AS lam FROM d),
p AS (SELECT "column", 2 * sum(CASE WHEN j % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * j * j * lam * lam)) AS s
      FROM l, range(1, 101) r(j) GROUP BY 1)
SELECT l."column", n_ref, n_cur, statistic,
       CASE WHEN lam < 0.2 THEN 1.0 ELSE least(greatest(s, 0), 1) END AS p_value,
       CASE WHEN lam < 0.2 THEN 1.0 ELSE least(greatest(s, 0), 1) END < 0.05 AS drift
FROM l JOIN p USING ("column")"""

_SHARES = f"""WITH {_PAIR},
num AS (SELECT * FROM long WHERE "column" IN ('trip_distance', 'duration')),
e AS (SELECT "column", list_distinct(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS edges
      FROM num WHERE side = 'reference' GROUP BY 1),
binned AS (SELECT n."column", n.side, len(list_filter(e.edges, lambda x: x < n.value)) AS bin
           FROM num n JOIN e USING ("column")),
grid AS (SELECT "column", b AS bin, len(edges) + 1 AS bins FROM e, range(0, 10) r(b) WHERE b <= len(edges)),
cnt AS (SELECT "column", bin, count(*) FILTER (WHERE side = 'reference') AS cr,
               count(*) FILTER (WHERE side = 'current') AS cc FROM binned GROUP BY 1, 2),
shares AS (SELECT g."column", g.bin, g.bins, coalesce(c.cr, 0) / sum(coalesce(c.cr, 0)) OVER (PARTITION BY g."column") AS p,
                  coalesce(c.cc, 0) / sum(coalesce(c.cc, 0)) OVER (PARTITION BY g."column") AS q
           FROM grid g LEFT JOIN cnt c USING ("column", bin))"""

PSI_SQL = _SHARES + """
SELECT "column", CAST(max(bins) AS INTEGER) AS bins,
       sum((greatest(q, 1e-4) - greatest(p, 1e-4)) * ln(greatest(q, 1e-4) / greatest(p, 1e-4))) AS psi
FROM shares GROUP BY 1"""

_KL = "CASE WHEN {a} > 0 THEN {a} * log2({a} / ((p + q) / 2)) ELSE 0 END"
JS_SQL = _SHARES + f""",
zones AS (SELECT "column", CAST(value AS BIGINT) AS v, count(*) FILTER (WHERE side = 'reference') AS cr,
                 count(*) FILTER (WHERE side = 'current') AS cc
          FROM long WHERE "column" IN ('PULocationID', 'DOLocationID') GROUP BY 1, 2),
zshares AS (SELECT "column", cr / sum(cr) OVER (PARTITION BY "column") AS p,
                   cc / sum(cc) OVER (PARTITION BY "column") AS q FROM zones)
SELECT "column", sum({_KL.format(a='p')} + {_KL.format(a='q')}) / 2 AS js FROM shares GROUP BY 1
UNION ALL
SELECT "column", sum({_KL.format(a='p')} + {_KL.format(a='q')}) / 2 FROM zshares GROUP BY 1"""
