"""Least-squares duration model on route indicators and distance, in closed form.

With one categorical route and one numeric distance, ordinary least squares
on route one-hot columns plus distance has a closed form built from grouped
moments: per route g the means ``mx_g`` and ``my_g``, and one shared slope

    slope = sum (x - mx_g) (y - my_g) / sum (x - mx_g)^2

over all training rows. A prediction is ``my_g + slope * (x - mx_g)``; a route
absent from training uses the overall means instead. One grouped aggregate
yields means, variance and covariance per route, which are centred sums and so
keep full precision when distances are large; the slope and overall means
follow from these few rows. No one-hot matrix is built, and no training row
is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.bundles import load_tables, save_tables
from kiln.operators.common import attach_row


@dataclass
class RouteModel:
    """Fitted state: one row per route and one row of overall statistics."""

    routes: DataFrame   # route, n, mean_distance, mean_duration
    overall: DataFrame  # n_train, mean_distance_all, mean_duration_all, slope
    route_col: str = "PU_DO"
    x_col: str = "trip_distance"
    y_col: str = "duration"


def route_moments(rows: DataFrame, keys: Sequence[str], x: str = "trip_distance", y: str = "duration") -> DataFrame:
    """Per group: rows, means, and population variance of x and covariance of x and y."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean_distance"), F.avg(y).alias("mean_duration"),
                                   F.var_pop(x).alias("_var"), F.covar_pop(x, y).alias("_cov"))


def overall_statistics() -> list[Column]:
    """Aggregates that turn the moments of all routes into row count, means and shared slope."""
    weighted = lambda c: F.sum(F.col("n") * F.col(c))
    return [F.coalesce(F.sum("n"), F.lit(0)).alias("n_train"),
            F.try_divide(weighted("mean_distance"), F.sum("n")).alias("mean_distance_all"),
            F.try_divide(weighted("mean_duration"), F.sum("n")).alias("mean_duration_all"),
            F.try_divide(weighted("_cov"), weighted("_var")).alias("slope")]


def training_rows(cleaned: DataFrame, route: str = "PU_DO", x: str = "trip_distance") -> DataFrame:
    return cleaned.where(F.col(route).isNotNull() & F.col(x).isNotNull())


def fit_route_model(train: DataFrame, route: str = "PU_DO", x: str = "trip_distance",
                    y: str = "duration") -> RouteModel:
    """Fit on rows with non-null route, x and y."""
    rows = train.where(F.col(route).isNotNull() & F.col(x).isNotNull() & F.col(y).isNotNull())
    moments = route_moments(rows, [route], x, y)
    return RouteModel(routes=moments.select(route, "n", "mean_distance", "mean_duration"), overall=moments.agg(*overall_statistics()),
                      route_col=route, x_col=x, y_col=y)


def route_table(model: RouteModel) -> DataFrame:
    """One row per training route with the shared slope."""
    return attach_row(model.routes, model.overall.select("slope")).select(
        model.route_col, "n", "mean_distance", "mean_duration", "slope")


def predict_route_model(model: RouteModel, df: DataFrame, route: str | None = None,
                        x: str | None = None, out: str = "prediction",
                        keep_seen_flag: bool = False) -> DataFrame:
    """Score rows; unseen routes fall back to the overall means."""
    route = route or model.route_col
    x = x or model.x_col
    means = model.routes.select(
        F.col(model.route_col).alias("_route"),
        F.col("mean_distance").alias("_mx"), F.col("mean_duration").alias("_my"))
    scored = attach_row(df, model.overall.select("mean_distance_all", "mean_duration_all", "slope"))
    scored = scored.join(means, scored[route] == means["_route"], "left")
    mx = F.coalesce(F.col("_mx"), F.col("mean_distance_all"))
    my = F.coalesce(F.col("_my"), F.col("mean_duration_all"))
    pred = my + F.coalesce(F.col("slope"), F.lit(0.0)) * (F.col(x) - mx)
    result = scored.withColumn(out, pred)
    if keep_seen_flag:
        result = result.withColumn("_seen", F.col("_route").isNotNull())
    return result.drop("_route", "_mx", "_my", "mean_distance_all", "mean_duration_all", "slope")


def store_route_model(model: RouteModel, path: str, metadata: dict) -> str:
    """Keep a fitted model, which is also its encoding of routes, and its metadata as one bundle."""
    columns = {"route_col": model.route_col, "x_col": model.x_col, "y_col": model.y_col}
    return save_tables(path, {"routes": model.routes, "overall": model.overall}, {**metadata, **columns})


def load_route_model(spark: SparkSession, path: str) -> tuple[RouteModel, dict]:
    """A stored model and its metadata; a missing part raises ``FileNotFoundError``."""
    tables, metadata = load_tables(spark, path)
    return RouteModel(tables["routes"], tables["overall"], *(metadata[k] for k in ("route_col", "x_col", "y_col"))), metadata
