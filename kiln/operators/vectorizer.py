"""Sparse feature vectors from named values: one feature per category value, one per number.

The fitted encoding is a table of features, numbered in code-point order of
their names. Category values are joined to it, so a vocabulary of any size works
and none is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.common import attach_row, exact_quantiles


def fit_features(train: DataFrame, categories: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """``index``, ``feature`` and ``fill``, the training median that stands for a missing number."""
    seen = F.explode(F.array_compact(F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in categories])))
    names = train.select(seen.alias("feature")).distinct().withColumn("fill", F.lit(None).cast("double"))
    for c in numbers:
        median = exact_quantiles(train, c, [0.5], out="_q").agg(F.first(F.col("_q")[0]).alias("fill"))
        names = names.unionByName(median.select(F.lit(c).alias("feature"), "fill"))
    # The vocabulary of categories is far smaller than the data; one task numbers it.
    return names.select((F.row_number().over(Window.orderBy("feature")) - 1).cast("int").alias("index"), "feature", "fill")


def encode(rows: DataFrame, features: DataFrame, categories: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """``rows`` with ``indices`` (ascending) and ``values``. A null category, or one unseen in training, has no entry."""
    named = features.select("feature", F.struct("index", "fill").alias("_f"))
    entries = []
    for i, c in enumerate(categories):
        side = named.where(F.col("feature").startswith(f"{c}=")).select(F.substring("feature", len(c) + 2, 1 << 30).alias(f"_c{i}"), F.col("_f.index").alias(f"_i{i}"))
        rows = rows.join(side, rows[c].cast("string") == side[f"_c{i}"], "left").drop(f"_c{i}")
        entries.append(F.when(F.col(f"_i{i}").isNotNull(), F.struct(F.col(f"_i{i}").alias("i"), F.lit(1.0).alias("v"))))
    for i, c in enumerate(numbers):
        rows = attach_row(rows, named.where(F.col("feature") == c).agg(F.first("_f").alias(f"_n{i}")))
        value = F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.col(f"_n{i}.fill"))
        entries.append(F.struct(F.col(f"_n{i}.index").alias("i"), value.alias("v")))
    vector = F.sort_array(F.array_compact(F.array(*entries)))
    kept = [c for c in rows.columns if not (c[:2] in ("_i", "_n") and c[2:].isdigit())]
    return rows.withColumn("_vector", vector).select(*kept, F.col("_vector.i").alias("indices"), F.col("_vector.v").alias("values"))
