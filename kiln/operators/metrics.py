"""Evaluation of scored tables.

Every metric takes optional ``by`` columns, so one pass over a scored table
evaluates every fold, model, version or day at once; each is a single
grouped aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.common import running_totals, zero_if_undefined


def regression_metrics(df: DataFrame, y: str, p: str, by: Sequence[str] = (),
                       mape: bool = True) -> DataFrame:
    """n, MAE, RMSE, R^2 (``1 - mse / var_pop(y)``) and MAPE in percent.

    MAPE skips rows whose actual value is 0 and counts them in
    ``n_mape_skipped``; R^2 is null when the actual values do not vary.
    """
    err = F.col(y) - F.col(p)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(err * err), F.var_pop(y))).alias("r2"),
    ]
    if mape:
        aggs += [
            (F.lit(100.0) * F.avg(F.when(F.col(y) != 0, F.abs(err) / F.abs(F.col(y))))).alias("mape"),
            F.count_if(F.col(y) == 0).alias("n_mape_skipped"),
        ]
    rows = df.where(F.col(y).isNotNull() & F.col(p).isNotNull())
    return rows.groupBy(*by).agg(*aggs)


def within_tolerance(df: DataFrame, y: str, p: str, tolerances=(5, 10),
                     by: Sequence[str] = ()) -> DataFrame:
    """Share of rows whose absolute error is at most each tolerance."""
    err = F.abs(F.col(y) - F.col(p))
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg((err <= F.lit(t)).cast("double")).alias(f"within_{t}") for t in tolerances])


def confusion_matrix(df: DataFrame, actual: str, predicted: str, by: Sequence[str] = (),
                     classes=(0, 1)) -> DataFrame:
    """Counts per group, actual and predicted class, empty cells as 0."""
    counts = df.groupBy(*by, actual, predicted).agg(F.count(F.lit(1)).alias("n"))
    cells = F.array(*[F.struct(F.lit(a).alias(actual), F.lit(b).alias(predicted))
                      for a in classes for b in classes])
    groups = df.select(*by).distinct() if by else df.sparkSession.range(1).select()
    grid = groups.select(*by, F.inline(cells))
    return (grid.join(counts, on=[*by, actual, predicted], how="left")
            .select(*by, F.col(actual).alias("actual"), F.col(predicted).alias("predicted"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def _binary_counts(df: DataFrame, actual: str, predicted: str, by: Sequence[str]) -> DataFrame:
    a, p = F.col(actual), F.col(predicted)
    return df.groupBy(*by).agg(
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"))


def binary_scores(counts: DataFrame) -> DataFrame:
    """Class-1 precision, recall and F1 from tp/fp/fn counts; 0/0 is 0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = zero_if_undefined(tp, tp + fp)
    recall = zero_if_undefined(tp, tp + fn)
    return (counts.withColumn("precision", precision).withColumn("recall", recall)
            .withColumn("f1", zero_if_undefined(2 * F.col("precision") * F.col("recall"),
                                                F.col("precision") + F.col("recall"))))


def classification_report(df: DataFrame, actual: str, predicted: str,
                          by: Sequence[str] = ()) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means.

    Labels are '0', '1', 'accuracy', 'macro avg' and 'weighted avg'; a 0/0
    ratio counts as 0.
    """
    c = _binary_counts(df, actual, predicted, by)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def f1(pr, rc):
        return zero_if_undefined(2 * pr * rc, pr + rc)

    p1, r1 = zero_if_undefined(tp, tp + fp), zero_if_undefined(tp, tp + fn)
    p0, r0 = zero_if_undefined(tn, tn + fn), zero_if_undefined(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = zero_if_undefined(tp + tn, n)
    wide = c.select(*by,
                    p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
                    p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
                    acc.alias("acc"), n.alias("n"))
    w0 = zero_if_undefined(F.col("s0"), F.col("n"))
    w1 = zero_if_undefined(F.col("s1"), F.col("n"))

    def row(label, pr, rc, f, s):
        return F.struct(F.lit(label).alias("label"), pr.cast("double").alias("precision"),
                        rc.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", F.col("p0") * w0 + F.col("p1") * w1, F.col("r0") * w0 + F.col("r1") * w1,
            F.col("f0") * w0 + F.col("f1") * w1, F.col("n")),
    )
    return wide.select(*by, F.inline(rows))


def threshold_sweep(df: DataFrame, actual: str, score: str, thresholds=(0.3, 0.5, 0.7),
                    by: Sequence[str] = ()) -> DataFrame:
    """Confusion counts and class-1 scores at each threshold (class 1 when score >= t).

    One pass: every row is counted under each threshold through conditional
    aggregates, so the table is not exploded.
    """
    a, s = F.col(actual), F.col(score)
    aggs = []
    for i, t in enumerate(thresholds):
        pred = s >= F.lit(t)
        aggs += [F.count_if((a == 1) & pred).alias(f"tp_{i}"), F.count_if((a == 0) & pred).alias(f"fp_{i}"),
                 F.count_if((a == 1) & ~pred).alias(f"fn_{i}"), F.count_if((a == 0) & ~pred).alias(f"tn_{i}")]
    wide = df.where(s.isNotNull()).groupBy(*by).agg(*aggs)
    per_t = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp_{i}").alias("tp"),
                               F.col(f"fp_{i}").alias("fp"), F.col(f"fn_{i}").alias("fn"),
                               F.col(f"tn_{i}").alias("tn")) for i, t in enumerate(thresholds)])
    return binary_scores(wide.select(*by, F.inline(per_t)))


def roc_auc(df: DataFrame, actual: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve; tied scores count one half.

    AUC = sum over distinct scores of pos(v) * (neg below v + neg(v) / 2),
    divided by P * N. Rows are first reduced to counts per distinct score,
    then negatives below each score come from a bucketed running total, so
    no task holds a whole group. Null when a class is absent.
    """
    a = F.col(actual)
    per_score = (df.where(F.col(score).isNotNull() & a.isNotNull())
                 .groupBy(*by, score).agg(F.count_if(a == 1).alias("pos"), F.count_if(a == 0).alias("neg")))
    cum = running_totals(per_score, score, ["neg"], partition_cols=by)
    neg_below = F.col("neg_cum") - F.col("neg")
    return (cum.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (neg_below + F.col("neg") / 2.0)).alias("_num"))
        .select(*by, "n_pos", "n_neg",
                F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                       F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc")))


def fold_summary(scores: DataFrame, fold: str, metrics: Sequence[str], count_cols: Sequence[str] = ()) -> DataFrame:
    """Append a mean row (fold -1) and a population-std row (fold -2) to per-fold scores."""
    mean_row = scores.agg(*[F.avg(m).alias(m) for m in metrics]).withColumn(fold, F.lit(-1))
    std_row = scores.agg(*[F.stddev_pop(m).alias(m) for m in metrics]).withColumn(fold, F.lit(-2))
    for c in count_cols:
        mean_row = mean_row.withColumn(c, F.lit(None).cast("bigint"))
        std_row = std_row.withColumn(c, F.lit(None).cast("bigint"))
    cols = [fold, *count_cols, *metrics]
    return scores.select(*cols).unionByName(mean_row.select(*cols)).unionByName(std_row.select(*cols))


def class_report(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """``label``, ``support``, ``precision``, ``recall`` and ``f1`` of every class among the actual labels; 0/0 counts as 0."""
    cells = df.groupBy(F.col(actual).alias("a"), F.col(predicted).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    right = F.sum(F.when(F.col("a") == F.col("p"), F.col("n")).otherwise(0))
    rows = cells.groupBy(F.col("a").alias("label")).agg(F.sum("n").alias("support"), right.alias("tp"))
    columns = cells.groupBy(F.col("p").alias("label")).agg(F.sum("n").alias("n_predicted"))
    both = rows.join(columns, "label", "left")
    scored = both.select(F.col("label").cast("int").alias("label"), "support", zero_if_undefined(F.col("tp"), F.col("n_predicted")).alias("precision"),
                         zero_if_undefined(F.col("tp"), F.col("support")).alias("recall"))
    return scored.withColumn("f1", zero_if_undefined(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
