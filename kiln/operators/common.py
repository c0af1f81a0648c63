"""Building blocks shared by many operators.

Two concerns recur across the library and are solved once here:

* **Joins to small tables.** A side is broadcast by hint only when its size is
  bounded by construction (a one-row statistic, a fixed list of thresholds,
  one row per band). Any other small side is joined plainly: adaptive query
  execution measures it at run time and switches to a broadcast join when it
  is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``, so nothing whose
  size grows with the data is ever broadcast blindly.

* **Running totals over ordered values.** Exact KS statistics, exact ROC AUC
  and exact ranks need cumulative counts in value order. A window ordered by
  value without a partition key would pull every row into one task. Instead
  the values are cut into range buckets by approximate quantiles, bucket
  totals (a tiny table) give each bucket's offset, and the final window is
  partitioned by bucket, so each task sees about ``1 / buckets`` of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast hint for a side whose row count is fixed by construction."""
    return F.broadcast(df)


def attach_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Append the columns of a one-row frame (a global statistic) to every row.

    Catalyst folds the constant key away and plans a broadcast nested-loop
    join whose build side is exactly one row: the statistic is computed once,
    shipped once to every task, and each input row meets that single row, so
    the cost is linear in the input. (A scalar subquery per column would
    recompute the statistic once per reference.)
    """
    return (df.withColumn("_one", F.lit(1))
            .join(bounded_broadcast(row.withColumn("_one", F.lit(1))), on="_one", how="inner")
            .drop("_one"))


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in the key are copies.

    Rewritten by Catalyst into an aggregate with a map-side partial step, so a
    key repeated in a third of all rows is collapsed before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str],
                   partition_cols: Sequence[str] = (), buckets: int | None = None,
                   suffix: str = "_cum", tiebreak: Sequence[str] = (), few_groups: bool = False) -> DataFrame:
    """Add inclusive cumulative sums of ``sum_cols`` in ``order_col`` order.

    ``df`` should hold one row per (partition, value); rows that tie on the
    value are summed in an arbitrary order unless ``tiebreak`` columns order
    them, so callers either aggregate to distinct values first or give a
    tie-break. Buckets depend on the value alone, so ties always share a
    bucket. The result keeps every input column and adds ``<col><suffix>``
    for each summed column. The bucket count defaults to the session's
    shuffle parallelism (at least 64), so it grows with the cluster.

    ``few_groups`` says that the number of groups is fixed, as for columns or
    class labels. Their bucket edges are then broadcast: a plain join would
    send all rows of a group to one task.
    """
    small = bounded_broadcast if few_groups else lambda side: side
    parts = list(partition_cols)
    if buckets is None:
        shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        buckets = max(64, shuffle)
    probs = [i / buckets for i in range(1, buckets)]
    edges = (df.groupBy(*parts) if parts else df.groupBy())
    edges = edges.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 10000).alias("_edges"))
    with_edges = df.join(small(edges), on=parts, how="inner") if parts else attach_row(df, edges)
    bucketed = with_edges.withColumn(
        "_bucket",
        F.size(F.filter("_edges", lambda e: e < F.col(order_col).cast("double")))).drop("_edges")
    totals = bucketed.groupBy(*parts, "_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    w_off = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_bucket", *[
        F.coalesce(F.sum(f"_tot_{c}").over(w_off), F.lit(0)).alias(f"_off_{c}") for c in sum_cols])
    joined = bucketed.join(small(offsets), on=[*parts, "_bucket"], how="inner")
    w_in = (Window.partitionBy(*parts, "_bucket").orderBy(order_col, *tiebreak)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined.select(*df.columns, *[
        (F.col(f"_off_{c}") + F.sum(c).over(w_in)).alias(f"{c}{suffix}") for c in sum_cols])
    return out


def stack_columns(df: DataFrame, cols: Sequence[str], name: str = "column",
                  value: str = "value", cast: str | None = "double") -> DataFrame:
    """Long form of ``cols``: one row per input row and column (``unpivot``)."""
    ids = [c for c in df.columns if c not in cols]
    src = df.select(*ids, *[(F.col(c).cast(cast) if cast else F.col(c)).alias(c) for c in cols])
    return src.unpivot(ids, list(cols), name, value)


def zero_if_undefined(num: Column, den: Column) -> Column:
    """``num / den`` with 0/0 (and x/0) reported as 0, as classification reports do."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    out: str = "quantiles", few_groups: bool = False) -> DataFrame:
    """Exact quantiles with linear interpolation per group, without gathering a group.

    The quantile q of n sorted values is read at 0-based position
    ``h = (n - 1) q`` as ``v[floor h] + (h - floor h) (v[ceil h] - v[floor h])``.
    Values are reduced to counts per distinct value, cumulative counts come
    from the bucketed running total, and each wanted position picks the one
    distinct value whose cumulative range covers it. The positions table is
    a few rows per group, so the pick is a join against a small side. Returns
    ``by`` columns, ``n`` and an array ``out`` in the order of ``probs``;
    nulls and NaN are ignored and groups without values are absent.
    ``few_groups`` is that of ``running_totals``.
    """
    parts = list(by)
    v = F.col(value).cast("double")
    vals = df.where(v.isNotNull() & ~F.isnan(v)).select(*parts, v.alias("_v"))
    counts = vals.groupBy(*parts, "_v").agg(F.count(F.lit(1)).alias("_c"))
    cum = running_totals(counts, "_v", ["_c"], partition_cols=parts, few_groups=few_groups)
    sizes = counts.groupBy(*parts).agg(F.sum("_c").alias("n"))
    wanted = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(float(q)).alias("_q")) for i, q in enumerate(probs)])
    pos = sizes.select(*parts, "n", F.inline(wanted)).withColumn("_h", (F.col("n") - 1) * F.col("_q"))
    ranks = pos.select(*parts, "n", "_i", (F.col("_h") - F.floor("_h")).alias("_frac"),
                       F.posexplode(F.array(F.floor("_h"), F.ceil("_h"))).alias("_side", "_r"))
    joined = (cum.join(bounded_broadcast(ranks) if few_groups else ranks, on=parts, how="inner") if parts
              else attach_row(cum, ranks.groupBy().agg(F.collect_list(F.struct(*ranks.columns)).alias("_rk")))
              .select("*", F.inline("_rk")).drop("_rk"))
    picked = joined.where((F.col("_c_cum") - F.col("_c") <= F.col("_r")) & (F.col("_r") < F.col("_c_cum")))
    per = picked.groupBy(*parts, "n", "_i", "_frac").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_hi"))
    q = F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))
    return per.groupBy(*parts, "n").agg(
        F.transform(F.sort_array(F.collect_list(F.struct(F.col("_i"), q.alias("_x")))), lambda s: s["_x"]).alias(out))


def exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Exact median of each numeric column (the mean of the two middle values for an even count).

    A sketch brackets the middle of every column. A second pass counts the values
    below the bracket and each value inside it, about a hundredth of the rows, so
    little is shuffled. Should a sketch miss the middle, the column is ranked in
    full. Nulls and NaN are ignored and columns without values are left out.
    """
    number = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in cols}
    found = df.agg(*[F.percentile_approx(v, [0.495, 0.505], 1000).alias(f"_e{i}") for i, v in enumerate(number.values())],
                   *[F.count(v).alias(f"_n{i}") for i, v in enumerate(number.values())]).first()
    known = [(c, *found[f"_e{i}"], found[f"_n{i}"]) for i, c in enumerate(cols) if found[f"_n{i}"]]
    if not known:
        return {}
    # Per column: null for a value below the bracket, NaN for one above it.
    near = df.select(*[F.when(number[c] > hi, F.lit(float("nan"))).when(number[c] >= lo, number[c]).when(number[c].isNull(), F.lit(float("nan"))).alias(c)
                       for c, lo, hi, _ in known])
    counts = stack_columns(near, near.columns).where(~F.isnan("value") | F.col("value").isNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy("column").orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    size = F.create_map(*[F.lit(x) for c, _, _, n in known for x in (c, n)])[F.col("column")]
    ranked = counts.withColumn("_to", upto).withColumn("_from", F.col("_to") - F.col("_c")).where("value is not null")
    covers = lambda rank: (F.col("_from") <= rank) & (rank < F.col("_to"))
    middle = ranked.groupBy("column").agg(F.max(F.when(covers(F.floor((size - 1) / 2)), F.col("value"))).alias("lo"),
                                          F.max(F.when(covers(F.ceil((size - 1) / 2)), F.col("value"))).alias("hi"))
    medians = {r["column"]: r["lo"] + 0.5 * (r["hi"] - r["lo"]) if r["hi"] != r["lo"] else r["lo"]
               for r in middle.collect() if r["lo"] is not None and r["hi"] is not None}
    missed = [c for c, *_ in known if c not in medians]
    if missed:
        rows = exact_quantiles(stack_columns(df.select(*missed), missed), "value", [0.5], by=["column"], few_groups=True).collect()
        medians |= {r["column"]: r["quantiles"][0] for r in rows}
    return medians
