"""Exact top-k inner products by sorted lists without random access.

Each dimension of a block of vectors is a list sorted by value. A query reads
all lists from their best end, a stretch at a time, and keeps a lower and an
upper bound on every vector's score. It stops when no outsider's upper bound
reaches the k-th best lower bound; only the vectors left get final scores.

Queries and candidates meet in blocks of bounded size, so a task holds two
blocks whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.storage import stored
from kiln.sources.tables import read_table

QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192


def as_integers(vector: str, scale: int = 256) -> F.Column:
    """``floor(scale * x)`` of every component; null if any is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def read_lists(vectors: np.ndarray, lists: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """Bounds on each component after ``depth`` entries of every list were read from either end.

    A component that was read is known. One that was not lies beyond the last
    entry read, and not beyond the list's other end. Returned are upper and
    lower bounds for readers from the high end, then for readers from the low end.
    """
    high, low = lists[-depth], lists[depth - 1]
    return (np.maximum(vectors, high), np.where(vectors >= high, vectors, lists[0]),
            np.minimum(vectors, low), np.where(vectors <= low, vectors, lists[-1]))


def aggregate_lists(vectors: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query, the rows that can be among its ``k`` best, all ties included.

    A query reads a dimension's list from the end that its own sign prefers.
    All open queries read on together, each stretch as long as all before it,
    and a query stops when few rows can still qualify. Sums stay exact below 2**53.
    """
    n, lists = len(vectors), np.sort(vectors, axis=0)
    up, down, open_ = np.maximum(queries, 0), np.minimum(queries, 0), np.arange(len(queries))
    depth = max(1, n // 4)
    while len(open_):
        high, high_low, low, low_high = read_lists(vectors, lists, depth)
        lower = up[open_] @ high_low.T + down[open_] @ low_high.T
        bar = np.partition(lower, n - k, axis=1)[:, n - k] if k < n else lower.min(1)
        possible = up[open_] @ high.T + down[open_] @ low.T >= bar[:, None]
        done = (possible.sum(1) <= max(4 * k, n // 16)) | (depth == n)
        yield from ((int(open_[i]), np.flatnonzero(possible[i])) for i in np.flatnonzero(done))
        open_, depth = open_[~done], min(n, 2 * depth)


def best_in_block(queries: pd.DataFrame, block: pd.DataFrame, k: int, together: int = 256) -> pd.DataFrame:
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
    if len(queries) and len(block):
        ids, vectors = block["vec_id"].to_numpy(), np.stack(block["v"])
        asked, known = queries["vec_id"].to_numpy(), vectors.astype(float)
        for start in range(0, len(asked), together):
            part = np.stack(queries["v"].iloc[start:start + together])
            for i, rows in aggregate_lists(known, part.astype(float), min(k + 1, len(ids))):
                rows = rows[ids[rows] != asked[start + i]]
                score = vectors[rows] @ part[i]
                top = np.lexsort((ids[rows], -score))[:k]
                found.append(pd.DataFrame({"query_id": asked[start + i], "vec_id": ids[rows][top], "score": score[top]}))
    return pd.concat(found)


def top_products(vectors: DataFrame, is_query: F.Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of each query's ``k`` best other rows.

    ``vectors`` has ``vec_id`` and ``v``, an array of integers. Only vectors of
    one length have a product, so a query's partners are those of its length.
    Ties go to the smaller id. Rows without an id or vector take no part, and
    of repeated ids one row does. Fewer than ``k`` others are all returned.
    """
    rows = stored(vectors.filter("vec_id is not null and v is not null").groupBy("vec_id").agg(F.min("v").alias("v")), "vectors")
    n, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    across, down = -(-n // VECTOR_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1
    rows = rows.withColumn("size", F.size("v"))
    spread = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    queries = rows.filter(is_query).select("vec_id", "v", "size", spread(down).cast("int").alias("q"), every(across).alias("b"))
    blocks = rows.select("vec_id", "v", "size", spread(across).cast("int").alias("b"), every(down).alias("q"))
    found = queries.groupBy("q", "b", "size").cogroup(blocks.groupBy("q", "b", "size")).applyInPandas(
        lambda a, b: best_in_block(a, b, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners of every fiftieth embedding, by integer inner product."""
    rows = read_table(spark, root, "embeddings")
    return top_products(rows.select("vec_id", as_integers("embedding").alias("v")), F.col("vec_id") % 50 == 0)
