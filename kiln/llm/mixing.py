"""Mixing sources to target weights, in blocks of equal size.

The mix is apportioned in whole blocks of words by highest quotients
(Sainte-Lague): first among the sources by their target weights, then among
each source's shards by their sizes. A shard deals its documents in a seeded
order and gives as many blocks as its quota says, going round at most twice.
Only the last document of a round can be cut.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.storage import stored
from kiln.sources.tables import read_table

BLOCK_WORDS = 64
SHARD_WORDS = 5_000_000
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: The mix holds this share of all words, and no source more than ``MAX_REPEATS`` times its size.
MIX_SHARE = 1.5
MAX_REPEATS = 2


def fill_targets(size: np.ndarray, weight: np.ndarray, total: float, repeats: float = MAX_REPEATS) -> np.ndarray:
    """Share ``total`` by weight; what exceeds a source's ceiling goes to the others by weight."""
    ceiling, target = repeats * size.astype(float), np.zeros(len(size))
    open_ = ceiling > 0
    while open_.any():
        share = (total - target[~open_].sum()) * weight / weight[open_].sum()
        full = open_ & (share >= ceiling)
        if not full.any():
            target[open_] = share[open_]
            break
        target[full] = ceiling[full]
        open_ &= ~full
    return target


def apportion(weight: np.ndarray, seats: int, ceiling: np.ndarray) -> np.ndarray:
    """Whole seats by the highest quotients ``weight / (2 n + 1)``, none above its ceiling.

    The seats that all quotients above some bar win are found by bisection on
    the bar; the few that remain are dealt one by one. Ties go to the earlier row.
    """
    ceiling = np.where(weight > 0, ceiling, 0).astype(np.int64)
    seats = min(int(seats), int(ceiling.sum()))
    won = lambda bar: np.minimum(ceiling, np.floor(weight / bar / 2 + 0.5).astype(np.int64))
    if seats <= 0:
        return np.zeros(len(weight), np.int64)
    low, high = weight[weight > 0].min() / (2.0 * seats + 2) / 2, 2 * weight.max() + 1.0
    for _ in range(100):
        bar = (low + high) / 2
        low, high = (bar, high) if won(bar).sum() > seats else (low, bar)
    quota = won(high)
    for _ in range(seats - int(quota.sum())):
        quotient = np.where(quota < ceiling, weight / (2 * quota + 1), -1)
        quota[int(quotient.argmax())] += 1
    return quota


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE,
                  block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 7) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``source``, ``size`` in words): ``source_size``, ``target``, ``taken``.

    Sources are weighted in code-point order, null last. ``taken`` counts the
    words the mix takes from the row, repeats included: up to two whole rounds,
    or a first part of the text where the quota ends. Rows without words give
    none, and are answered without being dealt, however many there are. Repeated
    rows are mixed like any others.

    Only ids, sources and sizes are shuffled. A source has one shard for every
    ``shard_words``, so a source with a third of all rows is dealt by as many
    tasks as it needs. The table of sources must fit one task.
    """
    docs, key = docs.select("doc_id", "source", "size"), ["source", "shard"]
    total = docs.groupBy("source").agg(F.sum("size").alias("source_size"))

    def source_quotas(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(last=rows["source"].isna(), by=rows["source"].fillna("").map(lambda s: s.encode()))
        rows = rows.sort_values(["last", "by"]).reset_index(drop=True)
        size = rows["source_size"].to_numpy(np.int64)
        weight = np.resize(np.array(weights, float), len(rows))
        target = fill_targets(size, weight, share * size.sum())
        blocks = apportion(target, round(target.sum() / block_words), np.ceil(MAX_REPEATS * size / block_words))
        return rows[["source", "source_size"]].assign(target=target, blocks=blocks)

    sources = stored(total.withColumn("mix", F.lit(0)).groupBy("mix").applyInPandas(
        source_quotas, "source string, source_size long, target double, blocks long"), "source-quotas")
    dealt = docs.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    wordless = dealt.filter("size = 0").select("doc_id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"))
    deal = F.xxhash64(F.lit(seed), "doc_id", "size")
    dealt = dealt.filter("size > 0").withColumn("shard", F.pmod(deal, F.ceil(F.col("source_size") / shard_words) + F.lit(1)))

    def shard_quotas(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard").reset_index(drop=True)
        size = rows["shard_size"].to_numpy(np.int64)
        quota = apportion(size.astype(float), rows["blocks"].iloc[0], np.ceil(MAX_REPEATS * size / block_words))
        return rows[["source", "shard", "shard_size"]].assign(words=np.minimum(quota * block_words, MAX_REPEATS * size))

    shards = dealt.groupBy(*key, "blocks").agg(F.sum("size").alias("shard_size")).groupBy("source").applyInPandas(
        shard_quotas, "source string, shard long, shard_size long, words long")
    shards = shards.select(F.col("source").alias("s"), F.col("shard").alias("k"), "shard_size", "words")
    order = Window.partitionBy(*key).orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = dealt.withColumn("start", end - F.col("size")).join(
        shards, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("k")))
    rounds = F.floor(F.try_divide(F.col("words"), F.col("shard_size")))
    rest = F.col("words") - rounds * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    taken = (rounds * F.col("size") + part).cast("long")
    return placed.select("doc_id", "size", "source_size", "target", taken.alias("taken")).union(wordless)


def count_words(text) -> F.Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def first_words(text: str, n: str) -> F.Column:
    """The text up to its ``n``-th word, spacing kept."""
    parts = F.split(F.ltrim(F.col(text), F.lit(" \t\n\x0b\f\r")), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return F.rtrim(F.array_join(F.slice(parts, F.lit(1), F.col(n).cast("int")), ""), F.lit(" \t\n\x0b\f\r"))


def build_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as the mix takes them, the last round's rest cut after a word.

    All columns stay, and ``n_chars`` is counted anew where a text is cut. Rows
    that the mix takes nothing from, such as texts without words, are absent.
    Rows with equal id and text are taken equally often.
    """
    key = F.xxhash64("doc_id", "text")
    sizes = stored(docs.select(key.alias("doc_id"), "source", count_words(F.col("text")).alias("size")), "document-sizes")
    taken = mix_documents(sizes).filter("taken > 0").groupBy(F.col("doc_id").alias("mix_key")).agg(
        F.max(F.struct("taken", "size")).alias("mix"))
    rows = docs.select(F.struct("*").alias("row"), "text", key.alias("mix_key")).join(taken, "mix_key").select(
        "row", "text", F.floor(F.col("mix.taken") / F.col("mix.size")).cast("int").alias("whole"), (F.col("mix.taken") % F.col("mix.size")).alias("rest"))
    texts = F.concat(F.array_repeat("text", F.col("whole")), F.when(F.col("rest") > 0, F.array(first_words("text", "rest"))).otherwise(F.array().cast("array<string>")))
    dealt = rows.select("row", F.explode(texts).alias("mixed"))
    changed = {"text": F.col("mixed"), "n_chars": F.length("mixed").cast("long")}
    return dealt.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    docs = read_table(spark, root, "documents")
    sizes = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "document-sizes")
    return mix_documents(sizes)
