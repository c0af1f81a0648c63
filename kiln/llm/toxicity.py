"""Toxicity by a chain of linear classifiers.

The labels are predicted one after the other, first whether a text is of good
quality, then whether it is toxic. Each model sees the text's telling terms and
the probabilities of the labels before it. While training, those probabilities
come from models that did not see the row (out of fold), so later models learn
how far to trust earlier ones. Both labels are given for texts of any language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.linear import fit_logistic, sigmoid
from kiln.llm.storage import stored
from kiln.sources.tables import read_table

OVERALL = "toxic"
CATEGORIES = ("quality", OVERALL)
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)


def terms(text: str | None) -> set[str]:
    """Lower-case words, and their beginnings (marked ``*``), which inflected forms share."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words} for n in PREFIXES))


class Chain(NamedTuple):
    """A vocabulary, one weight vector for each category in order, and the last one's threshold."""

    vocabulary: dict[str, int]
    weights: tuple[np.ndarray, ...]
    threshold: float

    def probabilities(self, text: str | None) -> list[float]:
        at, earlier = [self.vocabulary[t] for t in terms(text) & self.vocabulary.keys()], []
        for w in self.weights:
            n = len(self.vocabulary)
            earlier.append(float(sigmoid(w[at].sum() + w[n:-1] @ np.array(earlier, w.dtype) + w[-1])))
        return earlier


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: int = 3) -> tuple[tuple[np.ndarray, ...], float]:
    """Weights for every column of ``labels``, and the threshold of the last.

    The threshold has the best F1 among out-of-fold predictions and lies in
    the middle of the gap below it.
    """
    fold, weights = np.arange(len(x)) % folds, []
    for y in labels.T:
        weights.append(fit_logistic(x, y))
        unseen = np.zeros((len(x), 1), x.dtype)
        for k in range(folds):
            w = fit_logistic(x[fold != k], y[fold != k])
            unseen[fold == k, 0] = sigmoid(x[fold == k] @ w[:-1] + w[-1])
        x = np.hstack([x, unseen])
    order = np.argsort(-unseen[:, 0], kind="stable")
    p, right = np.append(unseen[order, 0], 0), labels[order, -1]
    best = int(np.argmax(2 * right.cumsum() / (np.arange(1, len(right) + 1) + right.sum())))
    return tuple(weights), float(p[best] + p[best + 1]) / 2


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> DataFrame:
    """``doc_id``, ``text`` and the categories of about ``per_class`` rows of either class of ``toxic``.

    The draw depends on the id alone. Rows without that label or text are left
    out; a document with several labels counts as toxic if one says so, and as
    good if all do. ``quality`` may be null.
    """
    quality = F.min("quality") if "quality" in labels.columns else F.lit(None)
    known = labels.filter(F.col(OVERALL).isNotNull()).groupBy("doc_id").agg(
        quality.cast("int").alias("quality"), F.max(OVERALL).cast("int").alias(OVERALL))
    counts = {r[OVERALL]: r["count"] for r in known.groupBy(OVERALL).count().collect()}
    draw, wanted = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30), F.lit(False)
    for value, n in counts.items():
        wanted = wanted | ((F.col(OVERALL) == value) & (draw < per_class / n))
    return docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(known.filter(wanted)), "doc_id")


def fit_toxicity(docs: DataFrame, labels: DataFrame, size: int = 512) -> Chain | None:
    """Train on a bounded sample; none without labels of both classes.

    The vocabulary holds, for each category, the ``size`` terms whose presence
    tells most about it (chi-square), counted by Spark over the sample. A row
    without a quality label trains that step with the mean of the others.
    """
    @F.pandas_udf("array<string>")
    def list_terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(terms(t)))

    rows = stored(labelled_sample(docs, labels).select("doc_id", *CATEGORIES, list_terms("text").alias("terms")), "toxicity-sample")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum(OVERALL), F.lit(0))).first()
    if toxic in (0, total):
        return None
    vocabulary = {}
    for name in reversed(CATEGORIES):
        labelled = rows.filter(F.col(name).isNotNull())
        total, share = labelled.agg(F.count("*"), F.avg(name)).first()
        seen = labelled.select(name, F.explode("terms").alias("term")).groupBy("term").agg(
            F.count("*").alias("n"), F.sum(name).alias("k")).filter("n >= 3")
        telling = (F.col("k") - F.col("n") * F.lit(share)) ** 2 / (F.col("n") * (1 - F.col("n") / (total + 1)))
        for r in seen.orderBy(telling.desc(), "term").limit(size).collect():
            vocabulary.setdefault(r["term"], len(vocabulary))
    known = F.filter("terms", lambda t: t.isin(*vocabulary))
    sample = rows.select("doc_id", *CATEGORIES, known.alias("terms")).toPandas().sort_values("doc_id", kind="stable")
    x = np.zeros((len(sample), len(vocabulary)), np.float32)
    for i, found in enumerate(sample["terms"]):
        x[i, [vocabulary[t] for t in found]] = 1
    given = sample[list(CATEGORIES)].astype("float32")
    return Chain(vocabulary, *fit_chain(x, given.fillna(given.mean()).fillna(0.5).to_numpy()))


def score_toxicity(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """``doc_id``, a probability for each category and the verdict ``toxic``, one row per input row.

    Texts without words are not toxic. Without a trained chain every
    probability is null and no text is toxic.
    """
    fields = [f"p_{c}" for c in CATEGORIES]
    if chain is None:
        return docs.select("doc_id", *[F.lit(None).cast("double").alias(c) for c in fields], F.lit(False).alias("toxic"))

    @F.pandas_udf(", ".join(f"{c} double" for c in fields) + ", toxic boolean")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = pd.DataFrame([chain.probabilities(t) for t in texts], columns=fields)
            yield rows.assign(toxic=(rows[fields[-1]] >= chain.threshold) & texts.fillna("").str.contains(WORD).to_numpy(bool))

    return docs.select("doc_id", score("text").alias("s")).select("doc_id", "s.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Category probabilities and a verdict for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, root, "labels")))
