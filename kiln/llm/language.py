"""Hierarchical language identification with linear support vector machines.

A first set of one-versus-rest machines tells language families apart; inside
each family, one machine for every pair of languages separates the close
relatives. Texts
become relative frequencies of hashed byte trigrams, counted over the whole
text with numpy, a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.linear import sigmoid
from kiln.sources.tables import read_table

#: Languages by family. A language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ca", "ro", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
UNKNOWN = "und"
BUCKETS = 4096
#: ASCII other than letters becomes a space, so digits, marks and layout carry no weight.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_profile(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams; a vector of length one."""
    data = b" " + text.lower().encode().translate(_LETTERS_ONLY) + b" "
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    h = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
    h = h[(b[1:-1] != 32)]
    counts = np.bincount((h ^ (h >> np.uint32(15))) & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


class Machines(NamedTuple):
    """One-versus-rest linear machines over ``labels``."""

    labels: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def shares(self, x: np.ndarray) -> np.ndarray:
        margins = 3 * (x @ self.weights + self.bias)
        e = np.exp(margins - margins.max())
        return e / e.sum()


class PairMachines(NamedTuple):
    """One linear machine for each pair of ``labels``; a positive margin speaks for the first of the pair."""

    labels: tuple[str, ...]
    pairs: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def shares(self, x: np.ndarray) -> np.ndarray:
        """Each label's mean chance against the others; the best label wins the vote."""
        if len(self.labels) == 1:
            return np.ones(1)
        first = sigmoid(6 * (x @ self.weights + self.bias))
        wins = np.bincount(self.pairs.T.ravel(), np.concatenate([first, 1 - first]), len(self.labels))
        return wins / (len(self.labels) - 1)


class LanguageModel(NamedTuple):
    families: Machines
    members: dict[str, PairMachines]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(map(str.isalpha, text)) or not self.families.labels:
            return UNKNOWN, 0.0
        x = trigram_profile(text)
        share = self.families.shares(x)
        family = int(share.argmax())
        inside = self.members[self.families.labels[family]]
        within = inside.shares(x)
        return inside.labels[int(within.argmax())], float(share[family] * within.max())


def fit_machines(x: np.ndarray, y: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> Machines:
    """Squared-hinge machines for every label at once, by accelerated gradient descent."""
    labels = tuple(sorted(set(y)))
    if len(labels) < 2:
        return Machines(labels, np.zeros((x.shape[1], len(labels)), np.float32), np.zeros(len(labels), np.float32))
    sign = np.where(y[:, None] == np.array(labels)[None, :], 1, -1).astype(np.float32)
    weight = np.where(sign > 0, 0.5 / (sign > 0).sum(0), 0.5 / (sign < 0).sum(0)).astype(np.float32)
    center = x.mean(0)
    z = np.hstack([x - center, np.ones((len(x), 1), np.float32)])
    w = np.zeros((z.shape[1], len(labels)), np.float32)
    ahead, step = w, np.float32(0.25)
    for t in range(steps):
        slack = np.maximum(0, 1 - sign * (z @ ahead))
        grad = -2 * z.T @ (weight * sign * slack) + penalty * ahead
        new = ahead - step * grad
        ahead = new + np.float32(t / (t + 3)) * (new - w)
        w = new
    return Machines(labels, w[:-1], w[-1] - center @ w[:-1])


def fit_pairs(x: np.ndarray, y: np.ndarray) -> PairMachines:
    """A machine for each pair of labels, trained on the rows of these two alone."""
    labels = tuple(sorted(set(y)))
    pairs = list(combinations(range(len(labels)), 2))
    weights, bias = np.zeros((x.shape[1], len(pairs)), np.float32), np.zeros(len(pairs), np.float32)
    for k, (a, b) in enumerate(pairs):
        rows = (y == labels[a]) | (y == labels[b])
        machine = fit_machines(x[rows], y[rows])
        weights[:, k], bias[k] = machine.weights[:, 0], machine.bias[0]
    return PairMachines(labels, np.array(pairs, int).reshape(-1, 2), weights, bias)


def fit_language_model(docs: DataFrame, per_language: int = 600) -> LanguageModel:
    """Learn from the labelled rows of ``docs`` (``doc_id``, ``text``, ``lang``).

    At most about ``per_language`` rows of each language are used, chosen by a
    hash of the id; more do not improve a linear machine over 4,096 buckets. So
    the training set is a few dozen megabytes at any corpus size. Rows without
    letters or without a label are left out. No rows give a model that answers
    ``und``.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(Machines((), np.zeros((BUCKETS, 0)), np.zeros(0)), {})
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.lit(False)
    for lang, n in counts.items():
        wanted = wanted | ((F.col("lang") == lang) & (draw < per_language / n))

    @F.pandas_udf("binary")
    def profile(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: trigram_profile(t).tobytes())

    rows = labelled.filter(wanted).select("doc_id", "lang", profile("text").alias("x")).toPandas().sort_values("doc_id")
    x = np.stack([np.frombuffer(v, np.float32) for v in rows["x"]])
    lang = rows["lang"].to_numpy(str)
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
    family = np.array([family_of.get(v, v) for v in lang])
    return LanguageModel(fit_machines(x, family), {f: fit_pairs(x[family == f], lang[family == f]) for f in set(family)})


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for every whole text."""
    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])
    return predict(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document.

    A quarter of the documents, by a checksum of the id, is held out of
    training, so that accuracy can be measured on it.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = fit_language_model(docs.select("doc_id", "text", "lang").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")))
