"""Document quality from its lines, by a linear-chain conditional random field.

Each line is good or bad. What speaks for either is the line's own make-up, that
of its two neighbours, and the label of the line before. The forward-backward
pass gives each line's probability to be good in view of the whole document;
their mean, weighted by length, is mapped to a probability that the document is
good.

Only whole documents are labelled. In a good one every line counts as good. In
a bad one at least one line is bad, and the field itself finds out which: it is
trained to give the labelling without bad lines a low probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.linear import fit_logistic, sigmoid
from kiln.sources.tables import read_table

#: Kinds of characters whose shares describe a line: capitals, digits, symbols, marks, white space.
CHARACTER_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>{}[]\\^~=_@+/", ".,;:!?'\"()-", " \t\r\v\f")
OWN = 11
#: Own features, those of both neighbours, whether there is a line before and after, and a constant.
WIDTH = 3 * OWN + 3
#: A document without words is as likely good as this.
EMPTY_SCORE = 0.0

_KIND = np.zeros((len(CHARACTER_KINDS), 256), bool)
for _i, _chars in enumerate(CHARACTER_KINDS):
    _KIND[_i, list(_chars.encode())] = True


def describe_lines(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line that has words, its neighbours' included, and the lines' lengths in bytes."""
    lines = [line for line in (text or "").encode().split(b"\n") if line and not line.isspace()]
    own, size, seen = np.zeros((len(lines), OWN), np.float32), np.array([len(line) for line in lines], float), set()
    for i, line in enumerate(lines):
        kinds = np.bincount(np.frombuffer(line, np.uint8), minlength=256)
        shares = np.sqrt(_KIND @ kinds / len(line))
        words = line.split()
        own[i] = (*shares, np.log(len(words)) / 4, min(2.0, np.log(len(line) / len(words)) / 2),
                  np.sqrt(sum(map(eq, words, words[1:])) / len(words)), len(set(words)) / len(words),
                  words[-1][-1:] in (b".", b"!", b"?"), line in seen)
        seen.add(line)
    x = np.zeros((len(lines), WIDTH), np.float32)
    x[:, :OWN], x[1:, OWN:2 * OWN], x[:-1, 2 * OWN:3 * OWN] = own, own[:-1], own[1:]
    x[1:, -3], x[:-1, -2], x[:, -1] = 1, 1, 1
    return x, size


def _pass_on(before: np.ndarray, same: float) -> np.ndarray:
    """What a line's log-odds say about its neighbour, if equal labels add ``same``."""
    return np.logaddexp(before + same, 0) - np.logaddexp(before, same)


class Chains(NamedTuple):
    """Forward-backward results of many documents: places by documents, longest document first."""

    good: np.ndarray
    all_good: np.ndarray
    equal: np.ndarray


def infer(odds: np.ndarray, lines: np.ndarray, same: float) -> Chains:
    """Each line's probability to be good, and per document that of no bad line and the expected number of equal neighbours.

    ``odds`` (places, documents) holds the lines' own log-odds. ``lines`` counts
    each document's lines and must not increase. Later places stay 0.
    """
    places, n = odds.shape
    active = [int((lines > t).sum()) for t in range(places)] + [0]
    ahead, behind, norm = odds.copy(), np.zeros_like(odds), np.zeros(n)
    for t in range(1, places):
        k, before = active[t], ahead[t - 1, :active[t]]
        ahead[t, :k] += _pass_on(before, same)
        norm[:k] += np.logaddexp(before, same)
    equal = np.zeros(n)
    for t in range(places - 1, 0, -1):
        k = active[t]
        after, before = odds[t, :k] + behind[t, :k], ahead[t - 1, :k]
        behind[t - 1, :k] = _pass_on(after, same)
        equal[:k] += sigmoid(np.logaddexp(before + after, 0) + same - np.logaddexp(before, after))
    last = ahead[lines - 1, np.arange(n)]
    inside = np.arange(places)[:, None] < lines
    all_good = odds.sum(0) + same * (lines - 1) - norm - np.logaddexp(last, 0)
    return Chains(sigmoid(ahead + behind) * inside, np.exp(np.minimum(all_good, 0)), equal)


class LineModel(NamedTuple):
    """Weights of the line features, what equal neighbours add, and slope and offset of the document score."""

    weights: np.ndarray
    same: float
    slope: float
    offset: float

    def good_lines(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Probability to be good, and length, of each line that has words."""
        x, size = describe_lines(text)
        return infer((x @ self.weights)[:, None], np.array([len(x)]), self.same).good[:, 0] if len(x) else size, size

    def score(self, text: str | None) -> float:
        """Probability that a document is good."""
        good, size = self.good_lines(text)
        return float(sigmoid(self.slope * (good @ size / size.sum()) + self.offset)) if len(size) else EMPTY_SCORE


def fit_field(x: np.ndarray, lines: np.ndarray, good: np.ndarray, steps: int = 600, rate: float = 0.05,
              penalty: float = 1e-4) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights and ``same`` that make good documents all good and others not, and each line's probability then.

    ``x`` holds the features of all lines, document after document, those with
    most lines first. Steps of the size ``rate`` follow the gradient's running
    mean over its running spread (Adam).
    """
    document = np.repeat(np.arange(len(lines)), lines)
    place = np.arange(len(x)) - (np.cumsum(lines) - lines)[document]
    odds, theta = np.zeros((lines[0], len(lines))), np.zeros(x.shape[1] + 1)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 2):
        odds[place, document] = x @ theta[:-1]
        found = infer(odds, lines, theta[-1])
        line_good = found.good[place, document]
        if t > steps:
            return theta[:-1], float(theta[-1]), line_good
        pull = np.where(good, 1, -found.all_good / np.maximum(1 - found.all_good, 0.02)) / len(lines)
        grad = np.append((pull[document] * (1 - line_good)) @ x, pull @ (lines - 1 - found.equal)) - penalty * theta
        mean, spread = 0.9 * mean + 0.1 * grad, 0.99 * spread + 0.01 * grad**2
        theta += rate * mean / (1 - 0.9**t) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-9)


def fit_line_model(texts: list[str], good: np.ndarray) -> LineModel:
    """Train on labelled documents that have words, at least one good and one bad."""
    told = [describe_lines(t) for t in texts]
    order = sorted(range(len(told)), key=lambda i: -len(told[i][1]))
    good, lines = np.asarray(good, bool)[order], np.array([len(told[i][1]) for i in order])
    weights, same, line_good = fit_field(np.concatenate([told[i][0] for i in order]), lines, good)
    size, first = np.concatenate([told[i][1] for i in order]), np.cumsum(lines) - lines
    share = np.add.reduceat(size * line_good, first) / np.add.reduceat(size, first)
    slope, offset = fit_logistic(share[:, None], good.astype(float), steps=2000, penalty=1e-5)
    return LineModel(weights, same, float(slope), float(offset))


def train_on_documents(docs: DataFrame, labels: DataFrame, sample_docs: int = 4000, max_lines: int = 100) -> LineModel:
    """Learn from about ``sample_docs`` labelled documents of at most ``max_lines`` lines, chosen by a hash of the id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 for good). Of several labels of a document the lowest holds.
    Rows without a label, an id or words are left out. Labels of one kind only
    give every document the same score, no labels one half.
    """
    known = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    n, good = known.agg(F.count("*"), F.avg("quality")).first()
    if not n or good in (0, 1):
        return LineModel(np.zeros(WIDTH), 0.0, 0.0, 0.0 if not n else 8.0 * good - 4.0)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    short = F.col("text").rlike(r"[^\x20\x09-\x0D]") & (F.regexp_count("text", F.lit("\n")) < max_lines)
    chosen = known.filter(draw < sample_docs / n)
    rows = docs.select("doc_id", "text").filter(draw < sample_docs / n).filter(short).join(F.broadcast(chosen), "doc_id")
    rows = rows.dropDuplicates().toPandas().sort_values(["doc_id", "text"])
    if rows["quality"].nunique() < 2:
        return LineModel(np.zeros(WIDTH), 0.0, 0.0, 8.0 * good - 4.0)
    return fit_line_model(rows["text"].tolist(), rows["quality"].to_numpy())


def score_quality(text: Column, model: LineModel) -> Column:
    """Probability that a text is good, from the whole text. Null texts and texts without words score 0."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.score).astype(float)
    return score(text)


def label_lines(text: Column, model: LineModel) -> Column:
    """Probability to be good of each line that has words, in order."""
    @F.pandas_udf("array<double>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: model.good_lines(t)[0].tolist())
    return label(text)


def document_scores(spark: SparkSession, root: str, good_from: float = 0.7) -> DataFrame:
    """Quality score of every document, and whether it counts as good.

    A quarter of the documents, by a checksum of the id, is held out of
    training, so that accuracy can be measured on it.
    """
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = train_on_documents(docs.filter(~held_out), labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score_quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= good_from).cast("int"))
