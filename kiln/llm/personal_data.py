"""Personal data in texts: fixed patterns, and boosted trees over further candidates.

E-mail addresses, IP addresses, payment cards and phone numbers that match a
strict pattern are always found. Looser generators then propose more spans,
which may overlap: parts of longer digit runs, numbers without a plus sign,
addresses with a written-out "at". Boosted trees score each proposal by its
format and context, and a threshold per kind, set on held-out rows for
precision, selects the spans that are added.

The trees need no hand-made labels. They learn from strict finds in a sample
of the corpus, from the same finds in looser notation, and from corrupted
copies of them (a wrong check digit, a part above 255, too few digits).
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.boosting import BoostedTrees, fit_trees
from kiln.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WRITTEN_AT = re.compile(r"[\[({](?:at|@)[\])}]", re.I)
WRITTEN_DOMAIN = re.compile(r" ?[\[({](?:at|@)[\])}] ?[A-Za-z0-9-]+(?: ?(?:\.|[\[({]dot[\])}]) ?[A-Za-z0-9-]+)+", re.I)
DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ ().-]{1,3}[0-9]++)*+")
GROUP = re.compile(r"[0-9]+")
HINTS = re.compile(r"mail|e-mail|\bip\b|host|card|visa|carte|karte|tarjeta|phone|\btel|call|fax|mobil", re.I)
CONTEXT = 24

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(GROUP.findall(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ back over the local part, so that a long word without @ costs nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            yield start, m.end()
            end = m.end()
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` in code points, kinds numbered as in ``KINDS``, by start and kind."""
    found = [(0, *s) for s in _emails(text)]
    if GROUP.search(text):
        found += [(1, *m.span()) for m in IP.finditer(text)
                  if all(len(p := x.lstrip("0")) <= 3 and int(p or 0) <= 255 for x in m[0].split("."))]
        found += [(2, *m.span()) for m in CARD.finditer(text)
                  if m.end() - m.start() <= 37 and 14 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], s[0]))


def candidates(text: str) -> Iterator[Span]:
    """Proposals of all kinds; they may overlap each other and strict finds."""
    for at in WRITTEN_AT.finditer(text):
        start = at.start() - (text[at.start() - 1:at.start()] == " ")
        stop = start
        while start > 0 and text[start - 1] in LOCAL:
            start -= 1
        if start < stop and (m := WRITTEN_DOMAIN.match(text, stop)):
            yield (0, start, m.end())
    for run in DIGIT_GROUPS.finditer(text):
        groups = [m.span() for m in GROUP.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            n = 0
            for j in range(i, len(groups)):
                end = groups[j][1]
                n += end - groups[j][0]
                if n > 19:
                    break
                if j == i + 3 and text[start:end].count(".") == 3:
                    yield (1, start, end)
                if n >= 14:
                    yield (2, start, end)
                if 10 <= n <= 15:
                    yield (3, start - (text[start - 1:start] in ("+", "(")), end)


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposal."""
    kind, start, end = span
    body, digits = text[start:end], digits_of(text[start:end])
    groups = GROUP.findall(body)
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    return [
        *(float(kind == k) for k in range(len(KINDS))), len(digits), len(groups), max(map(len, groups), default=0),
        float(kind == 2 and luhn(digits)), float(kind == 1 and all(len(g) <= 3 and int(g) <= 255 for g in groups)),
        float(body[:1] == "+"), float("(" in body), len({c for c in body if c in " .-"}),
        float(before[-1:].isalnum()), float(after[:1].isalnum()),
        float(bool(re.search(r"[0-9][ .-]?$", before))), float(bool(re.match(r"[ .-]?[0-9]", after))),
        len(GROUP.findall(before + after)), float(bool(HINTS.search(before))),
    ]


class SpanModel(NamedTuple):
    """Trees over ``features`` and the least probability to accept, by kind."""

    trees: BoostedTrees | None
    thresholds: tuple[float, ...]

    def more_spans(self, text: str, strict: list[Span]) -> list[Span]:
        """Accepted proposals, best first, that overlap neither a strict find nor each other.

        Proposals are scored a few thousand at a time, and only the accepted
        ones are kept, so a text full of digits takes no more memory.
        """
        if not self.trees:
            return []
        taken, good, chosen, seen = Taken(strict), [], [], 0
        proposed = (c for c in candidates(text) if taken.free(c[1], c[2]))
        while some := list(islice(proposed, 4096)):
            score = self.trees.probability(np.array([features(text, c) for c in some]))
            good += [(-s, i, c) for i, (s, c) in enumerate(zip(score.tolist(), some, strict=True), seen) if s >= self.thresholds[c[0]]]
            seen += len(some)
        for _, _, span in sorted(good):
            if taken.free(span[1], span[2]):
                chosen.append(span)
                taken.add(span[1], span[2])
        return chosen


class Taken:
    """Stretches of a text that are spoken for, kept apart and in order."""

    def __init__(self, spans: list[Span]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted((s, e) for _, s, e in spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def free(self, start: int, end: int) -> bool:
        i = bisect_left(self.starts, end) - 1
        return i < 0 or self.ends[i] <= start

    def add(self, start: int, end: int) -> None:
        """Take a free stretch."""
        i = bisect_left(self.starts, start)
        self.starts.insert(i, start)
        self.ends.insert(i, end)


def _variants(kind: int, body: str, draw: random.Random) -> Iterator[tuple[str, int]]:
    """The find itself, looser notations of it (1) and corrupted copies (0)."""
    yield body, 1
    digit = lambda m: str((int(m[0]) + draw.randint(1, 9)) % 10)
    if kind == 0:
        written = body.replace("@", draw.choice([" (at) ", "[at]"]))
        yield written, 1
        yield re.sub("[0-9]", "", written), 1
        yield body.partition("@")[0] + "(at)", 0
    elif kind == 1:
        yield re.sub(r"^[0-9]+", str(draw.randint(256, 999)), body), 0
        yield body + f".{draw.randint(0, 99)}", 0
    elif kind == 2:
        yield f"{draw.randint(1, 2030)} {body}", 0
        for wrong in (body[:-1] + re.sub("[0-9]", digit, body[-1]), re.sub("[0-9]", digit, body[:3]) + body[3:],
                      "".join(draw.choice("0123456789") for _ in range(draw.randint(14, 19)))):
            if not luhn(digits_of(wrong)):
                yield wrong, 0
    else:
        yield re.sub(r"^\+[0-9]{1,3} ?", "", body), 1
        yield draw.choice(" -.").join("0" + digits_of(body)[-9:]), 1
        yield " ".join(str(draw.randint(0, 99)) for _ in range(draw.randint(5, 12))), 0
        yield "".join(draw.choice("0123456789") for _ in range(draw.randint(10, 15))), 0
        yield "-".join(str(draw.randint(1, 9999)) for _ in range(5)), 0


def training_rows(text: str) -> Iterator[tuple[list[float], int, int]]:
    """Features, label and kind of the proposals around each strict find and its variants."""
    for kind, start, end in strict_spans(text):
        draw = random.Random(f"{text[start:end]}:{start}")
        for body, label in _variants(kind, text[start:end], draw):
            near = text[max(0, start - 2 * CONTEXT):start] + body + text[end:end + 2 * CONTEXT]
            left = min(start, 2 * CONTEXT)
            whole = (kind, left, left + len(body))
            proposed = {c for c in candidates(near) if c[1] < whole[2] and left < c[2]} | ({whole} if label else set())
            right = {whole} if label else {s for s in proposed if near[s[1]:s[2]] == text[start:end] and s[0] == kind}
            for c in proposed:
                yield features(near, c), int(c in right), c[0]


def fit_span_model(docs: DataFrame, sample_docs: int = 4000, precision: float = 0.99) -> SpanModel:
    """Train on strict finds in at most about ``sample_docs`` texts that hold an @ or a long number.

    A text counts once, however many rows repeat it.

    A threshold is the lowest that keeps ``precision`` among the held-out third
    of the proposals, and never below one half. A corpus without finds gives a
    model that adds nothing.
    """
    likely = docs.select("text").filter(F.col("text").rlike(r"@[A-Za-z0-9]|[0-9][0-9 ().-]{6,}[0-9]"))
    n = likely.count()
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)

    @F.pandas_udf("array<struct<x: array<double>, y: int, kind: int>>")
    def rows(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"x": x, "y": y, "kind": k} for x, y, k in training_rows(t)])

    found = (likely.filter(draw < sample_docs / max(n, 1)).distinct().select(F.explode(rows("text")).alias("r"))
             .select("r.*").toPandas())
    if found.empty or found["y"].nunique() < 2:
        return SpanModel(None, (1.0,) * len(KINDS))
    found = found.assign(key=found["x"].map(tuple)).sort_values(["key", "y", "kind"]).reset_index(drop=True)
    x, y, kind = np.stack(found["x"]), found["y"].to_numpy(), found["kind"].to_numpy()
    held = np.random.default_rng(0).random(len(x)) < 1 / 3
    trees = fit_trees(x[~held], y[~held])
    score, thresholds = trees.probability(x[held]), []
    for k in range(len(KINDS)):
        s, right = score[kind[held] == k], y[held][kind[held] == k]
        order = np.argsort(-s, kind="stable")
        good = np.flatnonzero(np.cumsum(right[order]) >= precision * np.arange(1, len(order) + 1))
        thresholds.append(max(0.5, float(s[order][good[-1]])) if len(good) else 1.0)
    return SpanModel(trees, tuple(thresholds))


def join_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans, key=lambda s: (s[1], s[0])))


def find_spans(text: Column, model: SpanModel) -> Column:
    """Struct of ``strict`` and ``spans``: finds as ``kind:start:end``, comma-joined. A null text has none."""
    @F.pandas_udf("strict string, spans string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for t in texts:
                strict = strict_spans(t or "")
                out.append((join_spans(strict), join_spans(strict + model.more_spans(t or "", strict))))
            yield pd.DataFrame(out, columns=["strict", "spans"])
    return find(text)


def redact(text: str, model: SpanModel) -> str:
    """Replace each find by its kind in angle brackets; overlapping finds become one."""
    strict, out, end = strict_spans(text), [], 0
    for kind, start, stop in sorted(strict + model.more_spans(text, strict), key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"<{KINDS[kind].upper()}>"]
        end = max(end, stop)
    return "".join(out) + text[end:]


def redact_column(text: Column, model: SpanModel) -> Column:
    """Texts without their personal data; null stays null."""
    @F.pandas_udf("string")
    def cover(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: None if t is None else redact(t, model))
    return cover(text)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts of strict finds by kind and all spans, for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = docs.select("doc_id", find_spans(F.col("text"), fit_span_model(docs)).alias("f"))
    count = lambda kind: F.regexp_count("f.strict", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(F.col("f.strict"), 256).alias("base_sha256"),
                        F.col("f.spans").alias("spans"))
