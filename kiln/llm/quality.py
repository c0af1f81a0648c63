"""Rule-based document quality: one projection of counts and ratios.

A table of thresholds (``RULES``) is compiled into Spark expressions over
length, symbol, stop-word and line measures. No user function runs: the whole
assessment is a chain of projections over one scan, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import read_table

SPACE = " \t\n\x0b\f\r"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish, and the codes of these languages.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich",
    "und", "von", "zu",
    "au", "avec", "ce", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui",
    "sur", "un", "une",
    "al", "con", "del", "el", "los", "las", "no", "para", "por", "se", "su", "y",
)


class Rule(NamedTuple):
    """A document passes when ``low <= measure <= high``; a missing bound is open.

    ``measure`` is a SQL expression over the measures of ``measure_text``. A
    null measure (a ratio over nothing) passes: the length rule decides there.
    """

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: Rules every document must meet, in any language.
BASE_RULES = (
    Rule("words", "n_words", low=10),
    Rule("repeated_words", "try_divide(100 * n_repeat_words, n_words)", high=20),
)

#: Further rules; their limits lie far from ordinary prose. The share of stop
#: words says little about a short text, so it counts from 50 words on, and
#: nothing about a language or script the list does not cover.
RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", low=2, high=20),
    Rule("symbols", "try_divide(n_symbols, n_words)", high=0.3),
    Rule("shouting", "try_divide(n_exclamations, n_words)", high=0.3),
    Rule("stop_words", "if(n_words >= 50 and stop_words_apply, n_stop_words / n_words, null)", low=0.02),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", high=0.5),
)


def _verdict(rule: Rule) -> Column:
    value = F.expr(rule.measure)
    ok = F.lit(True)
    if rule.low is not None:
        ok = ok & (value >= F.lit(rule.low))
    if rule.high is not None:
        ok = ok & (value <= F.lit(rule.high))
    return F.coalesce(ok, F.lit(True))


def _stop_words_apply(docs: DataFrame, text: str) -> Column:
    """Whether the list covers a text: by its ``lang``, where given, and by Latin letters.

    Letters are only counted in texts with few stop words; the others pass anyway.
    """
    value = F.coalesce(F.col("row")[text], F.lit(""))
    count = lambda others: F.length(F.regexp_replace(value, others, ""))
    latin = F.when(F.col("n_stop_words") < 0.02 * F.col("n_words"), 2 * count(r"[^\p{IsLatin}]+") >= count(r"[^\p{L}]+")).otherwise(True)
    if "lang" not in docs.columns:
        return latin
    code = F.lower(F.regexp_extract(F.col("row")["lang"], "^[A-Za-z]+", 0))
    return F.coalesce(code.isin("", "und", *STOP_WORD_LANGUAGES), F.lit(True)) & latin


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Keep each row whole as ``row`` and add the measures the rules use.

    Words are runs of characters other than ASCII white space. A null text has
    no words and no lines. ``n_repeat_words`` counts the words that lie in a
    window of five words found at least twice in the text, first find included.

    Windows are compared by 64-bit hashes. Only texts that hold a repeated
    window pay for sorting them; every step is linear or n log n in the text.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    df = docs.select(F.struct("*").alias("row"), value.alias("t"))
    df = df.select("row", "t",
                   F.filter(F.split(F.btrim("t", F.lit(SPACE)), r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
                   F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])
    df = df.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("t", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("t", "[^!]+", "")).cast("long").alias("n_exclamations"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > WINDOW, F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), window))
        .otherwise(F.array().cast("array<bigint>")).alias("hashes"))
    kept = [c for c in df.columns if c != "hashes"]
    df = df.select(*kept, F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.sort_array(
        F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("sorted"))
    again = lambda x, i: F.coalesce((F.get("sorted", i - 1)["h"] == x["h"]), F.lit(False)) | F.coalesce(
        F.get("sorted", i + 1)["h"] == x["h"], F.lit(False))
    df = df.select(*kept, F.sort_array(F.transform(F.filter("sorted", again), lambda x: x["i"])).alias("starts"))
    fresh = F.transform("starts", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - p, F.lit(WINDOW))))
    return df.select(*kept, _stop_words_apply(docs, text).alias("stop_words_apply"), F.coalesce(F.aggregate(fresh, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"))


def assess(docs: DataFrame, text: str = "text", base: Sequence[Rule] = BASE_RULES,
           rules: Sequence[Rule] = RULES) -> DataFrame:
    """``row`` (the input row), the measures, ``base_failed``, ``failed`` and ``kept``.

    ``failed`` lists the names of the broken rules. Rows are judged one by one:
    repeated rows get equal verdicts and an empty table gives an empty result.
    """
    df = measure_text(docs, text)
    broken = F.filter(F.array(*[F.when(~_verdict(r), F.lit(r.name)) for r in (*base, *rules)]), lambda x: x.isNotNull())
    base_failed = ~F.lit(True)
    for r in base:
        base_failed = base_failed | ~_verdict(r)
    return df.select("*", base_failed.alias("base_failed"), broken.alias("failed"), (F.size(broken) == 0).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows whose text passes every rule, unchanged.

    The filter reads a row number, which the optimizer leaves where it is. A
    filter on ``kept`` would be pushed below the chain of projections, and each
    step down repeats the expressions of the step above.
    """
    place = F.when(F.col("kept"), F.monotonically_increasing_id())
    return assess(docs).select("row", place.alias("place")).filter("place is not null").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, base verdict and final verdict for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return assess(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                               "base_failed", "kept", "failed")
