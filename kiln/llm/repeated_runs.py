"""Stretches of a text that repeat with a fixed period, found word by word.

A run is a stretch of words in which every word equals the one ``period``
places before it. Each word looks up its earlier occurrence, and the distance
to it, the lag, names a diagonal of the text compared with itself. A diagonal
grows while one word after another has the same lag; where that ends, a run
that is long enough is reported.

A frequent word has many earlier occurrences, and following all of them costs
the square of their number. Words are therefore looked up with the ``2**k``
words that end there, for growing ``k``, and only the latest occurrence counts,
at lags up to ``2**k``. Inside a run whose period is that short, the latest
occurrence is exactly one period back, so nothing is lost, and the work stays
near the length of the text, even for a text of one word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Shortest run, in words and in periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3


def _numbered(values: np.ndarray) -> tuple[np.ndarray, bool]:
    """Equal values as equal small numbers, and whether any repeats."""
    codes, distinct = pd.factorize(values)
    return codes.astype(np.int64), len(distinct) < len(values)


def _lags(context: np.ndarray) -> np.ndarray:
    """Distance of each entry to the latest earlier equal one; 0 where there is none."""
    order = np.argsort(context, kind="stable")
    later = np.flatnonzero(context[order[1:]] == context[order[:-1]]) + 1
    lags = np.zeros(len(context), np.int64)
    lags[order[later]] = order[later] - order[later - 1]
    return lags


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows ``start, length, period`` of all maximal runs, by start and period.

    A run has at least ``least_words`` words and ``least_periods`` (3 or more)
    times its smallest period. A run of period ``p`` holds a context of ``size``
    words twice if it has ``size + p`` words. So the first contexts searched are
    the longest that all runs of short periods have room for; those twice as
    long then serve periods up to twice as long.
    """
    size, searched, found = 1, 0, [np.zeros((0, 3), np.int64)]
    context, repeats = _numbered(words)
    while repeats:
        if 3 * size > least_words:
            lags = _lags(context)
            lags[(lags <= searched) | (lags > size)] = 0
            edges = np.flatnonzero(np.diff(lags, prepend=-1, append=-1))
            first, lag = edges[:-1], lags[edges[:-1]]
            length = np.diff(edges) + size - 1 + lag
            good = (lag > 0) & (length >= np.maximum(least_words, least_periods * lag))
            found.append(np.stack([first - lag, length, lag], 1)[good])
            searched = size
        context, repeats = _numbered(context[:-size] * (context.max() + 1) + context[size:])
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def in_later_periods(n: int, runs: np.ndarray) -> np.ndarray:
    """Whether each of ``n`` words lies in a run after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def periodic_runs(text: Column, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> Column:
    """A struct of ``runs`` (``start``, ``length``, ``period`` in words) and ``collapsed``, the text with one period of each.

    Words are separated by ASCII white space, and joined by one space in
    ``collapsed``. Null and empty texts have no runs and collapse to an empty
    text. Every whole text is one row's work, so equal rows get equal results.
    """
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                words = (text or "").encode().split()
                runs = find_runs(np.array(words, object), least_words, least_periods)
                if len(runs):
                    keep = ~in_later_periods(len(words), runs)
                    words = [w for w, k in zip(words, keep.tolist(), strict=True) if k]
                out.append(([dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.tolist()], b" ".join(words).decode()))
            yield pd.DataFrame(out, columns=["runs", "collapsed"])
    return find(text)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; among equals the first, or null without runs."""
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    return F.aggregate(runs, F.get(runs, F.lit(-1)), lambda best, r: F.when(more(best, r), r).otherwise(best))
