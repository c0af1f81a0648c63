"""Runs against a search of every start and period; all texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm.repeated_runs import find_runs, periodic_runs, strongest_run


def runs_by_trial(words, least_words, least_periods):
    """Every stretch that no neighbour extends, at the smallest period it has."""
    found, n = {}, len(words)
    for period in range(1, n // least_periods + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, least_periods * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, k, p) for (s, k), p in found.items())


@pytest.mark.parametrize("least_words", [3, 6, 24, 40])
def test_runs_equal_trial_of_every_period(least_words):
    draw = random.Random(least_words)
    for _ in range(400):
        words = []
        while len(words) < draw.choice([0, 5, 60, 200]):
            part = [draw.choice("abc"[:draw.randint(1, 3)]) for _ in range(draw.randint(1, 40))]
            words += (part * draw.randint(1, 6))[:draw.randint(1, 150)]
        found = find_runs(np.array(words, object), least_words)
        assert [tuple(r) for r in found.tolist()] == runs_by_trial(words, least_words, 3)


def test_one_word_repeated_costs_no_square():
    n = 1_000_000
    assert find_runs(np.zeros(n, np.int64)).tolist() == [[0, n, 1]]


def test_texts_collapse_to_one_period(spark):
    rows = [(1, "start " + "a b c " * 10 + "end"), (2, "only words that differ"), (3, None), (4, ""), (5, " \t\n"),
            (1, "start " + "a b c " * 10 + "end"), (6, "x\u00a0y\u2003z " * 24), (7, "a " * 30 + "b " * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "runs")
    found = docs.select("runs", periodic_runs(docs.text).alias("f")).select("runs", "f.collapsed", "f.runs", strongest_run(F.col("f.runs")).alias("best")).collect()
    got = [(r[0], r[1], [tuple(x) for x in r[2]], r[3] and tuple(r[3])) for r in found]
    assert got == [
        (1, "start a b c end", [(1, 30, 3)], (1, 30, 3)), (2, "only words that differ", [], None), (3, "", [], None), (4, "", [], None),
        (5, "", [], None), (1, "start a b c end", [(1, 30, 3)], (1, 30, 3)), (6, "x\u00a0y\u2003z", [(0, 24, 1)], (0, 24, 1)),
        (7, "a b", [(0, 30, 1), (30, 60, 1)], (30, 60, 1))]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(periodic_runs(docs.text)).collect() == []
