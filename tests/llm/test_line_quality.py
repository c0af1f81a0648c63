"""Line labels on made-up documents, and the chain's sums against all labellings."""

import random
from itertools import product

import numpy as np
import pytest

from kiln.llm.line_quality import describe_lines, infer, label_lines, score_quality, train_on_documents


def test_chain_equals_sum_over_all_labellings():
    draw = np.random.default_rng(1)
    lines, same = np.array([6, 4, 1]), 0.7
    odds = draw.normal(0, 2, (6, 3)) * (np.arange(6)[:, None] < lines)
    found = infer(odds, lines, same)
    for d, n in enumerate(lines):
        labels = np.array(list(product((0, 1), repeat=n)))
        equal = (labels[:, 1:] == labels[:, :-1]).sum(1)
        weight = np.exp(labels @ odds[:n, d] + same * equal)
        weight /= weight.sum()
        assert np.allclose(found.good[:, d], [*(weight @ labels), *[0] * (6 - n)])
        assert np.isclose(found.all_good[d], weight[-1]) and np.isclose(found.equal[d], weight @ equal)


def document(draw, bad):
    words = "river mill house garden bridge morning letter winter people market".split()
    line = lambda: " ".join(draw.choice(words) for _ in range(draw.randint(5, 14))).capitalize() + "."
    lines = [line() for _ in range(draw.randint(1, 6))]
    if bad:
        lines[draw.randint(0, len(lines) - 1):] = [" | ".join(draw.choice(words) for _ in range(30)) for _ in range(3)]
    return "\n".join(lines)


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(2)
    rows = [(i, document(draw, i % 4 == 0), int(i % 4 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality")


def test_held_out_documents_and_their_lines(spark, tables):
    model = train_on_documents(*tables)
    draw = random.Random(3)
    new = spark.createDataFrame([(i, document(draw, i % 2 == 0)) for i in range(200)], "score long, text string")
    found = new.select("score", "text", score_quality(new.text, model).alias("s"), label_lines(new.text, model).alias("lines")).collect()
    assert sum((r.s >= 0.7) == r.score % 2 for r in found) >= 196
    right = [(p > 0.5) == ("|" not in line) for r in found for p, line in zip(r["lines"], r.text.split("\n"), strict=True)]
    assert np.mean(right) > 0.95


def test_odd_texts(spark, tables):
    model = train_on_documents(*tables)
    long = "\n".join(["The mill by the river."] * 50_000)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, long), (4, long), (5, "word " * 500_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [r.s for r in docs.select(score_quality(docs.text, model).alias("s")).collect()]
    assert found[:3] == [0, 0, 0] and found[3] == found[4] and all(0 <= s <= 1 for s in found)
    assert docs.limit(0).select(score_quality(docs.text, model)).collect() == []


def test_few_labels(spark, tables):
    docs, labels = tables
    score = lambda model: model.score("The mill.")
    assert score(train_on_documents(docs, labels.limit(0))) == 0.5
    assert score(train_on_documents(docs, labels.filter("quality = 1"))) > 0.9
    assert score(train_on_documents(docs.limit(0), labels)) > 0.5
    repeated = labels.union(labels).union(spark.createDataFrame([(None, 0), (7, None)], "doc_id long, quality int"))
    assert score(train_on_documents(docs, repeated)) == score(train_on_documents(docs, labels))


def test_neighbours_tell_on_a_line():
    x, size = describe_lines("One.\n\nTWO\nthree")
    assert len(x) == 3 and size.tolist() == [4, 3, 5]
    n = (x.shape[1] - 3) // 3
    assert np.array_equal(x[1, n:2 * n], x[0, :n]) and np.array_equal(x[1, 2 * n:3 * n], x[2, :n])
