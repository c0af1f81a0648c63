"""Conversation openings against a plain count of all prefixes; all turns are made up for the tests."""

import hashlib
import random

from kiln.llm.prefix_trie import ZFastTrie, digest_turns, fattest, prefix_tree

TURN = "conv_id long, turn long, role string, text string, depth string"


def tree_by_prefixes(conversations):
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for p, ids in members.items():
        under = [q for q in members if q[:len(p)] == p]
        inner = {q[:-1] for q in under if q}
        ends = sorted(c for c in ids if len(conversations[c]) == len(p))
        rows.append((min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), sum(len(q) == len(p) + 1 for q in under),
                     sum(q not in inner for q in under), sum((len(members[q]) - 1) * len(q[-1][1]) for q in under if q),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def check(spark, conversations, order=lambda turns: turns):
    rows = [(c, t, *turn, "x") for c, turns in conversations.items() for t, turn in order(list(enumerate(turns)))]
    table = spark.createDataFrame(rows, TURN)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_tree(digest_turns(table), ids).collect()
    assert sorted((tuple(r) for r in found), key=str) == tree_by_prefixes(conversations)


def test_tree_equals_count_of_prefixes(spark):
    draw = random.Random(4)
    turn = lambda: (draw.choice(["user", "bot"]), draw.choice(["", "hi", "well…"]))
    conversations = {draw.randint(0, 10**6): [turn() for _ in range(draw.choice([0, 1, 3, 6]))] for _ in range(300)}
    long = [turn() for _ in range(90)]
    conversations |= {2_000_000 + i: long[:draw.randint(40, 90)] + [turn()] for i in range(40)}
    conversations |= {3_000_000 + i: [("user", "the same")] for i in range(1500)}
    check(spark, conversations, lambda turns: draw.sample(turns, len(turns)))


def test_odd_rows(spark):
    rows = [(1, None, None, None, "a"), (1, 0, "user", "hi", "a"), (2, -5, "", "", "a"), (2, 3, "user", "hi", "a"), (None, 1, "user", "hi", "a")]
    table = digest_turns(spark.createDataFrame(rows, TURN))
    found = sorted(tuple(r)[:5] for r in prefix_tree(table, table.select("conv_id").distinct()).collect())
    assert found == [(1, 0, None, 2, 1), (1, 1, 1, 2, 1), (1, 2, 1, 2, 0)]
    assert prefix_tree(table.limit(0), table.select("conv_id").limit(0)).collect() == []


def test_role_and_text_are_kept_apart(spark):
    rows = [(1, 0, "a", "bc", ""), (2, 0, "ab", "c", "")]
    assert digest_turns(spark.createDataFrame(rows, TURN)).select("digest").distinct().count() == 2


def test_exit_nodes_take_few_look_ups():
    """A path of a million turns is left after about twenty look-ups."""
    assert [fattest(0, 5), fattest(4, 7), fattest(5, 8), fattest(6, 7)] == [4, 6, 8, 7]
    trie, keys = ZFastTrie(), [i.to_bytes(4, "big") for i in range(1_000_000)]
    trie.insert(1, keys, keys)
    asked = []
    trie.by_handle = type("Counted", (dict,), {"get": lambda d, k: asked.append(k) or dict.get(d, k)})(trie.by_handle)
    assert trie.exit_node([*keys[:777_777], b"else"]).end == len(keys) - 1
    assert len(asked) <= 20
