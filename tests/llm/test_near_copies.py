import random

import pytest
from pyspark.sql import functions as F

from kiln.llm import near_copies
from kiln.llm.components import component_roots
from kiln.llm.near_copies import drop_near_copies, near_copy_groups, shingles, word_hashes
from kiln.llm.storage import stored


def plain_set(text, width):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(
        {ord(c): " " for c in "\t\n\x0b\x0c\r"}).split(" ") if w]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_groups(rows, width):
    sets = [plain_set(t, width) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return {rows[i][0]: (len(sets[i]), least[group[i]]) for i in range(len(rows))}


def made_up_rows():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    rows = []
    for _ in range(12):
        text = [word() for _ in range(draw.choice([3, 8, 60, 200]))]
        for _ in range(8):
            rows.append(" ".join(text))
            text = list(text)
            text[draw.randrange(len(text))] = word()
    rows += ["", None, " \n ", "one", "One", "one two", "É é", "é É", "a\x0bb\x1cc d e", "x " * 9000]
    draw.shuffle(rows)
    return [(100 + i, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("width", [4, 5])
def test_groups_equal_brute_force(spark, width):
    rows = made_up_rows()
    found = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(rows, width)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_hashes_do_not_depend_on_place_or_pieces():
    long = "Word other " * 60000
    assert len(set(word_hashes(long).tolist())) == 2
    assert word_hashes("zz word")[1] == word_hashes(long)[0]
    assert len(shingles(long, 4)) == 2


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", "x"), (1, "A b c d e f", "y"), (1, "A b c d e f", "y"), (2, "", "z"), (None, "other words", "z"), (4, None, None)]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, node string"))
    assert kept.columns == ["doc_id", "text", "node"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 4]


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    roots = {r.a: r.b for r in component_roots(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 201)}, 501: 500}


def test_a_bucket_of_many_unlike_texts_loses_no_link(spark):
    """Texts that share one bucket whatever they hold: all pairs of unlike texts, but for two near copies."""
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(40))) for i in range(60)]
    rows += [(100, " ".join(f"v{k}" for k in range(40))), (101, " ".join(f"v{k}" for k in range(41)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    signed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), near_copies._sign(docs.text, 4).alias("s"))
    nodes = signed.select("s.node", F.col("s.n_shingles").alias("n"), "row_key", F.array(F.lit(7).cast("long")).alias("bands"))
    found = near_copies.link_nodes(stored(nodes, "nodes"), docs, 4, 80).collect()
    pair = {bytes(near_copies._node(shingles(t, 4))) for _, t in rows[-2:]}
    assert [{bytes(r.a), bytes(r.b)} for r in found] == [pair]


def test_bitmaps_never_differ_more_than_sets():
    draw = random.Random(8)
    for _ in range(50):
        a, b = (shingles(" ".join(draw.choice("abcde") for _ in range(draw.randint(1, 900))), 4) for _ in range(2))
        apart = sum(int(x).bit_count() for x in (near_copies.bitmap(a) ^ near_copies.bitmap(b)).view("uint64"))
        assert apart <= len(set(a.tolist()) ^ set(b.tolist()))


def test_pages_of_one_template_are_not_paired(spark, monkeypatch):
    """Made-up pages that share three quarters of their words, and so a bucket, but are no copies; a few are."""
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(6))
    frame = [word() for _ in range(150)]
    rows = [(i, " ".join(frame + [word() for _ in range(50)])) for i in range(400)]
    rows += [(1000 + i, rows[i][1] + " end") for i in range(0, 400, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    signed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), near_copies._sign(docs.text, 4).alias("s"))
    nodes = signed.select("s.node", F.col("s.n_shingles").alias("n"), "row_key", F.array(F.lit(7).cast("long")).alias("bands"))
    compared, confirm = [], near_copies._confirm
    monkeypatch.setattr(near_copies, "_confirm", lambda pairs, *rest: compared.append(pairs.count()) or confirm(pairs, *rest))
    found = near_copies.link_nodes(stored(nodes, "nodes"), docs, 4, 80)
    assert found.count() == 10
    assert compared[-1] < 100 < 400 * 399 / 2


def test_similar_sets_share_a_rare_shingle():
    draw = random.Random(10)
    counts = near_copies.np.array([draw.randint(0, 9) for _ in range(near_copies.COUNTERS)])
    for _ in range(200):
        words = [draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(draw.randint(1, 120))]
        a = set(shingles(" ".join(words), 4).tolist())
        b = set(draw.sample(sorted(a), draw.randint(0, len(a)))) | {draw.getrandbits(64) for _ in range(draw.randint(0, 9))}
        if b and 100 * len(a & b) >= 80 * len(a | b):
            beginning = [set(near_copies.rarest(near_copies.np.array(sorted(s), "uint64"), counts, 80).tolist()) for s in (a, b)]
            assert beginning[0] & beginning[1]
