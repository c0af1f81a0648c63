"""Text operators against plain code, on small made-up rows with nulls, repeats and empty tables."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kiln.llm import byte_bpe, exact_top, main_text, mixing, personal_data, quality, toxicity, warc
from kiln.llm.language import fit_language_model, predict_language

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def odd_texts(seed, n=150):
    draw = random.Random(seed)
    parts = ["a.b@c.example", "x@y", "10.0.0.7", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+44 20 7946 0958", "+1 23", "the", "and", "river",
             "½", "#", "%%", "é", "\n", "\t", " ", "1 2 3 4 5 6 7 8 9 0 1 2 3"]
    texts = [" ".join(draw.choice(parts) for _ in range(draw.choice([0, 3, 12, 80]))) for _ in range(n)]
    return [*texts, None, "", " \n ", texts[0], "word " * 20_000]


def luhn_by_table(digits):
    doubled = {str(d): (2 * d) % 10 + (2 * d) // 10 for d in range(10)}
    return sum(doubled[c] if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_strict_finds_equal_plain_patterns():
    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn_by_table(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    for text in odd_texts(1):
        wanted = sorted((m.start(), list(plain).index(kind), m.end()) for kind, (p, good) in plain.items() for m in re.finditer(p, text or "") if good(m[0]))
        assert [(s, k, e) for k, s, e in personal_data.strict_spans(text or "")] == wanted


def test_spans_that_are_taken():
    draw = random.Random(2)
    taken, plain = personal_data.Taken([(0, 5, 9), (1, 7, 12), (2, 30, 31)]), [(5, 12), (30, 31)]
    for _ in range(2000):
        start = draw.randrange(3000)
        end = start + draw.randint(1, 6)
        free = all(end <= a or b <= start for a, b in plain)
        assert taken.free(start, end) == free
        if free:
            taken.add(start, end)
            plain.append((start, end))


def test_long_contact_lists_take_linear_time(spark):
    """Half a million characters of made-up numbers."""
    draw = random.Random(3)
    rows = [(i, f"Please call +{draw.randint(1, 99)} {draw.randint(100, 999)} {draw.randint(100, 999)} {draw.randint(1000, 9999)} before noon.") for i in range(300)]
    model = personal_data.fit_span_model(spark.createDataFrame(rows + rows, "doc_id long, text string"))
    text = " ; ".join(f"0{draw.randint(10**8, 10**9 - 1)}" for _ in range(40_000))
    found = model.more_spans(text, personal_data.strict_spans(text))
    assert len({s for _, s, _ in found}) == len(found)


def test_quality_counts_equal_plain_counts(spark):
    texts = odd_texts(4)
    found = quality.assess(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        twice = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 2000 else set(windows)
        repeated = {i + k for i, w in enumerate(windows) if w in twice for k in range(5)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
    assert quality.assess(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_wordless_sources_and_clashing_names(spark):
    rows = [(i, "a" if i % 3 else "b", i % 3, "x") for i in range(900)] + [(1, "a", 1, "x")] * 5 + [(None, None, 0, None)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long, shard string").withColumn("target", F.lit(1))
    found = mixing.mix_documents(sizes).collect()
    assert len(found) == len(rows)
    assert all(r.taken == 0 for r in found if r["size"] == 0) and sum(r.source_size == 0 for r in found) == 301
    assert mixing.mix_documents(sizes.limit(0)).collect() == []


def test_main_text_of_plain_pages(spark):
    prose = "The old mill by the river is open to all of the people in town, and to guests on {}."
    rows = [(i, f"<h1>Mill number {i}</h1><p>{prose.format(i)}</p><ul><li><a href='/'>Home</a></li><li><a href='/x'>Imprint</a></li></ul>") for i in range(20)]
    pages = spark.createDataFrame([*rows, (20, None), (21, ""), (22, "<p>" + "word " * 100_000 + "end.</p>")], "page_id long, html string")
    weights = main_text.fit_block_weights(pages)
    found = {r.page_id: r.t for r in pages.select("page_id", main_text.main_text_column(F.coalesce("html", F.lit("")), weights).alias("t")).collect()}
    assert [found[i] for i in range(20)] == [f"Mill number {i} {prose.format(i)}" for i in range(20)]
    assert (found[20], found[21], len(found[22])) == ("", "", 500_004)
    assert main_text.fit_block_weights(pages.limit(0)) is not None


def test_signs_that_are_no_letters_have_no_language(spark):
    rows = [(i, text, lang) for i in range(40) for text, lang in (("the house and the river", "en"), ("das haus und der fluss", "de"))]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([("½ ² Ⅷ 7",), ("½ a house",)], "text string")
    assert [r.p.lang for r in new.select(predict_language(new.text, model).alias("p")).collect()] == ["und", "en"]
    nothing = fit_language_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert nothing.predict("the house")[0] == "und"


def test_partners_have_the_querys_length(spark):
    rows = [(1, [1, 2]), (2, [3, 4]), (3, [9]), (4, [1, 1]), (5, [2]), (4, [1, 1]), (6, []), (None, [1, 2]), (7, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<long>")
    found = [tuple(r) for r in exact_top.top_products(vectors, F.lit(True), 5).orderBy("query_id", "rank").collect() if r.query_id < 6]
    assert found == [(1, 1, 2, 11), (1, 2, 4, 3), (2, 1, 1, 11), (2, 2, 4, 7), (3, 1, 5, 18), (4, 1, 2, 7), (4, 2, 1, 3), (5, 1, 3, 18)]
    assert exact_top.top_products(vectors.limit(0), F.lit(True)).collect() == []


def test_components_become_integers(spark):
    row = spark.sql("select array(0.5D, -0.001D) as a, array(1D, double('nan')) as b, array(1D, null) as c").select(*[exact_top.as_integers(c).alias(c) for c in "abc"]).first()
    assert tuple(row) == ([128, -1], None, None)


def test_archives_of_odd_pages(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "x"), (1, "u", "x"), (None, None, "x"), (2, "u", "")], "page_id long, url string, html string")
    found = warc.assemble_transactions(warc.read_archives(warc.archive_pages(pages, str(tmp_path)))).collect()
    assert sorted(r.response.payload_digest for r in found if r.response.record_type == "response") == sorted(
        __import__("base64").b32encode(hashlib.sha1(t).digest()).decode() for t in (b"x", b"x", b""))
    assert warc.read_archives(warc.archive_pages(pages.limit(0), str(tmp_path))).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a rank file")
def test_ids_equal_those_of_plain_merging(spark):
    """Every match of the split pattern is merged by hand: the pair of lowest rank first."""
    ranks_file = byte_bpe.read_ranks(byte_bpe.rank_file())
    ranks = {__import__("base64").b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
    split = __import__("regex").compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    def merge(piece):
        parts = [bytes([b]) for b in piece]
        while len(parts) > 1:
            rank, i = min((ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == 1 << 40:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[p] for p in parts]

    texts = [*odd_texts(5, 40)[:-1], "It's  two   spaces \n\n and 1234 déjà-vu…", "It's  two   spaces \n\n and 1234 déjà-vu…"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in byte_bpe.encode_documents(docs, ranks_file).collect():
        wanted = [t for m in split.finditer(texts[r.doc_id] or "") for t in merge(m[0].encode())]
        assert np.frombuffer(bytes(r.tokens), "<u4").tolist() == wanted
    assert byte_bpe.encode_documents(docs.limit(0), ranks_file).collect() == []


def test_no_chain_without_rows(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.fit_toxicity(docs, labels) is None
    assert toxicity.score_toxicity(docs, None).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a rank file")
def test_pipeline_runs_on_odd_rows(spark, tmp_path):
    draw = random.Random(6)
    words = "the of and to in river mill house garden bridge morning letter winter people market town".split()
    text = lambda: " ".join(draw.choice(words) + draw.choice(["", "s"]) for _ in range(60)).capitalize() + ". Write to me@mail.example."
    rows = [(i, text(), "en", "ab"[i % 2], 0) for i in range(80)]
    rows += [(100, rows[0][1], "en", "a", 0), (101, None, None, None, None), (102, "", "en", "a", 0), rows[1], (103, "bad", "en", "b", 3)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert len(corpus_pipeline.STAGES) == 5
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in found}
    assert ids <= set(range(80)) | {100} and len(ids) >= 70 and not {0, 100} <= ids
