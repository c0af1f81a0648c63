"""Text operators on small rows; all texts, addresses and numbers are made up for the tests."""

import hashlib
import io
import random

import numpy as np
import pytest

from kiln.llm import byte_bpe, exact_top, main_text, mixing, personal_data, quality, toxicity, warc
from kiln.llm.language import fit_language_model, fit_pairs, predict_language

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def test_quality_keeps_whole_rows(spark):
    good = "The old mill by the river is open to all of the people in town and to guests."
    rows = [(1, good, "row"), (2, None, "a"), (3, "", "b"), (4, "a b c d e " * 9, "c"), (1, good, "row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    assert [tuple(r) for r in quality.keep_good(docs).collect()] == [rows[0], rows[4]]
    found = {r.row.doc_id: r for r in quality.assess(docs).collect()}
    assert (found[4].n_words, found[4].n_repeat_words, found[4].base_failed) == (45, 45, True)
    assert (found[2].n_words, found[2].n_dup_lines) == (0, 0)


def test_stop_words_judge_only_listed_languages(spark):
    """Made-up texts of 60 different words without a listed stop word."""
    cyrillic = " ".join(f"слово{chr(1072 + i % 30)}{chr(1072 + i // 30)}" for i in range(60))
    latin = " ".join(f"slowo{chr(97 + i % 20)}{chr(97 + i // 20)}" for i in range(60))
    rows = [(1, cyrillic, None), (2, cyrillic, "ru"), (3, latin, "pl"), (4, latin, "en"), (5, latin, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [1, 2, 3]
    assert [r.doc_id for r in quality.keep_good(docs.drop("lang")).collect()] == [1, 2]


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-4, 5, (90, 6))
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, None)], "vec_id long, v array<long>")
    found = exact_top.top_products(docs, exact_top.F.col("vec_id") % 9 == 0, 5).collect()
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found}
    for q in range(0, 90, 9):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_strict_spans():
    text = "Write to a.b@mail.example.org or 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111, call +1 (202) 555-0101."
    found = [(personal_data.KINDS[k], text[s:e]) for k, s, e in personal_data.strict_spans(text)]
    assert found == [("email", "a.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0101")]


def test_phone_numbers_written_digit_by_digit(spark):
    """All numbers are made up."""
    number = "0 6 1 2 3 4 5 6 7 8"
    assert (3, 5, 5 + len(number)) in personal_data.candidates(f"Call {number} now")
    draw = random.Random(5)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    rows = [(i, f"Please call +{draw.randint(1, 99)} {digits(3)} {digits(3)} {digits(4)} before noon, or write.") for i in range(300)]
    model = personal_data.fit_span_model(spark.createDataFrame(rows, "doc_id long, text string"))
    assert personal_data.redact(f"Please call {number} before noon.", model) == "Please call <PHONE> before noon."
    assert personal_data.redact("Rows 1 2 3 4 5 6 7 8 9 10 11 12 are empty.", model) == "Rows 1 2 3 4 5 6 7 8 9 10 11 12 are empty."


def test_redaction_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a@b.example"), (2, None), (3, "")], "doc_id long, text string")
    model = personal_data.fit_span_model(docs.limit(0))
    found = {r.doc_id: r.t for r in docs.select("doc_id", personal_data.redact_column(docs.text, model).alias("t")).collect()}
    assert found == {1: "<EMAIL>", 2: None, 3: ""}


def test_mix_takes_what_it_says(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(draw.randint(0, 90))), "en", draw.choice(["a", "b", "c", None]), 0) for i in range(300)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    sizes = docs.select("doc_id", "source", mixing.count_words(docs.text).alias("size"))
    taken = mixing.mix_documents(sizes).collect()
    assert len(taken) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in taken)
    for target in {r.target for r in taken}:
        assert abs(sum(r.taken for r in taken if r.target == target) - target) <= 2 * mixing.BLOCK_WORDS
    mixed = mixing.build_mix(docs)
    assert mixed.columns == docs.columns
    assert abs(sum(len(r.text.split()) for r in mixed.collect()) - sum(r.taken for r in taken)) <= 8 * mixing.BLOCK_WORDS


def test_apportionment_by_highest_quotients():
    assert mixing.apportion(np.array([53.0, 24.0, 23.0]), 7, np.array([99, 99, 99])).tolist() == [3, 2, 2]
    assert mixing.apportion(np.array([5.0, 1.0]), 10, np.array([4, 99])).tolist() == [4, 6]


def test_main_text_without_boilerplate():
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><article><h1>One &amp; two</h1>"
            "<p>First   part<script>x()</script> here.</p><div class='comments'><p>Nice!</p></div></article><footer>End</footer></body></html>")
    assert main_text.main_text(page, np.zeros(8, np.float32)) == "One & two First part here."
    assert main_text.main_text(None, np.zeros(8, np.float32)) == ""


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><main><p>{}</p></main></div>",
    "<div class='sidebar'><main><p>{}</p></main></div>",
    "<div id='widget'><article class='post category-social'><p>{}</p></article></div>",
    "<article class='post social'><p>{}</p></article><div id='comments'><article><p>Nice!</p></article></div>",
    "<div class='widget'><p>{}</p></div>",
])
def test_main_text_inside_layout_wrappers(page):
    prose = "The old mill by the river is open to all of the people in town and to guests."
    sentence_end = np.array([0, 0, 3, 0, 0, 0, 0, 0], np.float32)
    menu = "<nav><a href='/'>Home</a></nav>"
    assert main_text.main_text(menu + page.format(prose), sentence_end) == prose


def test_archives_read_back(spark, tmp_path):
    rows = [(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = warc.read_archives(warc.archive_pages(pages, str(tmp_path)))
    found = {r.capture_id.split(":")[2]: r for r in warc.assemble_transactions(records).collect()}
    assert {k: (r.response.record_type, r.response.payload_bytes) for k, r in found.items()} == {
        "1": ("revisit", 9), "2": ("response", 9), "3": ("response", 0)}
    assert found["1"].response.refers_to == found["2"].capture_id
    assert all(r.request and len(r.metadata) == 1 for r in found.values())
    assert hashlib.sha1(found["2"].response.payload).digest() == hashlib.sha1("<p>é</p>".encode()).digest()


def test_records_tied_from_either_side(spark):
    """A made-up archive: one response names its request and metadata, another is named by its request."""
    ties = [("response", "a", ["a:q", "a:m"]), ("request", "a:q", []), ("metadata", "a:m", []),
            ("response", "b", []), ("request", "b:q", ["b"]), ("metadata", "b:m", ["b:q"]), ("response", "c", [])]
    archive = "".join(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n" + "".join(
        f"WARC-Concurrent-To: <{to}>\r\n" for to in tied) + "Content-Length: 0\r\n\r\n\r\n\r\n" for kind, name, tied in ties)
    records = spark.createDataFrame(list(warc.parse_archive(io.BytesIO(archive.encode()))), warc.RECORD)
    found = {r.capture_id: (r.request and r.request.record_id, [m.record_id for m in r.metadata])
             for r in warc.assemble_transactions(records).collect()}
    assert found == {"a": ("a:q", ["a:m"]), "b": ("b:q", ["b:m"]), "c": (None, [])}


@pytest.fixture(scope="module")
def learned(spark):
    words = {"en": "the and with house river", "de": "und der mit haus fluss", "fr": "les avec maison dans une"}
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choice(words[lang].split()) for _ in range(20)), lang) for i in range(40) for lang in words]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages(spark, learned):
    model = fit_language_model(learned)
    new = spark.createDataFrame([("the river with house",), ("der fluss und haus",), ("les maison avec",), ("12 !",), (None,)], "text string")
    assert [r.p.lang for r in new.select(predict_language(new.text, model).alias("p")).collect()] == ["en", "de", "fr", "und", "und"]


def test_relatives_are_told_apart_in_pairs():
    """A third language leaves the machine between two others as it is."""
    draw = np.random.default_rng(4)
    y = np.repeat(["es", "fr", "it"], 30)
    x = (np.eye(3)[np.repeat([0, 1, 2], 30)] + draw.normal(0, 0.1, (90, 3))).astype(np.float32)
    three, two = fit_pairs(x, y), fit_pairs(x[:60], y[:60])
    assert three.weights.shape[1] == 3 and np.allclose(three.weights[:, 0], two.weights[:, 0])
    assert [three.labels[int(three.shares(v).argmax())] for v in x] == y.tolist()


def test_toxicity(spark, learned):
    docs = learned.selectExpr("doc_id * 3 + ascii(lang) % 3 as doc_id", "if(lang = 'de', text || ' you idiot', text) as text").dropDuplicates(["doc_id"])
    labels = docs.selectExpr("doc_id", "int(text like '%idiot') as toxic")
    chain = toxicity.fit_toxicity(docs, labels)
    new = spark.createDataFrame([(1, "you idiot"), (2, "the house with river"), (3, None)], "doc_id long, text string")
    assert [r.toxic for r in toxicity.score_toxicity(new, chain).collect()] == [True, False, False]
    assert toxicity.fit_toxicity(docs, labels.limit(0)) is None


def test_toxicity_learns_each_category_in_every_language(spark):
    """Made-up texts: one word in each language marks toxic ones, another poor ones."""
    marks = {"the river with house": ("idiot", "spam"), "der fluss mit haus": ("trottel", "ramsch"), "les maison avec une": ("crétin", "camelote")}
    rows = [(f"{plain} {bad * toxic} {poor * (1 - good)}", good, toxic)
            for plain, (bad, poor) in marks.items() for good in (0, 1) for toxic in (0, 1) for _ in range(12)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.selectExpr("doc_id", "if(doc_id % 12 = 0, null, quality) as quality", "toxic")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    for i, (_, good, toxic) in enumerate(rows):
        for name, label in zip(toxicity.CATEGORIES, (good, toxic), strict=True):
            assert (found[i][f"p_{name}"] > 0.5) == bool(label)


def test_byte_pairs_round_trip(spark):
    ranks = b"\n".join(byte_bpe.base64.b64encode(t) + b" %d" % i for i, t in enumerate([bytes([b]) for b in range(256)] + [b"ab", b" ab"]))
    texts = ["ab ab é\n", "", None, "ab " * 50000 + " " * 70000 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = byte_bpe.encode_documents(docs, ranks)
    found = {r.doc_id: r for r in coded.select("doc_id", "n_tokens", byte_bpe.decode_column(coded.tokens, ranks).alias("back")).collect()}
    assert {k: bytes(r.back).decode() for k, r in found.items()} == {i: t or "" for i, t in enumerate(texts)}
    assert [found[i].n_tokens for i in range(3)] == [6, 0, 0]
