"""Learned operators by accuracy on rows they haven't seen, page text and web archives. All texts are made up."""

from __future__ import annotations

import itertools
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hexlane.llm import html_text, language, quality_model, queries, warc
from hexlane.llm.words import parts
from hexlane.session import new_work_dir


def test_words_keep_texts_apart(monkeypatch):
    monkeypatch.setattr("hexlane.llm.words.PART_BYTES", 40)
    rnd = random.Random(1)
    texts = ["".join(rnd.choices("abé \n\t\x0b", k=rnd.choice([0, 1, 30, 300]))) for _ in range(60)] + [None, "x" * 200, "y"]
    found = [[] for _ in texts]
    for p in parts(pa.array(texts).slice(2)):
        for a, b, row in zip(p.starts, p.ends, p.row, strict=True):
            found[row + 2].append(bytes(p.data[a:b]))
    assert found[2:] == [(t or "").encode().split() for t in texts[2:]]


def test_forward_backward_sums_over_all_labellings():
    rng = np.random.default_rng(4)
    scores, moves = rng.normal(size=(2, 4, 3)), rng.normal(size=(3, 3))
    real = np.array([[True] * 4, [True] * 3 + [False]])
    marginal, expected = language.forward_backward(scores, real, moves)
    pairs = np.zeros((3, 3))
    for chain, n in enumerate((4, 3)):
        weight = {p: np.exp(sum(scores[chain, t, k] for t, k in enumerate(p)) + sum(moves[a, b] for a, b in itertools.pairwise(p)))
                  for p in itertools.product(range(3), repeat=n)}
        total = sum(weight.values())
        for t in range(n):
            np.testing.assert_allclose(marginal[chain, t], [sum(w for p, w in weight.items() if p[t] == k) / total for k in range(3)])
        for p, w in weight.items():
            for a, b in itertools.pairwise(p):
                pairs[a, b] += w / total
    np.testing.assert_allclose(expected, pairs)


def test_languages_of_unseen_documents(spark, sf001):
    out = queries.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    unseen = out.where("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert unseen[0] > 0.97 and unseen[1] > 100


def test_mixed_words_follow_their_neighbours():
    rnd = random.Random(2)
    speak = lambda ends, n: " ".join(rnd.choice("bdgklmnprt") + rnd.choice("aeiou") + rnd.choice(ends) for _ in range(n))
    ends = {"aa": ["ng", "ck", "sh"], "bb": ["lló", "rra", "que"]}
    texts, langs = zip(*[(speak(ends[k], 60), k) for k in ends for _ in range(60)], strict=True)
    model = language.fit(list(texts), list(langs))
    best, score = model.predict(pa.array([speak(ends["aa"], 50) + " " + speak(ends["bb"], 20), speak(ends["bb"], 50), None, ""]))
    assert [model.labels[i] for i in best[:2]] == ["aa", "bb"]
    assert 0.6 < score[0] < 0.85 < score[1] and score[2] == score[3] == 0


def test_language_spans_of_mixed_texts(spark):
    rnd = random.Random(5)
    speak = lambda ends, n: " ".join(rnd.choice("bdgklmnprt") + rnd.choice("aeiou") + rnd.choice(ends) for _ in range(n))
    ends = {"aa": ["ng", "ck", "sh"], "bb": ["lló", "rra", "que"]}
    texts, langs = zip(*[(speak(ends[k], 60), k) for k in ends for _ in range(60)], strict=True)
    model = language.fit(list(texts), list(langs))
    mixed = f"{speak(ends['aa'], 150)}\n{speak(ends['bb'], 40)} {speak(ends['aa'], 30)}"
    docs = spark.createDataFrame([(1, mixed), (2, None), (3, "1 + 2"), (4, speak(ends["bb"], 300)), (5, "")], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in language.language_spans(docs, model).collect()}
    assert found == {1: [(0, 149, "aa"), (150, 189, "bb"), (190, 219, "aa")], 2: [], 3: [], 4: [(0, 299, "bb")], 5: []}
    unlearned = language.LanguageModel([], model.weights, model.moves)
    assert all(r.spans == [] for r in language.language_spans(docs, unlearned).collect())


def test_texts_without_letters_are_undetermined(spark):
    model = language.fit(["the cat and the dog", "le chat et le chien"] * 5, ["en", "fr"] * 5)
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "12 + 7!", "c"), (4, "the dog", "d")], "doc_id long, text string, score string")
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()} == {1: "und", 2: "und", 3: "und", 4: "en"}


def test_pipeline_fills_languages_and_keeps_texts_with_letters(spark):
    texts = {"en": "the cat and the dog", "fr": "le chat et le chien"}
    rows = [(i, texts[k], k) for i, k in enumerate(["en", "fr"] * 20)] + [(50, texts["fr"], None), (51, texts["en"], None), (52, "1 + 2", "en"), (53, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = corpus_pipeline.fill_languages(spark, docs, "")
    assert out.columns == docs.columns
    assert {r.doc_id: r.lang for r in out.collect()} == {i: k for i, _, k in rows[:40]} | {50: "fr", 51: "en"}
    unnamed = corpus_pipeline.fill_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").collect()
    assert sorted(r.doc_id for r in unnamed) == [*range(40), 50, 51] and {r.lang for r in unnamed} == {None}


def test_quality_of_unseen_documents(spark, sf001):
    out = queries.quality_scores(spark, sf001)
    assert out.where("score BETWEEN 0 AND 1").count() == out.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    unseen = out.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out AND quality IS NOT NULL")
    right = {r.quality: r.share for r in unseen.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("share")).collect()}
    assert right[0] > 0.9 and right[1] > 0.95


def test_models_without_labels(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    one = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert quality_model.score_quality(one, quality_model.fit_quality_model(docs, labels, F.lit(True))).where("score BETWEEN 0 AND 1").count() == 2
    assert {r.lang_pred for r in language.identify_languages(one, language.fit_language_model(docs, F.lit(True))).collect()} == {"und"}


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><a href="/">Home</a> Site name</header><nav><ul><li><a href="/a">One<li><a href="/b">Two</ul></nav>
<div class="cookie-notice">We use cookies.</div><!-- <p>hidden</p> -->
<article><h1>Fish &amp; chips</h1><p>A first  paragraph,\n with <b>bold<br>words</b> &lt;here&gt;.<p>Short.
<div class="ad">Buy now!</div><aside>See also</aside><script>var a = "<p>no</p>";</script><p>Last words of it.</p></article>
<section id="comments"><article><p>I liked this article very much, thank you.</p></article></section>
<form><label>Search</label><input><button>Go</button></form><footer>&copy; 2024</footer></body></html>"""
START = np.array([-2.0, 2.0, -3.0, 1.0, 0.5, 1.0, 0.0])


def test_main_text_of_a_page():
    assert html_text.main_text(PAGE, START) == "Fish & chips\n\nA first paragraph, with bold words <here>.\n\nShort.\n\nLast words of it."


def test_page_without_marked_parts():
    long = "This is a long paragraph with several clauses, and it goes on for quite some time. " * 4
    page = f"<div><a href=a>Home</a></div><div><a href=b>News</a></div><div>{long}</div><div>{long}</div><div><a href=c>Terms</a></div>"
    assert html_text.main_text(page, START) == "\n\n".join([long.strip()] * 2)


LONG = ("This is a long paragraph with several clauses, and it goes on for quite some time. " * 4).strip()


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><main>{}</main><div class='sidebar'><p>About me.</div></div>",
    "<div class='content-sidebar-wrap'><article>{}</article></div><div id='comments'><article>" + LONG * 5 + "</article></div>",
    "<article class='post category-social'>{}</article>",
    "<form action='/'><div><main>{}</main></div></form>",
    "<form action='/'><div>{}</div></form>",
    "<article>{}</article><div class='sidebar'><p>" + LONG * 5 + "</div>",
])
def test_wrappers_with_boilerplate_names_keep_the_article(page):
    body = f"<h1>Title</h1><p>{LONG}<h2 id='social-security'>Social security</h2><p>{LONG}"
    found = html_text.main_text(f"<nav><a href='/'>Home</a></nav>{page.format(body)}<footer>&copy; 2024</footer>", START)
    assert found == f"Title\n\n{LONG}\n\nSocial security\n\n{LONG}"


def test_text_and_neighbours_outweigh_a_name():
    page = "<article><p>{0}<p class='notice'>{0}<p>{0}<p class='notice'>Read more</article>".format(LONG)
    assert html_text.main_text(page, START) == "\n\n".join([LONG] * 3)


@pytest.mark.parametrize("skipped", [
    "<svg class='x>' viewBox=\"0 0 1 1\"/>", "<svg/>", "<svg-icon name='a'></svg-icon>", "<button-group><button>Go</button></button-group>",
    "<svg><path d='M0 0'/><text>Drawn</text></svg>", "<SVG\n><title>Drawn</title></SVG >",
])
def test_text_goes_on_after_skipped_elements(skipped):
    assert html_text.main_text(f"<article><p>First.</p>{skipped}<p>Last.</p></article>", START) == "First.\n\nLast."


@pytest.fixture(scope="module")
def fitted(spark, sf0001):
    return html_text.fit_block_classifier(spark.read.parquet(f"{sf0001}/pages.parquet"))


def test_pages_without_marks_under_fitted_weights(fitted):
    spoken = "<p>“Will it rain?” she asked."
    body = f"<h1>A title</h1><p>{LONG}</p><h2>Subhead</h2><p>{LONG}</p>{spoken}<p>{LONG} <a href='/x'>A link</a> {LONG}</p><h2>More</h2><p>{LONG}</p>"
    links = "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(12))
    found = html_text.main_text(f"<div><ul>{links}</ul></div><div>{body}</div><div><ul>{links}</ul></div><div>&copy; 2024 Some company</div>", fitted)
    assert found.count(LONG) == 5 and "Subhead" in found and "she asked" in found and "Topic" not in found


def test_marked_pages_under_fitted_weights(fitted):
    assert html_text.main_text(PAGE, fitted) == "Fish & chips\n\nA first paragraph, with bold words <here>.\n\nShort.\n\nLast words of it."


@pytest.mark.parametrize("page", [
    "<div>" * 50_000 + "<p>Deep.", "<article><p>x" * 20_000, f"<p>{LONG}" * 30_000, f"<div><p>{LONG}</div><div><a href=a>Home</a></div>" * 10_000,
    "<div>" * 30_000 + "</section>" * 30_000])
def test_large_pages_take_time_in_proportion(page, fitted):
    start = time.process_time()
    html_text.main_text(page, fitted)
    assert time.process_time() - start < 30


@pytest.mark.parametrize("page", ["", "<", "<p", "plain", "<div class=\"x>", "</p></p>", "<a " * 3000, "<p a='\">" * 500, "<script>"])
def test_broken_pages_end(page):
    assert isinstance(html_text.main_text(page, START), str)


def test_least_cut_is_least():
    rnd = random.Random(6)
    for _ in range(200):
        n = rnd.randint(1, 7)
        scores = [rnd.randint(-9, 9) for _ in range(n)]
        edges = [(a, b, rnd.randint(0, 6)) for a in range(n) for b in range(a) if rnd.random() < 0.5]
        cost = lambda kept: sum(abs(s) for s, k in zip(scores, kept, strict=True) if (s > 0) != k and s) + sum(c for a, b, c in edges if kept[a] != kept[b])
        assert cost(html_text.least_cut(scores, edges)) == min(cost(k) for k in itertools.product([False, True], repeat=n))


def test_archives_round_trip(spark):
    rnd = random.Random(9)
    pages = [PAGE, "", None, "\r\n\r\nWARC/1.1\r\n", "é中" * 30_000, "x" * 200_000, PAGE, "", "0\r\n\r\n"]
    pages += ["".join(rnd.choices("aé\r\n", k=50)) for _ in range(20)]
    rows = [(i, None if i == 1 else f"http://x/{i}\r\nInjected: 1", p, "extra") for i, p in enumerate(pages)]
    path = new_work_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, first string").repartition(3), path, "2025-01-01T00:00:00Z")
    found = {int(r.page_id): r for r in warc.read_archives(spark, path).collect()}
    assert sorted(found) == list(range(len(pages)))
    data = [(p or "").encode() for p in pages]
    for i, r in found.items():
        first = data.index(data[i])
        assert (r.payload_bytes, r.payload_digest) == (len(data[i]), warc.payload_digest(data[i]))
        if first == i:
            assert r.record_type == "response" and bytes(r.payload) == data[i] and r.refers_to is None
        else:
            assert r.record_type == "revisit" and r.payload is None and r.refers_to == str(first)


def test_long_pages_with_equal_or_no_ids(spark):
    texts = [c * 90_000 for c in "abcde"]
    rows = [(None, "u", texts[0]), (None, "u", texts[1]), (3, "u", texts[2]), (3, "v", texts[3]), (3, "v", texts[3]), (None, None, texts[4]), (None, None, texts[4])]
    path = new_work_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), path, "2025-01-01T00:00:00Z")
    found = warc.read_archives(spark, path).collect()
    assert Counter((r.page_id, r.target_uri, bytes(r.payload).decode()) for r in found) == Counter((None if i is None else str(i), u, t) for i, u, t in rows)
    assert len({r.record_id for r in found}) == len(rows) and all(r.record_type == "response" for r in found)


def test_pages_of_an_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string, text string")
    assert html_text.extract_main_text(pages, html_text.fit_block_classifier(pages)).count() == 0
    path = new_work_dir(spark, "test-archives")
    warc.write_archives(pages, path, "2025-01-01T00:00:00Z")
    assert warc.read_archives(spark, path).count() == 0
