"""Language, quality, toxicity and page extraction on small made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from sessionflow.llm import extraction, language, quality, toxicity

EN = "the cat and the dog of this house were with that man on the old road".split()
DE = "der hund und die katze von dem haus waren mit einem mann auf der alten strasse".split()


def _texts(words, n, size, seed):
    r = random.Random(seed)
    return [" ".join(r.choices(words, k=size)) for _ in range(n)]


def test_language_is_learnt_and_odd_texts_are_unknown(spark):
    rows = [(i, t, "en") for i, t in enumerate(_texts(EN, 40, 30, 1))] + [(100 + i, t, "de") for i, t in enumerate(_texts(DE, 40, 30, 2))]
    trees = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, _texts(EN, 1, 9, 3)[0], 1), (2, _texts(DE, 1, 9, 4)[0] * 9000, 1), (3, None, 1), (4, "", 1), (5, "12 !", 1), (5, "12 !", 1)]
    docs = spark.createDataFrame(asked, "doc_id long, text string, score int")
    got = {r.doc_id: r for r in language.identify(docs, trees, F.col("doc_id")).collect()}
    assert [got[i].language for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert got[3].score == 0 and got[1].score > 0.99
    assert language.identify(docs, None, F.col("doc_id")).count() == 6


def test_code_lengths_are_those_of_the_frozen_counts():
    trees = language.learn({"x": [b"abab"]}, contexts=1)
    # The first a comes from the empty context: two of four, and two kinds of escape. After a, b came twice: two of three.
    bits = language.code_lengths(trees, np.frombuffer(b"ab", np.uint8), np.array([0, 2]))
    assert bits[0, 0] == pytest.approx(np.log2(6 / 2) + np.log2(3 / 2))


def test_driver_receives_counts_instead_of_texts(spark, monkeypatch):
    monkeypatch.setattr(DataFrame, "toLocalIterator", None)
    texts = {"en": _texts(EN, 5, 3000, 1), "de": _texts(DE, 5, 3000, 2)}
    rows = [(i, t, lang) for lang, own in texts.items() for i, t in enumerate(own)]
    got = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    want = language.learn({lang: [t.encode() for t in own] for lang, own in texts.items()})
    assert got.languages == want.languages and (got.step == want.step).all() and (got.bits == want.bits).all()


def test_quality_measures():
    m = quality.measure("a b c x a b c\nq $#\nq $#\n \n \né")
    assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"]) == (12, 14, 4, 1, 6)
    assert quality.measure("a a a a")["n_repeat_words"] == 4
    assert quality.measure("")["n_words"] == 0


def test_quality_votes_reject_junk_and_keep_prose(spark):
    good = _texts(EN, 60, 80, 5)
    junk = [" ".join(w + "###" for w in t.split()) for t in _texts(EN, 10, 80, 6)]
    rows = [(i, t, 1) for i, t in enumerate([*good, *junk, None, "too short", "a b c " * 50])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, votes int")
    kept = {r.doc_id for r in quality.rated(docs).where("kept").collect()}
    assert kept == set(range(60))
    out = quality.good_documents(docs)
    assert out.columns == docs.columns and {r.doc_id for r in out.collect()} == kept
    assert quality.rated(docs.limit(0)).count() == 0


def test_rules_for_latin_script_do_not_vote_on_other_scripts():
    names = [r[0] for r in quality.RULES]

    def voted(text):
        digits = np.base_repr(quality.votes(quality.measure(text)), 3).zfill(len(names))
        return {n: int(d) for n, d in zip(names, digits)}

    russian = voted("Собака и кошка жили в старом доме у дороги, и никто не знал, откуда они пришли. " * 5)
    assert russian["few_stop_words"] == russian["no_lower_case"] == 0
    for junk in ("1234 5678 " * 40, "■■■■ ■■■■ " * 40):
        assert voted(junk)["few_stop_words"] == voted(junk)["no_lower_case"] == 2


def test_toxicity_learns_insults(spark):
    r = random.Random(7)
    texts = _texts(EN, 300, 40, 8)
    toxic = [int(i % 4 == 0) for i in range(300)]
    texts = [t + (" you " + r.choice(["moron", "idiot"]) if x else "") for t, x in zip(texts, toxic)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string").withColumn("whole", F.lit(1))
    labels = spark.createDataFrame([*enumerate(toxic[:200]), (0, None)], "doc_id long, toxic int")
    left = {x.doc_id for x in toxicity.without_toxic(docs, labels).collect()}
    assert left == {i for i in range(300) if not toxic[i]} | {900, 901}
    assert toxicity.train(labels.where("toxic = 1"), docs) is None


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<header>Site name</header><div class="cookie-notice">We use cookies on the site and for that you must agree to all of the terms.</div>
<article><h1>Head&amp;line</h1><!-- x --><div class="ad">Buy now</div><p>Short.<br>One<b>word</b> </p>
<p>The story of the man and the dog is told in this long paragraph, which has all the words that it needs.</p></article>
<section id="comments"><p>This is what I think of the story and it is as long as the paragraph that was above.</p></section>
<script>var a = "</p><p>no</p>";</script><footer>&copy; me</footer></body></html>"""


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    want = "Head&line Short. Oneword The story of the man and the dog is told in this long paragraph, which has all the words that it needs."
    assert extraction.main_text(PAGE) == want
    plain = PAGE.replace("article>", "div>")
    assert extraction.main_text(plain) == want
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (None, "u", ""), (3, "u", "<p <")], "page_id long, url string, html string")
    assert sorted(r.n_chars for r in extraction.extract(pages).collect()) == [0, 0, 0, len(want)]


STORY = "The story of the man and the dog is told in this long paragraph, which has all the words that it needs."
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport and all of the other things that are on this site for you</a></ul>"


@pytest.mark.parametrize("wrapper", ["<main>{}</main>", '<div id="content">{}</div>', "<article>{}</article>"])
def test_link_lists_in_a_wrapper_around_the_page_are_left_out(wrapper):
    page = f"{MENU}<p>Skip to text</p>{MENU}<h1><a href=/1>Title</a></h1><p><a href=/me>Me</a></p><p>{STORY}</p><p>Short.</p><h2>More</h2>{MENU}"
    assert extraction.main_text(wrapper.format(page)) == f"Title {STORY} Short."
    # Without stop words, what is not a link is kept.
    assert extraction.main_text(wrapper.format(f"{MENU}<h1>Ода</h1><p>Один</p><p>{'Слово ' * 20}</p>")) == "Ода Один " + ("Слово " * 20).strip()


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="layout has-sidebar">{}</div>',
        '<div class="no-comments">{}</div>',
        '<div class="content-sidebar-wrap">{}</div>',
        '<form id="form1">{}</form>',
        "<svg/>{}",
        '<math class="x" />{}<svg><text>no</text></svg>',
    ],
)
def test_articles_in_wrappers_are_kept(wrapper):
    comments = '<div id="comments"><article class="comment"><p>I like it.</p></article><article><p>So do I.</p></article></div>'
    for tag in ("article", "main"):
        page = f"<body>{wrapper.format(f'<nav>Menu</nav><{tag}><p>{STORY}</p></{tag}>{comments}')}</body>"
        assert extraction.main_text(page) == STORY
    assert extraction.main_text(f"<p>{STORY}</p>{comments}") == STORY
    assert extraction.main_text(f'<form id="form1"><div id="content"><p>{STORY}</p></div></form>') == STORY
