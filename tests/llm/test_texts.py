"""Token counts, packing, quality rules, language, page text and scores on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.llm import html_text, language_id, packing, quality_rules, suffix_tree, token_counts

DOCS = "doc_id long, text string, lang string, extra string, score double"
WORD = re.compile("[^\x20\x09-\x0D]+")


def rows() -> list[tuple]:
    """Made-up texts in two invented languages, with odd ones: null, empty, blank, very long, repeated."""
    rng = random.Random(5)
    parts = {"aa": ["ba", "lo", "mi", "tu", "ren"], "bb": ["kzi", "wrö", "xq", "yv", "шт"]}
    made = []
    for i in range(120):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(1, 200))]
        made.append((i, " ".join(words) + "\n<|endoftext|> it's  12", lang, "x", 0.5))
    long = "word's \n\n" * 30_000
    odd = [None, "", " \t\n", long, "####", made[0][1], made[0][1], "a" * 5000]
    return made + [(1000 + i, t, None, None, None) for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts_equal_the_tokenizer(docs, tokenizer):
    found = {r.doc_id: r for r in token_counts.count_tokens(docs).collect()}
    for doc_id, text, *_ in rows():
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert found[doc_id][1:] == (len((text or "").encode()), n, n > 1024)
    assert token_counts.count_tokens(docs.limit(0)).count() == 0


def test_packing_is_whole_gapless_and_tight(docs, tokenizer):
    pieces = packing.pack(docs).toPandas().sort_values(["sequence_id", "offset"])
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows()}
    for p in pieces.itertuples():
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert len(part) == p.length and zlib.crc32(part.tobytes()) == p.ids_crc32
    assert pieces.groupby("doc_id").length.sum().to_dict() == {i: len(x) for i, x in ids.items()}
    sizes = pieces.groupby("sequence_id").length
    assert ((sizes.cumsum() - pieces.length) == pieces.offset).all() and sizes.sum().max() <= 2048
    assert sizes.ngroups <= math.ceil(pieces.length.sum() / 2048) + 1
    assert packing.pack(docs.limit(0)).count() == 0


def test_quality_counts_and_keeping_good_documents(spark, docs):
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (99999, 0)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules.judge(docs, labels).collect()}
    for doc_id, text, *_ in rows():
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        counts = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)))
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        assert tuple(found[doc_id])[1:] == (*counts, len(again), failed, not failed)


def test_cutoffs_hold_the_false_rejection_bound(spark):
    # Invented labels: bad documents are full of signs, one good one in a thousand has some.
    made = [("en", 1, 1 if i % 1000 == 0 else 0) for i in range(5000)] + [("en", 0, 40)] * 500 + [("xx", 0, 40)] * 5
    counts = spark.createDataFrame(made, "stratum string, quality int, n_symbols long")
    counts = counts.selectExpr("*", "100L n_words", "500L word_chars", "10L n_lines", "0L n_dup_lines", "0L n_repeat_words")
    assert {r.stratum: r.cutoffs for r in quality_rules.choose_cutoffs(counts).collect()} == {"en": {"symbols": 0.05}}
    tail = spark.range(1).select(quality_rules.binomial_tail("20L", "2L", 0.1)).first()[0]
    assert tail == pytest.approx(sum(math.comb(20, k) * 0.1**k * 0.9 ** (20 - k) for k in range(3)))


def test_held_out_languages_are_told_apart(docs):
    held = F.col("doc_id") % 4 == 0
    model = language_id.learn(docs.where(~held))
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    right = [found[i].lang_pred == lang for i, _, lang, *_ in rows() if lang and i % 4 == 0]
    assert sum(right) >= 0.95 * len(right)
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1004)] == ["und"] * 4
    nothing = language_id.identify(docs, language_id.learn(docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_scores_have_an_exact_baseline(docs):
    train = F.col("doc_id") % 3 != 0
    found = {r.doc_id: r for r in suffix_tree.score_texts(docs, train).collect()}
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    words = {i: [*WORD.findall((t or "").translate(lower)), None] for i, t, *_ in rows()}
    counts = Counter(w for i, ws in words.items() if i % 3 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws)
        assert found[i][1:5] == (i % 3 == 0, len(ws), sum(counts[w] > 0 for w in ws), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert suffix_tree.score_texts(docs, F.lit(False)).count() == len(words)


def test_page_text_without_its_surroundings(spark):
    # An invented page template.
    page = """<html><head><title>no</title></head><body class="home"><div class="nav-menu"><a href="/">no</a></div>
      <div class="post-body12"><header><h1>T&eacute;st</h1></header><p>a<b>b</b>  c<p>d<br>e<ul><li>f<li>g</ul>
      <script>var x = "</p>no";</script><aside>no</aside></div><section id="comments"><p>no</p></section><footer>no"""
    made = [(1, "http://A.example/x", page), (2, "http://a.example/y", page[:300]), (3, None, None), (4, "", "plain")]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages).collect()}
    assert found[1] == ("Tést ab c d e f g", 17)
    assert found[3] == ("", 0) and found[4] == ("plain", 5) and found[2][0].startswith("Tést")
    assert html_text.extract_text(pages.limit(0)).count() == 0


ARTICLE = "<h1>A title</h1><p>First words of the text, which go on for a while.</p><p>More of the same text, and then some more.</p>"
WHOLE = "A title First words of the text, which go on for a while. More of the same text, and then some more."
AROUND = '<div class="menu"><a href="/">Home</a></div>{}<div id="comments"><p>A reader says that this is wrong.</p></div>'


@pytest.mark.parametrize(
    "html,text",
    [
        ("<html><head><title>x</title><meta charset=utf-8><body>" + AROUND.format(f"<article>{ARTICLE}</article>"), WHOLE),
        (f'<body class="x"><div class="no-sidebar comments-open">{AROUND.format(f"<div>{ARTICLE}</div>")}</div>', WHOLE),
        (AROUND.format(f'<div id="main"><header><h1>A title</h1></header><div class="text">{ARTICLE[16:]}</div></div>'), WHOLE),
        (AROUND.format(f'<main><h1>A title</h1><p>An introduction.</p><div class="text">{ARTICLE[16:]}</div></main>'), WHOLE[:7] + " An introduction." + WHOLE[7:]),
        (
            AROUND.format(f'<article>{ARTICLE}<p class="market-share">Its share of the market rose again last year, by far more than expected.</p>'
                          '<p class="share">Share <a href="/">here</a></p></article>'),
            WHOLE + " Its share of the market rose again last year, by far more than expected.",
        ),
    ],
)
def test_whole_articles_of_common_kinds_of_page(html, text):
    """Invented pages: an open head, wrappers named after what they lack, titles beside the text, ambiguous names."""
    assert html_text.main_text(html, None) == text


def test_a_host_with_two_templates(spark):
    one = AROUND.format(f'<div class="story">{ARTICLE}</div>')
    two = AROUND.format(f'<main><section class="lead"><h1>Other</h1></section><section class="body">{ARTICLE[16:]}</section></main>')
    pages = [(i, f"http://a.example/{i}", two if i % 5 == 0 else one) for i in range(20)]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: "Other" + WHOLE[7:] if i % 5 == 0 else WHOLE for i in range(20)}
