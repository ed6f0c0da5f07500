"""Main text on held-out layouts and stored pages; likelihoods against shuffled text."""

import html
import random
import re

import numpy as np
import pytest

from registry_lake.llm import queries as Q
from registry_lake.llm.main_text import Extractor, _marginals, blocks_of, default_field, extract_main_text
from registry_lake.llm.masked_lm import Network, score_likelihood
from registry_lake.llm.page_layouts import labelled_page


@pytest.fixture(scope="module")
def extractor():
    return Extractor(default_field())


def test_held_out_layouts(extractor):
    rng, right, kept, wanted = random.Random(123), 0, 0, 0
    for _ in range(200):
        page = labelled_page(rng)
        found = extractor.text("".join(x for x, _ in page)).split("\n")
        main = [" ".join(x.split()) for x, label in page if label == 1]
        right, kept, wanted = right + len(set(found) & set(main)), kept + len(found), wanted + len(main)
    assert right / kept > 0.98 and right / wanted > 0.98


def test_stored_pages(spark, sf001):
    source = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for r in Q.page_texts(spark, sf001).collect():
        article = re.search(r"<article>(.*)</article>", source[r.page_id], re.S)[1]
        parts = [" ".join(html.unescape(re.sub("<[^>]+>", "", p)).split()) for p in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n".join(p for p in parts if p)
        assert r.n_chars == len(r.text)


def test_odd_pages(spark, extractor):
    assert [b.text for b in blocks_of("<p>a &amp; b<p>c<br>d&nbsp; e<div>f<!-- x --></div><script>if(1<2)</script>g <i>h")] == ["a & b", "c d e", "f", "g h"]
    assert extractor.text("") == "" and blocks_of("<div><p></div></p></x>") == [] and blocks_of("<<<>") == blocks_of("<<<>")
    rows = extract_main_text(spark.createDataFrame([(None, 1), ("", 2), ("<article><p>" + "long text " * 50_000, 3)], "html string, text int")).collect()
    assert [len(r.text) for r in rows] == [0, 0, 499_999]


def test_simple_pages_linked_sources_and_asides(extractor):
    """Made-up pages: text right in the body, a linked list in an article, an aside, a script that ends late."""
    one, two = "The council met on Monday to discuss the new bridge.", "It will decide next month, after a public hearing."
    assert extractor.text(f"<html><body><p>{one}</p><p>{two}</p></body></html>") == f"{one}\n{two}"
    sources = "<h2>Sources</h2><ul><li><a href='/a'>Minutes of the council</a></li><li><a href='/b'>Plan of the bridge</a></li></ul>"
    page = f"<body><nav><a href='/'>Home</a></nav><article><h1>Bridge</h1><p>{one}</p><aside><p>Also read our other stories.</p></aside><p>{two}</p>{sources}</article></body>"
    assert extractor.text(page) == "\n".join(["Bridge", one, two, "Sources", "Minutes of the council", "Plan of the bridge"])
    assert [b.text for b in blocks_of("<script src='a.js' async/>var x = 1;</script><p>&<b>amp;</b> x<svg/> y</p>")] == ["&amp; x y"]


@pytest.mark.parametrize("between", ["</head><body>", "<body>", ""])
def test_head_without_end_tag(between):
    page = f"<html><head><meta charset=utf-8><title>Name</title><style>p {{}}</style>{between}<article><p>First.<p>Second.</article>"
    assert [b.text for b in blocks_of(page)] == ["First.", "Second."]


def test_marginals_equal_enumeration():
    scores, stay, start = np.array([0.3, -1.0, 2.0, 0.1]), 0.7, -0.4
    total, main, both = 0.0, np.zeros(4), 0.0
    for labels in np.ndindex(2, 2, 2, 2):
        same = sum(a == b for a, b in zip(labels, labels[1:]))
        weight = np.exp(np.dot(labels, scores) + stay * same + start * labels[0])
        total, main, both = total + weight, main + weight * np.array(labels), both + weight * same
    found = _marginals(scores, stay, start)
    assert np.allclose(found[0], main / total) and np.isclose(found[1], both / total)


def test_digit_probabilities_sum_to_one():
    context = np.tile(np.array([[5, 9, 0, 77]], dtype=np.int32), (4096, 1))
    assert np.isclose(np.exp(Network().log_likelihood(context, np.arange(4096))).sum(), 1, atol=1e-3)


def test_shuffled_text_is_less_likely(spark):
    # Made-up grammar: every word is followed by one of two others.
    rng = random.Random(4)
    follow = {i: [rng.randrange(60), rng.randrange(60)] for i in range(60)}
    texts = []
    for _ in range(600):
        word, own = rng.randrange(60), []
        for _ in range(150):
            own.append(f"w{word}")
            word = rng.choice(follow[word])
        texts.append(own)
    mixed = [rng.sample(t, len(t)) for t in texts[:50]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts + mixed)] + [(1000, None), (1001, "!!")]
    found = {r.doc_id: r for r in score_likelihood(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), rounds=16).collect()}
    assert len(found) == len(rows) and found[1000].log_likelihood == 0 and found[1001].mean_log_likelihood is None
    better = [found[i].mean_log_likelihood > found[600 + i].mean_log_likelihood + 0.2 for i in range(50)]
    assert np.mean(better) > 0.95
    assert score_likelihood(spark.createDataFrame([], "doc_id long, text string")).count() == 0
