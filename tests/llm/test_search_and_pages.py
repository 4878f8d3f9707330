"""Top-k search against full scores, and text extraction on held-out and odd pages."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evmart.llm import main_text, top_k
from evmart.llm.labelled_pages import make_page
from evmart.llm.page_blocks import read_blocks


def test_best_vectors_equal_those_of_all_scores(spark):
    random = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in random.normal(size=8)]) for i in range(600)]
    vectors += [(i, vectors[0][1]) for i in range(600, 700)]  # a vector that many rows repeat
    odd = [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, []), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    table = table.select("vec_id", top_k.quantise("embedding").alias("vector"))
    found = top_k.top_k(table, table.where("vec_id % 20 = 0"), top=7).collect()
    ids, matrix = np.array([i for i, _ in vectors]), np.floor(64 * np.array([v for _, v in vectors])).astype(int)
    expected = set()
    for i in range(0, 700, 20):
        scores = matrix @ matrix[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:7]
        expected |= {(i, rank, int(j), int(scores[j])) for rank, j in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert top_k.top_k(table.limit(0), table).count() == 0


def test_main_text_of_unseen_and_odd_pages(spark):
    field = main_text.train(make_page(seed) for seed in range(300))
    right = total = 0
    for seed in range(5000, 5100):
        html, labels = make_page(seed)
        found = main_text.label_blocks(field, read_blocks(html))
        right, total = right + int((found == np.array(labels)).sum()), total + len(labels)
    assert right / total > 0.97
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav><article>'
        "<h1>A&amp;B</h1><p><b>First &lt;part&gt;\n of  the&nbsp;text.<br><p>Second part.</p></article>"
        '<div class="comments"><p>I liked it.</p></div><footer>&copy; us'
    )
    pages = spark.createDataFrame([(1, "u", page, "old"), (2, "u", None, ""), (3, None, "", "")], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages, field).collect()}
    assert found == {1: "A&B\nFirst <part> of the text.\nSecond part.", 2: "", 3: ""}


MARKUP = (
    "<![foo[bar]]> <![CDATA[x>y]]> <![ <! <!-- --> <!doctype <!DOCTYPE[<!ENTITY ]> < </ > <p> </p> <title> </title> text &amp; "
    "&#xD800; &#99999999999; & <a\thref='x '> \" <script> </script> <div\tclass=x\tid> </div> <?php ?> \0 <br/> <svg/> <body> <head>"
).split(" ")


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(MARKUP) | st.text(max_size=3), max_size=15))
def test_broken_markup_is_read(parts):
    assert all(block.text.strip() for block in read_blocks("".join(parts)))


# pages written by hand for this test, in layouts that the training pages don't have
BLOG = """<!DOCTYPE html><html><head><title>Bread - Oven Notes</title></head><body class="single-post">
<div id="masthead" class="site-header"><a href="/">Oven Notes</a><ul class="menu-primary"><li><a href="/a">Recipes</a><li><a href="/b">About</a></ul></div>
<div id="content"><div class="post hentry"><h1 class="entry-title">*Bread at home</h1><div class="entry-content">
<p>*Mix the flour with the water and leave it for an hour before the salt goes in.</p>
<p>*Fold the dough four times, <em>gently</em>, and let it rest overnight.</p>
<div class="sharedaddy"><a href="#">Share on Foo</a> <a href="#">Send</a></div></div></div>
<div id="comments" class="comments-area"><h2>3 comments</h2><ol><li>Ann: lovely crumb!</li><li>Bo: mine was flat</li></ol></div></div>
<div id="secondary" class="widget-area"><h3>Recent posts</h3><ul><li><a href="1">Rye</a></li></ul></div></body></html>"""
TABLE = """<title>Mills</title><table width=100%><tr><td colspan=2><a href=i>Home</a> | <a href=n>News</a> | <a href=c>Contact</a></td></tr>
<tr><td width=150><a href=1>Archive</a><br><a href=2>Links</a></td><td><font size=5>*The old mill</font>
<p>*The mill stood by the river for two hundred years until the flood took the wheel.
<p>*It was never built again, but the stones can still be seen.</td></tr></table>"""
NEWS = """<html><body><header><nav><a href=/>Top</a><a href=/w>World</a></nav></header>
<div class="cookie-banner"><p>We use cookies to improve your visit.</p><button>Accept</button></div><main><article><h1>*Bridge reopens</h1>
<p>*The bridge over the bay was opened to cars again on Monday.</p><blockquote><p>*It feels like getting an old friend back.</p></blockquote>
<div class="ad-slot">Advertisement: buy new tyres today</div><ul><li>*Length: 900 metres</li></ul><p>*Lorries have to wait.</p></article>
<aside class="related"><h2>Related stories</h2><a href=1>Ferry stops</a></aside></main><footer><p>Terms of use</p></footer></body></html>"""


@pytest.mark.parametrize("page", [BLOG, TABLE, NEWS])
def test_main_text_in_other_layouts(page):
    """Blocks of the article start with a star here, which is taken off before the extraction."""
    field = main_text.train(make_page(seed) for seed in range(main_text.TRAINING_PAGES))
    wanted = [block.text[1:] for block in read_blocks(page) if block.text.startswith("*")]
    assert main_text.extract(field, page.replace("*", "")).split("\n") == wanted
