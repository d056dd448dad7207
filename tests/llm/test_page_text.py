import html as entities
import itertools
import re
import time

import numpy as np
import pytest

from vitalspark.llm.page_text import Block, BlockLabels, BlockReader, N_FEATURES, extracted_pages, fit_on_marked_pages, main_text
from vitalspark.sources.tables import read_table

LONG = "A sentence of the article that goes on for some more words, as they do."
PAGE = f"""<html><head><title>No</title></head><body><div id="cookie-notice">We use cookies.</div>
<header class="site-header"><a href="/">Home</a></header><ul class="menu"><li><a href="/a">One</a><li><a href="/b">Two</a></ul>
<div class="post-content"><h1>A &lt;title&gt;</h1><p>{LONG} One<br>two &amp;\n three.</p><script>var a = "</p>";</script><!-- no --><p>{LONG} <b>Bold</b> end.
<p>{LONG}</p><form><p>Your mail</p><button>Send</button></form></div>
<div class="sidebar"><p>{LONG}</p></div><section id="comments"><h3>Comments</h3><p>I was here first and this is what I think of it all.</p></section>
<footer>&copy; 2026 Site</footer></body></html>"""


@pytest.fixture(scope="module")
def model(spark, data_root):
    return fit_on_marked_pages(read_table(spark, f"{data_root}/sf0.001", "pages"))


def test_articles_of_all_pages(spark, sf01):
    def plain(page):
        article = re.search(r"<article>(.*?)</article>", page, re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", article)
        texts = [" ".join(entities.unescape(re.sub("<br>", " ", b).replace("<b>", "").replace("</b>", "")).split()) for b in blocks]
        return "\n\n".join(t for t in texts if t)

    want = {r.page_id: plain(r.html) for r in read_table(spark, sf01, "pages").collect()}
    got = {r.page_id: r.text for r in extracted_pages(spark, sf01).collect()}
    assert got == want


def test_page_without_an_article_element(spark, model):
    """An invented page with the parts that the text leaves out."""
    table = spark.createDataFrame([(PAGE,), (None,), ("",), ("<p",), ("<![x[ <b>",), ("&" * 1000,), ("<article><p>" + LONG + "</p>" * 9,), ("<div>" * 3000 + LONG,)], "html string")
    got = [r[0] for r in table.select(main_text(model, table.html)).collect()]
    assert got[0].split("\n\n") == ["A <title>", f"{LONG} One two & three.", f"{LONG} Bold end.", LONG]
    assert got[1] == got[2] == "" and got[6] == LONG


def test_decoding_is_the_best_of_all_labellings():
    rng = np.random.default_rng(1)
    for n in range(7):
        labels = BlockLabels(rng.standard_normal(N_FEATURES), rng.standard_normal((2, 2)))
        blocks = [Block("x", rng.standard_normal(N_FEATURES)) for _ in range(n)]
        value = lambda ys: sum(y * (b.features @ labels.weights) for b, y in zip(blocks, ys)) + sum(labels.following[a][b] for a, b in zip(ys, ys[1:]))
        assert labels.decode(blocks) == [bool(y) for y in max(itertools.product((0, 1), repeat=n), key=value)]


def test_no_pages(spark):
    model = fit_on_marked_pages(spark.createDataFrame([], "html string"))
    assert model.decode(BlockReader(PAGE).blocks)[0] in (True, False)


def test_every_table_teaches(spark):
    """Invented pages: one among many copies, one with a long menu, and one without an article element."""
    page = lambda i, menu=3: "<nav>" + "<p>Home</p>" * menu + f"</nav><article><h1>Title</h1><p>{LONG} {i}</p></article>"
    copied = spark.range(20_000).selectExpr("id").crossJoin(spark.createDataFrame([(page(0),)], "html string")).select("html")
    few = spark.createDataFrame([(page(i),) for i in range(1, 4)], "html string")
    named = spark.createDataFrame([(page(0).replace("article>", "div>"),), (PAGE,)], "html string")
    for table in (copied.union(few), spark.createDataFrame([(page(0, 400),)], "html string"), named):
        model = fit_on_marked_pages(table)
        for html, text in table.distinct().select("html", main_text(model, table.html)).collect():
            assert LONG in text and "Home" not in text, html[:200]


@pytest.mark.parametrize("part", ["<a ", "<!--", "<div>x", "<b>x", "<li>x", "</p>x", "<div></ul>", "<p><b>x", "&a", "<"])
def test_malformed_pages_take_time_in_proportion(part):
    """Invented pages of one broken part, repeated to a megabyte."""
    start = time.process_time()
    blocks = BlockReader(f"<p>{LONG}</p>" + part * (1_000_000 // len(part))).blocks
    assert blocks[0].text == LONG and time.process_time() - start < 60
