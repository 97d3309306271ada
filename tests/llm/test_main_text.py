"""The main text of made-up pages with known articles."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from prepkit.llm import main_text

WORDS = "river stone &amp; bridge caf&eacute; under 5&nbsp;km <b>old</b> walls <a href='/x?a=1>0'>near</a> the harbour".split(" ")
MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/news'>All our news</a></li></ul></nav>"
ADVERT = "<div class='promo-box7'>Buy one of these now, and buy another one tomorrow at half the price</div>"


def _page(rng: random.Random, marked: bool = True) -> tuple[str, str]:
    blocks = [" ".join(rng.choice(("stone", "bridge", "caf&eacute;", "a &lt; b", "<b>old</b>", "near\n the"))
                       for _ in range(rng.randrange(1, 60))) for _ in range(rng.randrange(1, 8))]
    body = "".join(f"<p>{b}" + "</p>" * rng.randrange(2) for b in blocks)
    plain = [" ".join(b.replace("<b>", "").replace("</b>", "").replace("&eacute;", "é").replace("&lt;", "<").split())
             for b in blocks]
    around = ("<article>", "</article>") if marked else ("<div>", "</div>")
    html = (f"<!DOCTYPE html><html><head><title>No text</title><script>if (a<b) t='</p>';</script></head><body>{MENU}"
            f"<!-- <p>no --> {ADVERT}{around[0]}<h1>A title</h1>{body}{around[1]}<footer>&copy; us</footer>")
    return html, "\n".join(["A title", *plain])


@pytest.fixture(scope="module")
def weights(spark):
    rng = random.Random(8)
    rows = [(f"u{i}", _page(rng)[0]) for i in range(60)] + [("none", None), (None, "<p>no article"), ("", "<article")]
    return main_text.fit(spark.createDataFrame(rows, "url string, html string"))


def test_learned_weights_find_articles_that_no_element_marks(spark, weights):
    assert weights.cost("li") > 0.9 and weights.cost("p") < 0.1 and "promo" in weights.surroundings
    rng = random.Random(9)
    pages = [_page(rng, marked=i % 2 == 0) for i in range(80)]
    table = spark.createDataFrame([(i, html, 1) for i, (html, _) in enumerate(pages)], "id int, html string, text int")
    got = {r.id: r.text for r in main_text.with_main_text(table, weights).collect()}
    assert got == {i: text for i, (_, text) in enumerate(pages)}


def test_surroundings_inside_and_around_an_article_are_left_out(weights):
    page = """<body class="with-sidebar"><header>My site</header><div id="page-with-sidebar"><div class="cookie-notice">We use
      cookies for ever and ever and ever</div><article><header><h1>Title</h1></header><p>First <i>li</i>ne.<div class="ad">Buy this
      now, buy this now, buy this now</div><ul><li>one<li>two</ul><form>Your name <button>Send</button></form><p>Last<br>line.
      </article><section class="comments"><article class="comment">Great, great, great, I like it all</article></section></div>"""
    assert main_text.extract(page, weights) == "Title\nFirst line.\none\ntwo\nLast line."


def test_odd_pages(spark, weights):
    pages = [None, "", "  ", "plain text", "<p>One", "<", "a < b", "<b><p>one</b> two</p>", "<p " * 50_000, "<!--" * 50_000,
             "<a title=\"x" * 50_000, MENU, "&am &amp &#x41;", "<p>日本語の文章です。</p>"]
    want = ["", "", "", "plain text", "One", "<", "a < b", "one two", "", "", "", "", "&am & A", "日本語の文章です。"]
    table = spark.createDataFrame(list(enumerate(pages)), "id int, html string").withColumn("url", F.lit("same"))
    assert [r.text for r in sorted(main_text.with_main_text(table, weights).collect())] == want
    empty = table.where("false")
    assert main_text.with_main_text(empty, main_text.fit(empty)).count() == 0
