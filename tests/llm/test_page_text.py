"""Main text of made-up pages from several templates."""

import re
import time
from html import unescape

import pytest

from spikewatch.llm.page_text import host_templates, main_texts, page_text
from spikewatch.sources.tables import read_table

SCHEMA = "page_id long, url string, html string, host string, text int"
BLOG = ("<html><body class='blog'><div id='top-menu'>Home</div><div class=cookie-notice>We bake</div>"
        "<div class='post'><h1>Title {i}</h1><p>First <b>bo</b>ld &amp; {i}</p><div class='ad'>Buy</div>"
        "<form>Name <input></form><p>Second\n\n line</p></div><section id=comments><p>Nice!</p></section>"
        "<aside>Side</aside><footer>(c)</footer></body></html>")
NEWS = ("<!DOCTYPE html><body><header><h1>Paper</h1></header><nav><ul><li>A</ul></nav><!-- <article>no</article> -->"
        "<article><h1>News {i}</h1><p>It <a href='x'>rains</a>.<br>A lot<div class=\"reader-comments\"><p>Oh</p></div>"
        "<script>var x = '</article>';</script><p>&lt;b&gt; caf&eacute;</article><footer>end</footer>")


def test_templates_and_texts(spark):
    rows = [(i, f"http://blog.org/{i}", BLOG.format(i=i), "h", 1) for i in range(12)]
    rows += [(100 + i, f"https://News.org/{i}?q", NEWS.format(i=i), "h", 1) for i in range(12)]
    rows += [(200, "http://news.org/x", None, "h", 1), (201, None, "<p>only &copy; text</p>", "h", 1), (202, "http://a.b/", "", "h", 1),
             (203, "http://blog.org/odd", "<main><p>another layout</main><p>rest", "h", 1), (204, "x", "a < b", "h", 1), rows[0]]
    pages = spark.createDataFrame(rows, SCHEMA)
    slots = {r.host: r.slot for r in host_templates(pages).collect()}
    assert slots["blog.org"] == "div post" and slots["news.org"] == "article"
    got = main_texts(pages).collect()
    assert len(got) == len(rows)
    for r in got:
        i = r.page_id
        want = {200: "", 201: "only © text", 202: "", 203: "another layout", 204: "a < b"}.get(i) if i >= 200 else (
            f"Title {i} First bold & {i} Second line" if i < 100 else f"News {i - 100} It rains. A lot <b> café")
        assert r.text == want
    assert main_texts(pages.limit(0)).count() == 0


def test_articles_of_the_stored_pages(spark, data_root):
    pages = read_table(spark, f"{data_root}/sf0.01", "pages")
    source = {r.page_id: r.html for r in pages.collect()}
    for r in main_texts(pages).collect():
        article = source[r.page_id].split("<article>")[1].split("</article>")[0]
        assert r.text == " ".join(unescape(re.sub(r"<(?!/?b>)[^>]*>", " ", article).replace("<b>", "").replace("</b>", "")).split())


def test_slots_without_telling_names(spark):
    """Made-up hosts: the article is where the text differs, whatever its element is called."""
    menu = "<div class='c3'><ul><li><a href='/'>Start</a><li><a href='/x'>Themen</a></ul>Willkommen bei uns</div>"
    plain = "<body><div class='w'>" + menu + "<div class='{slot}'><div class='k1'><h1>Titel {i}</h1></div>" \
        "<div class='k2'><p>Satz {i} steht hier.</p><p>Immer gleich.</p></div><div class='k3'>Gefallen? Weitersagen!</div>" \
        "</div><div class='c9'><p>Wetter: heiter</p></div></div></body>"
    rows = [(i, f"http://a.de/{i}", plain.format(slot="c12", i=i), "", 0) for i in range(10)]
    rows += [(10 + i, f"http://b.de/{i}", plain.format(slot="c12" if i % 2 else "inhalt", i=10 + i), "", 0) for i in range(10)]
    got = main_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Titel {i} Satz {i} steht hier. Immer gleich." for i in range(20)}


def test_names_that_only_contain_a_listed_word():
    for name in ("post category-social-media", "has-sidebar", "tag-search", "no-comments", "sidebar"):
        assert page_text(f"<main><article class='{name}'><p>All of it</article></main>") == "All of it"
    page = "<article><p>Start of it<section id='related-work'>Others</section><div class='comments'>Nice</div></article>"
    assert page_text(page) == "Start of it Others"
    assert page_text("<article><div class='widget'><p>Nearly all of the text</div><p>End</article>") == "Nearly all of the text End"


@pytest.mark.parametrize("wrapped", [True, False])
def test_host_with_many_equally_frequent_templates(spark, wrapped):
    """Made-up host whose pages follow eight templates with neutral names."""
    def page(i, k):
        parts = (f"<div class='m{k}'><a href='/'>Start</a> Willkommen im Teil {k}</div>"
                 f"<div class='a{k}'><h1>Titel {i}</h1><p>Satz {i} steht hier.</p></div><div class='f{k}'>Impressum {k}</div>")
        return f"<html><body>{f'<div class=w{k}>{parts}</div>' if wrapped else parts}</body></html>"

    rows = [(i, f"http://c.de/{i}", page(i, i % 8), "", 0) for i in range(80)]
    got = main_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Titel {i} Satz {i} steht hier." for i in range(80)}


def test_tags_end_as_in_a_browser():
    for page, text in [("<article><a href=\"x\"\">hello</a> world</article>", "hello world"), ("<p title=it's>one</p> two", "one two"),
                       ("<p title='a > b'>one", "one"), ("<a href=/?q=\"x>one</a> two", "one two"), ("one <!--> two", "one two"),
                       ("one</ x> two<?php y ?> 1 < 2", "one two 1 < 2"), ("one <a href=\"x>two</a>", "one"), ("one <b", "one")]:
        assert page_text(page) == text


def test_broken_markup_of_a_megabyte():
    began = time.monotonic()
    assert page_text("one" + "<a " * 400_000) == "one"
    assert page_text("one" + "<a b=\"" * 200_000) == "one"
    assert page_text("one" + "<div>" * 100_000 + "</p>" * 200_000 + "two") == "one two"
    assert page_text("<p>" + "word " * 200_000) == ("word " * 200_000).strip()
    assert time.monotonic() - began < 20
