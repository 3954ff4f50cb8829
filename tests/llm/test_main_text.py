"""Main text of pages of several made-up sites."""

from __future__ import annotations

import random
import time

import pytest

from encore.llm.main_text import Page, Tags, extract_main_text, main_text

LONG = "It rained all day and the river rose above the old stone bridge near the mill. "

BLOG = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head>
<body class="has-sidebar"><div id="page"><div class="cookie-notice">We use cookies.</div>
<div class="site-header"><a href="/">Home</a> Blog of blogs</div>
<ul class="main-menu"><li><a href="/a">A</a><li><a href="/b">B</a></ul>
<div class="content"><div class="post post-{n}"><h1>Title {n}</h1>{text}
<form><input name="q"><label>Search</label></form><div class="share-buttons">Share this</div></div>
<div class="talk">{talk}</div></div>
<div class="sidebar">Recent posts</div></div><footer>Contact</footer></body></html>"""


def blog(n, text, talk=""):
    return BLOG.format(n=n, text=text, talk=talk)


@pytest.mark.parametrize("html,text", [
    ("<article><h1>A &amp; B</h1><p>One\n  two<b>three</b><br>four<p>five</article><footer>x</footer>",
     "A & B One twothree four five"),
    ("<body><nav>Menu</nav><main><p>Some text.</p><aside>See also</aside></main>", "Some text."),
    ("<article><header><h1>Title</h1><span>By me</span></header><p>Text &lt;b&gt; &#233;&nbsp;x",
     "Title Text <b> é x"),
    ("<table><tr><td class=menu>Home<td><p>a<p>b<tr><td>c</table>", "a b c"),
    ("<div class=\"x>y\" title='</div>'>a < b <!-- > no --> c</div", "a < b c"),
    ("<article><p>Yes</p><section id=comments><article>First!</article></section></article>", "Yes"),
    ("<p hidden>no</p><div style='display: none'>no</div><p>yes", "yes"),
    ("", ""), ("<nav>Menu</nav>", ""), ("plain text only", "plain text only"),
    ("<script>never closed", "never closed"),
])
def test_one_page(html, text):
    assert main_text(html, Tags()) == text


def test_pages_of_a_host_decide_together(spark):
    rows = [(n, f"http://blog.example.org/{n}", blog(n, f"<p>{LONG * 3}<p>{LONG}")) for n in range(8)]
    # A short post below long talk, on the same host and on one without other pages.
    odd = blog(9, "<p>Short.", f"<p>{LONG * 9}")
    rows += [(9, "https://me@BLOG.example.org:80/9?x", odd), (10, "http://other.example.org/", odd),
             (11, None, blog(11, f"<p>{LONG}")), (None, "no url", None)]
    pages = spark.createDataFrame([(*r, "h", "p", 1) for r in rows],
                                  "page_id int, url string, html string, host string, "
                                  "paths string, text int")
    found = {r["page_id"]: r for r in extract_main_text(pages).collect()}
    assert len(found) == len(rows)
    for n in range(8):
        assert found[n]["text"] == f"Title {n} " + (LONG * 4).strip()
        assert found[n]["n_chars"] == len(found[n]["text"])
    assert found[9]["text"] == "Title 9 Short."
    assert LONG in found[10]["text"]
    assert found[11]["text"] == "Title 11 " + LONG.strip()
    assert (found[None]["text"], found[None]["url"]) == ("", "no url")
    assert extract_main_text(pages.limit(0)).count() == 0


def test_broken_pages_take_linear_time():
    n = 30_000
    for part in ("<div>", "<!--", '<a b="', "<", "<td><div></tr>", "<script>", "<li>", "<p>a",
                 "<table><td></div>", "<i></b>", "&"):
        start = time.process_time()
        main_text(part * n, Tags(), ("div>div",))
        assert time.process_time() - start < 10


def test_any_markup_gives_a_text():
    rng = random.Random(3)
    pieces = ["<div>", "</div>", "<p>", "</p>", "<table>", "</table>", "<td>", "</td>", "<tr>", "<li>",
              "<ul>", "</ul>", "a ", "<span class=ad>", "</span>", "<h1>", "</h1>", "<header>", "</a>"]
    for _ in range(2000):
        html = "".join(rng.choices(pieces, k=30))
        page = Page(html, Tags())
        assert page.path(page.main()).count(">") < 30
        assert len(main_text(html, Tags())) <= len(html)
