"""Main text of made-up pages, and of landed ones against Python's own HTML parser."""

from __future__ import annotations

import os
from html.parser import HTMLParser

import pytest

from ridesnap.llm.html_text import extract_text, main_text, run_main_text

LONG = "The river was high in the spring of that year and it took the old bridge with it."
MORE = "It is said that the town had to wait for a new one until the end of the war."

# Pages made up for this test, and the text they should give.
PAGES = {
    "article": (f"<nav><a href=/>Home</a></nav><article><h1>Bridge</h1><p>{LONG}<p>Gone.</article><footer>x</footer>",
                f"Bridge {LONG} Gone."),
    "no article element": (f"<div id=top-menu>Start</div><div class='text'><h1>Bridge</h1><p>{LONG}</p><p>Gone.</p></div>"
                           f"<ul><li><a href=1>{MORE}</a></li></ul>", f"Bridge {LONG} Gone."),
    "parts inside an article": (
        f"<article><header><h1>Bridge</h1></header><p>{LONG}</p><div class='ad-slot'>{MORE}</div><p>Short.</p>"
        f"<form>{MORE}</form><aside>{MORE}</aside><section id='comments'><article class='comment'><p>{MORE}</p></article>"
        f"</section><footer>{MORE}</footer></article>", f"Bridge {LONG} Short."),
    "page parts": (f"<body class='has-sidebar'><header>{MORE}</header><div role='dialog'>{MORE}</div>"
                   f"<div class=cookieNotice>{MORE}</div><main><p>{LONG}</p></main><div hidden>{MORE}</div></body>", LONG),
    "open menu": (f"<nav><ul><li>Home<article><p>{LONG}</p></article>", LONG),
    "open advert": (f"<article><p class=ad>{MORE}<p>{LONG}</article>", LONG),
    "link lists": (f"<article><p>{LONG}</p><ul><li><a href=1>More on this</a><li><a href=2>And this</a></ul></article>", LONG),
    "markup in words": (f"<article><p>{LONG} wa<b>t</b>er<br>level &lt;5&nbsp;m &amp;amp; a&#x301; 3 < 4</p></article>",
                        f"{LONG} water level <5 m &amp; á 3 < 4"),
    "scripts": (f"<script>'<article>{MORE}</article>'</script><style>p{{}}</style><!-- <p>{MORE}</p> -->"
                f"<article title='a > b' lang=x><p>{LONG}</p></article>", LONG),
    "quotes": (f"<article><p data-x=don't>{LONG}</p><p title=\"it's > that\">{MORE}</p></article>", f"{LONG} {MORE}"),
    "many links in a text": (f"<article><p>{LONG} <a href=1>{LONG}</a> {MORE}</p></article>", f"{LONG} {LONG} {MORE}"),
    "only short blocks": ("<article><h1>Notice</h1><p>Closed today.</p></article>", "Notice Closed today."),
    "plain text": ("Just words", "Just words"),
    "cut off": (f"<article><p>{LONG}</p><p cla", LONG),
    "nothing": ("<nav>Home</nav><article></article>", ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_made_up_pages(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_long_pages_take_time_in_proportion():
    body = f"<p>{LONG} <b>x</p>" * 20_000
    assert main_text(f"<article>{body}</article>") == " ".join([f"{LONG} x"] * 20_000)
    assert main_text("<a href=\"" * 100_000 + "<" * 100_000) is not None


class Article(HTMLParser):
    """Text inside the article element, word by word."""

    def __init__(self, html: str):
        super().__init__()
        self.inside, self.found = False, []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        if tag != "b":
            self.found.append(" ")

    def handle_endtag(self, tag):
        self.inside &= tag != "article"

    def handle_data(self, data):
        if self.inside:
            self.found.append(data)


def test_landed_pages(spark, sf_dir):
    pages = spark.read.parquet(os.path.join(sf_dir, "pages.parquet")).collect()
    expected = {(p["page_id"], p["url"], text, len(text)) for p in pages
                for text in [" ".join("".join(Article(p["html"]).found).split())]}
    assert {tuple(r) for r in run_main_text(spark, sf_dir).collect()} == expected


def test_odd_rows(spark):
    rows = [(1, None, "old"), (None, "", "old"), (2, "<p>Hi", "old"), (2, "<p>Hi", "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_text(pages)
    assert found.columns == pages.columns
    assert sorted((r["page_id"] or 0, r["text"]) for r in found.collect()) == [(0, ""), (1, ""), (2, "Hi"), (2, "Hi")]
    assert extract_text(pages.limit(0)).count() == 0
