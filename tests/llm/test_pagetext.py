"""Main text of pages made up for the tests, each with a known article."""

import re

import pytest

from actaflow.llm.pagetext import main_text, page_text

ARTICLE = ["A quiet harbour", "The boats came in early, heavy with fish, and the gulls followed them.", "No one spoke.",
           "By noon the market was full, loud and bright, and every crate had found a buyer from the town."]
PARAGRAPHS = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{x}</p>" for x in ARTICLE[1:])
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Section number {i}, all of it</a>' for i in range(8)) + "</ul>"
LONG = "Great prices, great shoes, great hats, and all of it today only, while our stock lasts, in all our shops. " * 3

PAGES = {
    "article element": f"<body><nav>{MENU}</nav><article>{PARAGRAPHS}</article><footer>{LONG}</footer></body>",
    "plain boxes": f'<div class="top">{MENU}</div><div class="x1"><div class="x2">{PARAGRAPHS}</div></div><div id="footer">{LONG}</div>',
    "heading beside the text": f"<main><h1>{ARTICLE[0]}</h1><div>" + "".join(f"<p>{x}" for x in ARTICLE[1:]) + "</div></main>",
    "sections": f"<article><section><h1>{ARTICLE[0]}</h1><p>{ARTICLE[1]}</p></section><section><p>{ARTICLE[2]}</section><section><p>{ARTICLE[3]}</section></article>",
    "reader comments": f'<article>{PARAGRAPHS}<section id="comments"><article class="comment"><div class="comment-body"><p>{LONG}</p></div></article></section></article>',
    "notices and adverts": f'<div role="dialog"><p>{LONG}</p></div><div class="cookie-banner">{LONG}</div><div class="content has-sidebar">{PARAGRAPHS}<div class="adSlot">{LONG}</div>'
                           f'<aside>{LONG}</aside><form><p>{LONG}</p></form><div style="display: none">{LONG}</div></div>',
    "scripts and comments": f"<script>var t = '</p><p>{LONG}</p>';</script><!-- <p>{LONG}</p> --><style>p {{ margin: 0 }}</style><div>{PARAGRAPHS}</div>",
    "unlabelled menu inside": f"<div>{MENU}{PARAGRAPHS}</div>",
    "no closing tags": f"<body><nav>{MENU}</nav><article><h1>{ARTICLE[0]}</h1><p><b>{ARTICLE[1]}<br><p>{ARTICLE[2]}<p>{ARTICLE[3]}",
    "text without paragraphs": "<div>" + "<br></div><div>".join(ARTICLE) + "</div>",
    "upper case": f"<BODY><NAV>{MENU}</NAV><ARTICLE>{PARAGRAPHS}</ARTICLE></BODY>",
}


@pytest.mark.parametrize("name", PAGES)
def test_finds_the_article(name):
    assert main_text(PAGES[name]).split("\n") == ARTICLE


def test_white_space_references_and_inline_markup():
    page = "<article><p> Fish\n\t&amp; <b>chips</b>&nbsp;for&#32;&eacute;<i>lan</i> <a href='x'>now</a><br>today </p><ul><li>one<li>two<ul><li>three</ul></ul></article>"
    assert main_text(page) == "Fish & chips for élan now today\none\ntwo\nthree"


@pytest.mark.parametrize("page", [None, "", "  ", "<p>", "<nav><a href='/'>Home</a></nav>", "<script>x", "<!-- x -->", "</div></p>"])
def test_pages_without_text(page):
    assert main_text(page) == ""


def test_plain_text_and_deep_pages():
    assert main_text("just words < 3") == "just words < 3"
    deep = "<div>" * 20000 + ARTICLE[1] + "</div>" * 20000
    assert main_text(deep) == ARTICLE[1]


def test_every_page_equals_its_article_element(spark, sf001):
    """The pages keep all their text in an article element of flat markup,
    which a few replacements turn into the wanted lines."""
    import html

    pages = spark.read.parquet(sf001 + "/pages.parquet")
    rows = pages.select("html", page_text(pages["html"]).alias("text")).collect()
    assert rows
    for row in rows:
        inside = re.search(r"<article>(.*)</article>", row.html, re.S).group(1)
        lines = [" ".join(html.unescape(x).split()) for x in re.split(r"</?(?:p|h1|b|br)>", inside)]
        assert row.text == "\n".join(x for x in lines if x)
