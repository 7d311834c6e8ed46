"""Main text of web pages.

A page is read into a tree of its block elements.  Every paragraph passes
points for its length and its commas to the elements around it, fewer with
each step up, and an element's points are discounted by the share of its text
that is links.  The element with the most points holds the article; siblings
that also look like text are kept with it.

Menus, page headers, footers, sidebars, notices, adverts, forms, scripts and
reader comments are known by their tag, role, class or id, and give no points.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without content, which never end.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a new line of text.
BLOCK = set("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
            "blockquote pre figure figcaption address details summary fieldset center hr header footer nav aside form menu dialog "
            "search noscript template".split())
#: Elements that never hold an article's text.
JUNK_TAGS = set("head script style noscript template nav header footer aside form menu dialog search button select option textarea "
                "iframe object canvas svg audio video map".split())
JUNK_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
#: Words of class names and ids that mark what is not the article.
JUNK_WORDS = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                 "copyright discussion disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice "
                 "notices notification overlay pager pagination popup promo promotion recommended related replies respond share sharing "
                 "sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets".split())
#: First words of names that describe a part of the article, or a page that merely has such a part.
ARTICLE_PART, HAS = set("article entry post story".split()), set("has with no without".split())
#: Elements that never count as junk by their class or id.
WHOLE = {"html", "body", "main", "article"}
#: What the start of an element ends, up to the nearest element around it.
_P = {x: {"p"} for x in BLOCK}
ENDS = _P | {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
             "th": {"td", "th", "p"}, "option": {"option"}, "a": {"a"}, "body": {"head"}}
#: Paragraph-like elements pass their points to the element around them.
LINE = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th caption figcaption tr ul ol dl table thead tbody tfoot a".split())
#: Share of its points that an element passes on.
PASSED = 0.75
#: Points, as a share of the best element's, from which a sibling is kept; and
#: the share of links up to which a sibling that is a line or a list is.
SIBLING, FEW_LINKS = 0.2, 0.25
#: Links, and their share of the text, from which a list or box is a menu.
MENU_LINKS, MENU_SHARE = 3, 0.8


def _is_junk(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in JUNK_TAGS:
        return True
    if not attrs or tag in WHOLE:
        return False
    of = dict(attrs)
    if "hidden" in of or of.get("aria-hidden") == "true" or (of.get("role") or "").lower() in JUNK_ROLES:
        return True
    if re.search(r"display\s*:\s*none", of.get("style") or "", re.I):
        return True
    for name in f"{of.get('class') or ''} {of.get('id') or ''}".split():
        words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())
        if not words or words[0] in HAS or (words[0] in ARTICLE_PART and words[-1] == "header"):
            continue
        if words[0] in JUNK_WORDS or words[-1] in JUNK_WORDS:
            return True
    return False


class _Tree(HTMLParser):
    """The page's elements, parents before children, and its lines of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.junk, self.linked = [""], [-1], [False], [False]
        self.open = [0]
        #: (element, text, characters in links)
        self.lines: list[tuple[int, str, int]] = []
        self.parts: list[str] = []
        self.link_size = 0

    def end_line(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                around = next(x for x in reversed(self.open) if self.tags[x] != "a")
                self.lines.append((around, text, min(self.link_size, len(text))))
            self.parts, self.link_size = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
            return
        junk = _is_junk(tag, attrs)
        block = tag in BLOCK or junk
        if block:
            self.end_line()
        ends = ENDS.get(tag)
        if ends:
            # Only the innermost elements: a list inside an item doesn't end it.
            keep = len(self.open)
            while keep > 1 and self.tags[self.open[keep - 1]] in ends | {"a"}:
                keep -= 1
            if any(self.tags[x] in ends for x in self.open[keep:]):
                del self.open[keep:]
        if tag in VOID or not (block or tag == "a"):
            return
        around = self.open[-1]
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(around)
        self.junk.append(junk or self.junk[around])
        self.linked.append(tag == "a" or self.linked[around])

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.end_line()
        for at in range(len(self.open) - 1, 0, -1):
            known = self.tags[self.open[at]]
            if known == tag:
                if self.junk[self.open[at]]:
                    self.end_line()
                del self.open[at:]
                return
            # An end tag reaches out of a line, but not out of a box.
            if known in BLOCK and tag not in BLOCK:
                return

    def handle_data(self, data: str) -> None:
        if not self.junk[self.open[-1]]:
            self.parts.append(data)
            if self.linked[self.open[-1]]:
                self.link_size += len(data.strip())


def main_text(html: str | None) -> str:
    """The article of a page: its lines in page order, joined by new lines.

    White space inside a line becomes one space.  Null and empty pages, and
    pages with nothing but menus and the like, give an empty text.
    """
    page = _Tree()
    page.feed(html or "")
    page.close()
    page.end_line()
    tags, parents, lines = page.tags, page.parents, page.lines
    n = len(tags)
    points, sizes, link_sizes, links = [0.0] * n, [0] * n, [0] * n, [0] * n
    for node, text, linked in lines:
        to = parents[node] if tags[node] in LINE else node
        points[to] += len(text) / 100 + text.count(",") + 0.01
        sizes[node] += len(text)
        link_sizes[node] += linked
        links[node] += linked > 0
    for node in range(n - 1, 0, -1):  # children come after their parents
        up = parents[node]
        points[up] += PASSED * points[node]
        sizes[up] += sizes[node]
        link_sizes[up] += link_sizes[node]
        links[up] += links[node]
    dense = [b / a if a else 0.0 for a, b in zip(sizes, link_sizes)]
    score = [p * (1 - d) for p, d in zip(points, dense)]
    boxes = [x for x in range(n) if tags[x] not in LINE and score[x] > 0]
    if not boxes:
        return ""
    best = max(boxes, key=lambda x: (score[x], x))
    # The article element around it, if any, is the whole article.
    around = best
    while around >= 0:
        if tags[around] == "article":
            best = around
        around = parents[around]
    kept = [False] * n
    for node in range(n):
        up = parents[node]
        if node == best:
            kept[node] = True
        elif up == parents[best]:
            kept[node] = score[node] >= SIBLING * score[best] or (tags[node] in LINE and dense[node] <= FEW_LINKS)
        elif up >= 0 and kept[up]:
            kept[node] = tags[node] == "p" or links[node] < MENU_LINKS or dense[node] <= MENU_SHARE
    return "\n".join(text for node, text, _ in lines if kept[node])


def page_text(html: Column) -> Column:
    """Column of ``main_text`` of each page."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(x) for x in pages], dtype=object)

    return extract(html)
