"""The main text of web pages, without menus, adverts, comments and other page furniture.

A page is read into a tree, and parts that are furniture by their tag or by their class, id or role are
cut off, unless they turn out to be wrapped around the page's content. Each paragraph then passes points for its length and commas to the elements
around it, fewer with each level, and an element's points are discounted by the share of its text that
is linked. The element with the most points holds the article. Siblings that score well belong to it
too, and where no article element marks its bounds, so do headings and unlinked text beside it and the
page's heading above it.

Null, empty and textless pages give an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame

# A comment, a doctype or other declaration, an element whose content isn't markup, or a tag.
MARKUP = re.compile(
    r"<!--.*?(-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|object|select)\b[^>]*>.*?(</\2\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)([^<>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^<>\"']*)*)>",
    re.S | re.I,
)
FURNITURE_TAGS = {"nav", "footer", "aside", "form", "button", "menu", "dialog"}
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pagination", "popup", "promo", "recommended", "related", "respond", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
    # Usual compounds; others, such as has-sidebar, often name what an element stands beside.
    "ad-banner", "ad-container", "ad-slot", "ad-unit", "ad-wrapper", "author-bio", "comment-form", "comment-list",
    "comment-respond", "comments-area", "comments-section", "cookie-banner", "cookie-consent", "cookie-notice",
    "footer-widgets", "main-menu", "main-nav", "main-navigation", "nav-bar", "nav-links", "nav-menu", "newsletter-signup",
    "page-footer", "page-header", "post-navigation", "related-articles", "related-posts", "share-buttons", "share-links",
    "sidebar-left", "sidebar-right", "site-footer", "site-header", "site-nav", "site-navigation", "social-links",
    "social-media", "social-share", "top-bar", "widget-area",
}
# Readers' comments can be longer than the article, and each can be an article element.
COMMENT_WORDS = {word for word in FURNITURE_WORDS if word.startswith("comment")} | {"respond"}
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VALUE = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]+)")
HIDDEN = re.compile(r"(?<![\w:-])hidden(?![\w:-]|\s*=)", re.I)
UNSEEN = re.compile(r"display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
EMPTY_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK_TAGS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr",
    "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
}
# An opening tag ends an open element of its own group, unless one of the given containers lies between.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
    "body": ({"head"}, set()),
}
PARAGRAPHS = {"p", "pre", "blockquote", "td", "dd", "li"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLE_TAGS = {"article", "main"}


class Element:
    """An element, the texts and elements in it, and the points that paragraphs have passed to it."""

    __slots__ = ("tag", "parent", "parts", "names", "furniture", "points", "size", "linked", "commas")

    def __init__(self, tag: str, parent: Element | None, names: set[str] = frozenset(), furniture: bool = False):
        self.tag, self.parent, self.names, self.furniture = tag, parent, names, furniture
        self.parts: list[str | Element] = []
        self.points, self.size, self.linked, self.commas = 0.0, 0, 0, 0

    def unlinked(self) -> bool:
        return self.size > 0 and self.linked < 0.25 * self.size


class OpenElements:
    """The elements open at a place of the page, outermost first, and where each tag is open."""

    def __init__(self, root: Element):
        self.elements = [root]
        self.places: dict[str, list[int]] = {}
        self.blocks: list[int] = []

    def last(self, tags: set[str]) -> int:
        """The place of the innermost open element with one of the tags, or 0."""
        if tags is BLOCK_TAGS:
            return self.blocks[-1] if self.blocks else 0
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def open(self, element: Element) -> None:
        self.places.setdefault(element.tag, []).append(len(self.elements))
        if element.tag in BLOCK_TAGS:
            self.blocks.append(len(self.elements))
        self.elements.append(element)

    def close(self, tags: set[str], stop: set[str]) -> None:
        """Close the innermost element with one of the tags and all in it, unless one of ``stop`` lies between."""
        found = self.last(tags)
        if found > self.last(stop):
            while len(self.elements) > found:
                tag = self.elements.pop().tag
                self.places[tag].pop()
                if tag in BLOCK_TAGS:
                    self.blocks.pop()


def _names(attributes: str) -> set[str]:
    """Whole class names, id and role, in lower case with hyphens and without a number at the end."""
    names = " ".join("".join(found) for found in NAMED.findall(attributes)).lower().replace("_", "-")
    return {name.rstrip("-0123456789") for name in names.split()}


def _is_furniture(tag: str, attributes: str, names: set[str], around: OpenElements) -> bool:
    if tag in FURNITURE_TAGS:
        return True
    if tag == "header":
        return not around.last(ARTICLE_TAGS)
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    if not names.isdisjoint(FURNITURE_WORDS) or UNSEEN.search(attributes):
        return True
    return "hidden" in attributes.lower() and bool(HIDDEN.search(VALUE.sub("=", attributes)))


def parse(html: str) -> Element:
    """The page as a tree; tags that are left open or closed twice are mended as browsers do."""
    root = Element("", None)
    around = OpenElements(root)
    read = 0
    # No markup but an open comment can follow the last ">", and looking for it would take long.
    for match in MARKUP.finditer(html, 0, html.rfind(">") + 1):
        at = around.elements[-1]
        if match.start() > read:
            at.parts.append(html[read : match.start()])
        read = match.end()
        if match[1] == "" or match[3] == "":  # a comment or script that is never closed
            read = len(html)
            break
        tag = (match[5] or "").lower()
        if not tag:
            continue
        if match[4]:
            around.close({tag}, set() if tag in BLOCK_TAGS else BLOCK_TAGS)
            continue
        if tag in EMPTY_TAGS:
            at.parts.append(Element("hr", at) if tag == "hr" else " ")
            continue
        if tag in BLOCK_TAGS:
            around.close({"p"}, {"td", "th", "table", "button"})
        if tag in SIBLINGS:
            around.close(*SIBLINGS[tag])
        names = _names(match[6]) if match[6] else frozenset()
        at = around.elements[-1]
        element = Element(tag, at, names, _is_furniture(tag, match[6], names, around))
        at.parts.append(element)
        if tag in BLOCK_TAGS or not match[6].endswith("/"):
            around.open(element)
    around.elements[-1].parts.append(html[read:].partition("<!--")[0])
    _keep_wrappers(root)
    return root


def _keep_wrappers(root: Element) -> None:
    """Elements around the page's content are no furniture, whatever they are called.

    They hold the main element, all article elements or most of the running text; beside an article
    element, which can be shorter than an advert, that takes a long text and nearly all of it. Comments
    only count as such around a main element.
    """
    order = [root]
    for at in order:
        order.extend(part for part in at.parts if not isinstance(part, str))
    if not any(at.furniture for at in order):
        return
    held = {}
    for at in reversed(order):
        prose = 0 if at.tag in ("a", "nav", "footer") else sum(len(part) for part in at.parts if isinstance(part, str) and len(part.strip()) >= 25)
        inner = [held[id(part)] for part in at.parts if not isinstance(part, str)]
        held[id(at)] = (
            (at.tag == "main") + sum(one[0] for one in inner),
            (at.tag == "article") + sum(one[1] for one in inner),
            prose + sum(one[2] for one in inner),
        )
    mains, articles, prose = held[id(root)]
    for at in order:
        if at.furniture:
            own = held[id(at)]
            most = own[2] > 0.8 * prose and own[2] >= 1000 if mains or articles else own[2] > 0.5 * prose
            around = own[1] == articles > 0 or most
            at.furniture = not (own[0] or (around and at.names.isdisjoint(COMMENT_WORDS)))


def _measure(root: Element) -> None:
    """Sizes of all and of linked text below each element, and the points that paragraphs pass up."""
    stack = [(root, False, False)]
    while stack:
        at, linked, done = stack.pop()
        children = [part for part in at.parts if not isinstance(part, str)]
        if done:
            own = [part for part in at.parts if isinstance(part, str)]
            inline = [part for part in children if part.tag not in BLOCK_TAGS]
            text = sum(len(part.strip()) for part in own)
            at.commas = sum(part.count(",") for part in own) + sum(part.commas for part in inline)
            at.size = text + sum(part.size for part in children)
            at.linked = at.size if linked else sum(part.linked for part in children)
            if at.tag in BLOCK_TAGS and text + sum(part.size for part in inline) >= 25:
                points = 1 + at.commas + min(at.size / 100, 3)
                _pass_up(at if at.tag not in PARAGRAPHS else at.parent, points * (1 - at.linked / at.size))
        elif not at.furniture:
            linked = linked or at.tag == "a"
            stack.append((at, linked, True))
            stack.extend((part, linked, False) for part in children)


def _pass_up(at: Element | None, points: float) -> None:
    """All points to the nearest element, half to the one around it, a third to the next, a quarter to the last."""
    for share in range(1, 5):
        if at is None:
            break
        at.points += points / share
        at = at.parent


def _score(element: Element) -> float:
    return element.points * (1 - element.linked / max(element.size, 1))


def _elements(root: Element) -> Iterator[Element]:
    stack = [root]
    while stack:
        at = stack.pop()
        if not at.furniture:
            yield at
            stack.extend(part for part in reversed(at.parts) if not isinstance(part, str))


def _article(root: Element) -> list[Element]:
    """The best container, widened to the article element around it, and the siblings that go with it."""
    best = max(_elements(root), key=_score)
    if not best.points:
        return [root]
    around = best
    while around is not None and around.tag not in ARTICLE_TAGS:
        around = around.parent
    if around is not None:
        best = around
    if best.parent is None:
        return [best]
    marked = best.tag in ARTICLE_TAGS
    least = max(10.0, 0.2 * _score(best))
    kept = []
    for part in best.parent.parts:
        if isinstance(part, str) or part.furniture:
            continue
        text = part.tag in HEADINGS or part.tag in PARAGRAPHS or part.points > 0
        if part is best or _score(part) >= least or (not marked and text and part.unlinked()):
            kept.append(part)
    return _heading_above(best if marked else best.parent, marked, kept) + kept


def _heading_above(at: Element, marked: bool, kept: list[Element]) -> list[Element]:
    """The last main heading ahead of ``at`` or of an element around it, if the article has none.

    A main element bounds the search; an article element outside of one has its heading in it.
    """
    around = at
    while around is not None and around.tag != "main":
        around = around.parent
    if (marked and around is None) or any(element.tag == "h1" for part in kept for element in _elements(part)):
        return []
    while at.parent is not None and at.tag != "main":
        ahead = []
        for part in at.parent.parts:
            if part is at:
                break
            if not isinstance(part, str) and part.tag == "h1" and not part.furniture and part.unlinked():
                ahead.append(part)
        if ahead:
            return ahead[-1:]
        at = at.parent
    return []


def _blocks(element: Element) -> list[str]:
    """Texts of the blocks in page order, character references decoded and white space joined."""
    blocks, run = [], []

    def end() -> None:
        text = " ".join(unescape("".join(run)).split())
        run.clear()
        if text:
            blocks.append(text)

    stack: list[str | Element | None] = [element]
    while stack:
        at = stack.pop()
        if at is None:
            end()
        elif isinstance(at, str):
            run.append(at)
        elif not at.furniture:
            if at.tag in BLOCK_TAGS:
                end()
                stack.append(None)
            stack.extend(reversed(at.parts))
    end()
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by line breaks."""
    if not html:
        return ""
    root = parse(html)
    _measure(root)
    return "\n".join(block for element in _article(root) for block in _blocks(element))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text`` and its length in code points, ``n_chars``."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch["html"].map(main_text, na_action=None)
            yield batch[["page_id", "url"]].assign(text=text, n_chars=text.map(len))

    schema = "page_id bigint, url string, text string, n_chars bigint"
    return pages.select("page_id", "url", "html").mapInPandas(extract, schema)
