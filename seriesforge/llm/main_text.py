"""Main text of web pages by line-block distribution.

Markup is stripped and every block element becomes one line.  Text lengths
summed over sliding windows of lines rise steeply where the article begins
(surge) and fall to nothing where it ends (dive); the lines between a surge
and its dive are the main text.  Blank lines set the sections of a page off
from each other.  Lines of menus, forms, adverts and other page furniture, and
those outside an article element where a page has one, have length zero.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesforge.llm.text import per_text

#: Lines summed per window.
WINDOW = 3
#: A part of several lines holds a surge if a window reaches this share of the page's median line with text.
SURGE_SHARE = 0.2
#: Lines whose link text exceeds this share count as navigation outside an article element.
MAX_LINK_SHARE = 0.5

RAW_TEXT = {"script", "style", "template", "textarea", "noscript", "iframe", "title", "svg", "annotation", "object"}
#: Elements whose closing slash counts, so that they have no content.
FOREIGN = {"svg", "annotation"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr",
    "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
    "thead", "tr", "ul",
}
#: Elements that lay out a page: blank lines stand around one with several lines of text.
SECTIONS = {"div", "section", "center", "td"}
#: Furniture between the sections of a page.
DIVIDERS = {"nav", "header", "footer"}
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head", "header"}
#: Open elements that a new element of this name ends, as their end tags may be left out.
ENDS = {
    "p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "td": {"td", "th", "p"},
    "th": {"td", "th", "p"}, "tr": {"td", "th", "tr", "p"},
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Names in class, id or role attributes that mark page furniture: they end in such a word ("top-menu"), or
#: start with one and go on with words for parts of it ("menu-items"), unlike "has-sidebar" or "search-methods".
FURNITURE_NAMES = re.compile(
    r"(?!(?:has|with|without|no|is|not)[-_]|(?:entry|post|article|story)[-_]headers?$)(?:[^\s_-]*[-_])*?(?:ads?|adverts?|advertisements?|advertising|sponsor(ed)?|promo(tion)?s?|banners?|sidebars?|side-bar"
    r"|widgets?|menus?|nav|navbar|navigation|breadcrumbs?|headers?|footers?|comments?|disqus|respond|replies|notices?"
    r"|cookies?|consent|popups?|modal|newsletter|subscribe|signup|login|share|sharing|social|related|recommended"
    r"|pagination|pager|complementary|contentinfo|search|toolbar|alert)"
    r"(?:[-_]+(?:\d+|area|bar|block|body|box|buttons?|container|content|fields?|form|inner|items?|links?|list|outer|panel|posts?"
    r"|section|slot|title|top|bottom|left|right|main|primary|secondary|unit|wrap|wrapper))*"
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLE = re.compile(r"<(?:article|main)[\s>]", re.IGNORECASE)
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""", re.IGNORECASE)
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>")
CAMEL = re.compile(r"([a-z])([A-Z])")

RESULT = "text string, n_chars long"


class _Lines:
    """Collects the text runs of a page into lines with their lengths outside links."""

    def __init__(self) -> None:
        self.lines: list[tuple[str, int, bool]] = []
        self.headings: set[int] = set()  # lines that are headings
        self.breaks: set[int] = set()  # lines with blank lines before them
        self.parts: list[str] = []
        self.linked = 0

    def add(self, raw: str, in_link: bool) -> None:
        self.parts.append(raw)
        if in_link:
            self.linked += len(raw)

    def close(self, in_article: bool, heading: bool = False) -> None:
        """End the current line; its weight is 0 if links make up most of it outside articles and headings."""
        if self.parts:
            raw = "".join(self.parts)
            text = " ".join(html.unescape(raw).split())
            if text:
                menu = not (in_article or heading) and self.linked > MAX_LINK_SHARE * len(raw)
                if heading:
                    self.headings.add(len(self.lines))
                self.lines.append((text, 0 if menu else len(text), in_article))
        self.parts, self.linked = [], 0

    def set_off(self, first: int) -> None:
        """Put blank lines around the lines from ``first`` on if there are several."""
        if len(self.lines) - first > 1:
            self.breaks |= {first, len(self.lines)}


def _is_named_furniture(attributes: str) -> bool:
    names = (name for m in NAMING.finditer(attributes) for name in CAMEL.sub(r"\1-\2", m[1].strip("\"'")).lower().split())
    return any(FURNITURE_NAMES.fullmatch(name) for name in names)


def _furniture(name: str, attributes: str, in_article: bool) -> int:
    """2 for an element that is furniture by its tag, 1 for one by its names, else 0."""
    if name in FURNITURE and not (name == "header" and in_article):
        return 2
    if name in ("html", "body", "article", "main") or name in HEADINGS or not attributes:
        return 0
    return int(_is_named_furniture(attributes))


def page_lines(page: str, wrapped: bool = False) -> _Lines:
    """The page's lines in order as (text, weight, inside an article element), without furniture.

    With ``wrapped``, an article element counts also inside an element that only its names mark as furniture.
    """
    out, at, size = _Lines(), 0, len(page)
    stack: list[tuple[str, int, bool, int]] = []  # open elements: name, around it in furniture and article, first line
    unclosed: set[str] = set()  # elements without an end tag in the rest of the page
    depth: Counter[str] = Counter()  # open elements by name
    dropped, article = 0, False
    links, tag, last_close = 0, TAG, page.rfind(">")
    while at < size:
        start = page.find("<", at)
        if start < 0:
            start = size
        if start > at and not dropped:
            out.add(page[at:start], links > 0)
        if start == size:
            break
        if start > last_close and page[start + 1 : start + 2].isalpha():
            break  # a tag that never closes ends the page
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = size if end < 0 else end + 3
            continue
        if page.startswith(("<!", "<?"), start):
            end = page.find(">", start)
            at = size if end < 0 else end + 1
            continue
        found = tag.match(page, start)
        if not found and tag is TAG:
            found = LOOSE_TAG.match(page, start)
            if found:
                tag = LOOSE_TAG  # an attribute quote stays open: from here on tags end at the next '>'
        if not found:
            if not dropped:
                out.add("<", links > 0)
            at = start + 1
            continue
        closing, name, attributes = found[1], found[2].lower(), found[3]
        at = found.end()
        if name == "a":
            links = 0 if closing else 1
        if name == "br" and not dropped:
            out.add(" ", False)
        if not closing and name in RAW_TEXT:
            empty = attributes.endswith("/")
            if empty and (name in FOREIGN or name in unclosed):
                continue
            end = re.compile(f"</{re.escape(name)}(?=[\\s/>])[^>]*>", re.IGNORECASE).search(page, at)
            if not end and not empty:
                break
            if not end:
                unclosed.add(name)
            at = end.end() if end else at
            continue
        if name in BLOCKS:
            out.close(article, closing and name in HEADINGS)
        if name in VOID or attributes.endswith("/"):
            continue
        if not closing:
            if name in BLOCKS or name in FURNITURE or _furniture(name, attributes, article):
                while stack and stack[-1][0] in ENDS.get(name, ()):
                    opened, dropped, article, _ = stack.pop()
                    depth[opened] -= 1
                if name in DIVIDERS and not article:
                    out.breaks.add(len(out.lines))
                stack.append((name, dropped, article, len(out.lines)))
                depth[name] += 1
                dropped = max(dropped, _furniture(name, attributes, article))
                if wrapped and dropped == 1 and name in ("article", "main") and not _is_named_furniture(attributes):
                    dropped = 0
                article = article or (name in ("article", "main") and not dropped)
        elif depth[name]:
            while stack:
                opened, dropped, article, first = stack.pop()
                depth[opened] -= 1
                if opened in SECTIONS:
                    out.set_off(first)
                if opened == name:
                    break
    out.close(article)
    return out


def between_surge_and_dive(weights: list[int], headings: Collection[int] = (), certain: bool = False) -> list[bool]:
    """Which lines lie between a surge and its dive.

    A surge begins at the first line with text after a dive, and a dive is a
    window without text.  A surge counts when a window before the next dive
    reaches ``SURGE_SHARE`` of the median line with text, or when its only line
    is as long as that median; with ``certain`` every surge counts.  Lines
    between two kept parts, such as a list of sources, belong to the text, and
    so do a heading right before the text and the lines behind that heading.
    """
    n = len(weights)
    sums = [sum(weights[i : i + WINDOW]) for i in range(n)]
    usual = median(filter(None, weights)) if any(weights) else 0
    keep, start, titled = [False] * n, 0, None
    while start < n:
        if not weights[start]:
            start += 1
            continue
        dive = next((i for i in range(start, n) if not sums[i]), n)
        lines = sum(map(bool, weights[start:dive]))
        if certain or max(sums[start:dive]) >= usual * (SURGE_SHARE if lines > 1 else 1):
            first = start if titled is None else titled
            keep[first:dive] = [True] * (dive - first)
            titled = None
        else:
            titled = next((i for i in range(start, dive) if i in headings), None)
        start = dive
    if True in keep:
        first, end = keep.index(True), n - keep[::-1].index(True)
        keep[first:end] = [True] * (end - first)
    return keep


def extract(page: str | None) -> tuple[str, int]:
    """The page's main text, one block per line, and its length."""
    found = page_lines(page or "")
    article = any(in_article for _, _, in_article in found.lines)
    if page and not article and ARTICLE.search(page):
        inner = page_lines(page, wrapped=True)
        article = any(in_article for _, _, in_article in inner.lines)
        found = inner if article else found
    texts: list[str] = []
    weights: list[int] = []
    headings: set[int] = set()
    for i, (text, weight, in_article) in enumerate(found.lines):
        if i in found.breaks:
            texts += [""] * WINDOW
            weights += [0] * WINDOW
        if i in found.headings:
            headings.add(len(texts))
        outside = article and not in_article
        texts.append("" if outside else text)
        weights.append(0 if outside else len(text) if article else weight)
    keep = between_surge_and_dive(weights, headings, certain=article)
    text = "\n".join(text for text, kept in zip(texts, keep) if kept and text)
    return text, len(text)


def main_text(page: Column) -> Column:
    """Main text of an HTML column, as a struct with the fields of ``RESULT``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks in page order.  A page with an
    ``article`` or ``main`` element yields that element's lines.  A null, empty
    or furniture-only page yields an empty text.
    """
    return per_text(page, RESULT, extract)


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, main text and its length in characters.

    Repeated rows each give a row; an empty table gives none.
    """
    return pages.select("page_id", "url", main_text(F.col("html")).alias("m")).select("page_id", "url", "m.*")
