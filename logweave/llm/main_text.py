"""Extract the main text of web pages by the distribution of text over their lines.

Markup is stripped into lines, one per block element, without navigation, forms, scripts and the like.
Where the page marks its articles, they are the main text, all of them and whole. Elsewhere the text's
distribution decides: the lengths of WINDOW successive lines, not counting links, are summed. Such sums
surge where a body of text begins and dive where it ends, so menus and copyright lines stay outside.
Short paragraphs between or beside those of a body, in the same element, belong to it.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WINDOW = 3
# Sums of text length over a window from which on it is a body of text. Pages with less text than
# that take half of their largest sum.
SURGE = 120

# Elements that end a line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section summary
table tbody td tfoot th thead title tr ul""".split())
# Blocks that hold other blocks, and are always closed.
CONTAINERS = frozenset("article blockquote center details div dl fieldset figure form header main ol section table ul".split())
# Elements that never hold main text.
DROPPED = frozenset("""aside button canvas dialog footer iframe menu nav noscript object script select style svg
template textarea title""".split())
# Words in a class, id or role that hint at boilerplate outside articles.
HINTS = frozenset("""ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination
popup promo promotion recommended related search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# Whole classes, ids or roles of reader comments, and of what else is set into articles.
COMMENTS = frozenset("comments comment-list comments-area comment-section disqus disqus_thread".split())
INSETS = COMMENTS | frozenset("ad ads advert advertisement newsletter promo related share sharing sidebar social sponsored subscribe".split())
BODIES = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SPACE = re.compile(r"[ \t\n\r\f\v]+")
_WORD = re.compile(r"[a-z]+")


class Element(NamedTuple):
    """An open container. `clear` is false if it or one around it is doubtful; `body` is true in articles."""

    number: int
    tag: str
    doubtful: bool
    comments: bool
    clear: bool
    body: bool


class Line(NamedTuple):
    """Text of one block, its length outside links, and the containers around it, outermost first."""

    text: str
    weight: int
    heading: bool
    around: tuple[Element, ...]

    @property
    def parent(self) -> int:
        return self.around[-1].number if self.around else -1


class PageLines(HTMLParser):
    """Collects the lines of a page outside the elements that never hold main text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.linked, self.in_link, self.heading = 0, False, False
        self.around: tuple[Element, ...] = ()
        self.numbered = 0
        self.dropped, self.depth = "", 0

    def end_line(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip(" ")
        if text:
            self.lines.append(Line(text, max(0, len(text) - self.linked), self.heading, self.around))
        self.parts.clear()
        self.linked, self.heading = 0, False

    def _is_dropped(self, tag: str, attrs, names: set[str], in_body: bool) -> bool:
        if tag in DROPPED or (tag == "header" and not in_body):
            return True
        if tag in BODIES or tag in ("html", "body", "p", "li"):
            return False
        hidden = any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)
        return hidden or (in_body and tag in CONTAINERS and not INSETS.isdisjoint(names))

    def handle_starttag(self, tag, attrs):
        if self.dropped:
            self.depth += tag == self.dropped
            return
        if tag in BLOCKS:
            self.end_line()
            self.heading = tag in HEADINGS
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        outer = self.around[-1] if self.around else Element(-1, "", False, False, True, False)
        names = {word for name, value in attrs if value and name in ("class", "id", "role") for word in value.lower().split()}
        if self._is_dropped(tag, attrs, names, outer.body):
            self.dropped, self.depth = tag, 1
        elif tag in CONTAINERS:
            hinted = not outer.body and not HINTS.isdisjoint(_WORD.findall(" ".join(names)))
            doubtful = tag not in BODIES and (tag == "form" or hinted)
            # What lies in an article is as clear as the article.
            clear = outer.clear and (outer.body or not doubtful)
            self.around += (Element(self.numbered, tag, doubtful, not COMMENTS.isdisjoint(names), clear, outer.body or tag in BODIES),)
            self.numbered += 1
        elif tag == "a":
            self.in_link = True

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.dropped:
            self.depth -= tag == self.dropped
            if not self.depth:
                self.dropped = ""
            return
        if tag in BLOCKS:
            self.end_line()
        if tag in CONTAINERS:
            at = next((i for i in range(len(self.around) - 1, -1, -1) if self.around[i].tag == tag), None)
            self.around = self.around[:at]
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data):
        if not self.dropped:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)


def _without_doubtful(lines: list[Line]) -> list[Line]:
    """Lines less the doubtful elements, but for those that hold most of the text.

    A form or a hint in a name is no proof: such an element may wrap the whole page. Reader comments
    go even where they are longer than the text, if there is text beside them.
    """
    clear = [line for line in lines if line.around and line.around[-1].clear and line.around[-1].body]
    held, total = Counter(), 0
    for line in clear or lines:
        total += len(line.text)
        held.update({e.number: len(line.text) for e in line.around if e.doubtful})

    def stays(e: Element) -> bool:
        return not e.doubtful or (2 * held[e.number] > total and not (e.comments and total - held[e.number] >= SURGE))

    return [line for line in lines if all(map(stays, line.around))]


def _in_bodies(lines: list[Line]) -> np.ndarray:
    """Which lines lie in a body of text, by the surges and dives of text length."""
    sizes = np.array([line.weight for line in lines], np.int64)
    inside = np.zeros(len(lines), bool)
    if not sizes.any():
        return inside
    sums = np.convolve(sizes, np.ones(WINDOW, np.int64))
    # The larger of the windows that begin and that end at each line.
    around = np.maximum(sums[WINDOW - 1 :], sums[: len(lines)])
    limit = min(SURGE, around.max() / 2)
    filled = np.concatenate([[False], around >= limit, [False]])
    surges, dives = np.flatnonzero(filled[1:] & ~filled[:-1]), np.flatnonzero(filled[:-1] & ~filled[1:])
    long = 2 * sizes >= limit
    opens = long | np.array([line.heading and line.weight > 0 for line in lines])
    for surge, dive in zip(surges, dives, strict=True):
        # Windows reach over short lines on both sides of the body.
        if long[surge:dive].any():
            inside[surge + np.argmax(opens[surge:dive]) : dive - np.argmax(long[surge:dive][::-1])] = True
    parents = {lines[i].parent for i in np.flatnonzero(inside)}
    first, last = {}, {}
    for i, line in enumerate(lines):
        if line.parent in parents and (inside[i] or 2 * line.weight > len(line.text)):
            first.setdefault(line.parent, i)
            last[line.parent] = i
    for parent, start in first.items():
        inside[start : last[parent] + 1] = True
    return inside


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by line breaks; empty if there is none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = _without_doubtful(page.lines)
    marked = [line.text for line in lines if line.around and line.around[-1].body]
    return "\n".join(marked or [line.text for line, inside in zip(lines, _in_bodies(lines), strict=True) if inside])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of `pages` (page_id, url, html).

    A null page counts as empty and gives an empty text.
    """

    def extract(batches):
        for batch in batches:
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"{kinds}, text string, n_chars long")
