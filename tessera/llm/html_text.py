"""Main text of web pages from parser events and the density of text among tags.

The standard library's parser streams a page as events.  They give one line for
each block of text, with its tags and the elements around it.  Lines of menus,
notices, forms and the like, known by element or by class, id or role, can't be
content.  Names that are also topics, such as "discussion", only count for blocks
that have little text for their tags.

For all lines the ratio of text outside links to tags is smoothed with a Gaussian
and split by a threshold into dense and thin lines.  Without an article element,
blocks of links among thin lines are menus, whatever their names.  Dense lines,
headings, paragraphs and sentences mark the content, and the element that holds
them all gives the article, including its short lines.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
NO_CONTENT = frozenset(
    "aside button canvas datalist dialog footer form head iframe math menu nav noembed noframes noscript object script select style svg template textarea title".split()
)
#: Elements inside a line of text; all others begin and end a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Words in class, id and role that mark menus, notices, adverts, reader comments and the like.
NO_CONTENT_NAMES = frozenset(
    """ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright disqus footer gdpr masthead menu modal nav navbar navigation navigationbar newsletter pager pagination popup
    promo promoted promotion replies respond sidebar signup skip sponsor sponsored subscribe toolbar widget""".split()
)
#: Words in class and id that mark such blocks or name the topic of a section.
TOPIC_NAMES = frozenset("discussion notice notices related search share sharing social".split())
#: Words that name the topic of a section inside an article, and mark other blocks elsewhere.
ARTICLE_TOPIC_NAMES = frozenset("advertisement advertising consent cookie cookies copyright navigation promotion sponsor".split())
#: Characters outside links for each tag, below which a block with such a name is no text.
_LEAST_RATIO = 5
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold text of an article, not links or labels around it.
_TEXT = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre figcaption".split())
_SENTENCE_ENDS = tuple(".!?…。！？؟।")
_P_ENDS_BEFORE = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements that group lines, and so may be a menu.
_GROUPS = frozenset("center div dl fieldset header ol section table ul".split())
_TAG_BEGINS = re.compile("<[a-zA-Z/!?]")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Lines(HTMLParser):
    """Collects lines as (text, tags, whether it may be content, element around it, characters in links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, bool]] = [("", 0, True, False)]  # tag, number of the element, may be content, in an article
        self.unclosed = Counter()  # open elements by tag
        self.parent, self.names = [0], [""]
        self.text: list[str] = []
        self.tags = self.linked = 0
        self.in_link, self.link_depth = False, 0
        self.topics: set[int] = set()  # elements named by a word that may be a topic
        self.lines: list[tuple[str, int, bool, int, int]] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, element, content, _ = self.open[-1]
            self.lines.append((text, self.tags, content, element, self.linked))
            self.tags = 0
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            elif tag == "a":
                self.in_link, self.link_depth = any(name == "href" for name, _ in attrs), len(self.open)
            self.tags += 1
            return
        self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        if tag in _P_ENDS_BEFORE or tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            self.close_implied(tag)
        in_article = self.open[-1][3]
        content = self.open[-1][2] and tag not in NO_CONTENT and (tag != "header" or in_article)
        if content and attrs and tag not in ("html", "body", "main", "article"):
            content, topic = self.named(tag, attrs, in_article)
            if topic:
                self.topics.add(len(self.parent))
        self.parent.append(self.open[-1][1])
        self.names.append(tag)
        self.open.append((tag, len(self.parent) - 1, content, in_article or tag == "article"))
        self.unclosed[tag] += 1

    @staticmethod
    def named(tag: str, attrs, in_article: bool) -> tuple[bool, bool]:
        """Whether an element may be content by its attributes, and whether one of its names may be a topic."""
        topic = False
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return False, False
            if name not in ("class", "id", "role") or not value or name == "id" and tag in _HEADINGS:  # a heading's id repeats its text
                continue
            words = {x.lower() for x in _NAME_PARTS.findall(value)}
            if name == "role":
                if words & (NO_CONTENT_NAMES | TOPIC_NAMES):
                    return False, False
                continue
            topics = words & (TOPIC_NAMES | ARTICLE_TOPIC_NAMES if in_article else TOPIC_NAMES)
            if words & NO_CONTENT_NAMES - topics:
                return False, False
            topic = topic or bool(topics)
        return True, topic

    def close_implied(self, tag: str) -> None:
        """Close a paragraph or list item that the new element ends without an end tag."""
        ends = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}.get(tag, ())
        while len(self.open) > 1 and self.open[-1][0] in ("p", *ends):
            self.leave()

    def leave(self) -> str:
        """Leave the innermost element, and a link that began in it; returns its tag."""
        tag = self.open.pop()[0]
        self.unclosed[tag] -= 1
        self.in_link = self.in_link and len(self.open) >= self.link_depth
        return tag

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash doesn't close an element in HTML

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
            return
        self.end_line()
        if self.unclosed[tag]:
            while self.leave() != tag:
                pass

    def handle_data(self, data):
        self.text.append(data)
        if self.in_link:
            self.linked += len(data)

    def little_text(self) -> set[int]:
        """Elements named by a possible topic that have little text outside links for their tags, and all inside them."""
        if not self.topics:
            return set()
        plain, tags = [0] * len(self.parent), [0] * len(self.parent)
        for text, n, content, element, linked in self.lines:
            if content:
                plain[element] += max(0, len(text) - linked)
                tags[element] += n
        for k in range(len(plain) - 1, 0, -1):
            plain[self.parent[k]] += plain[k]
            tags[self.parent[k]] += tags[k]
        found = set()
        for k in range(1, len(plain)):
            if self.parent[k] in found or k in self.topics and plain[k] < _LEAST_RATIO * tags[k]:
                found.add(k)
        return found

    def menus(self, content: np.ndarray, dense: np.ndarray) -> set[int]:
        """Groups that are mostly links, lie mostly among thin lines and have no dense line of other text, and all inside them."""
        sums = np.zeros((len(self.parent), 4), np.int64)  # characters in links less others, thin lines less dense ones, dense lines of text, lines
        for k in np.flatnonzero(content):
            text, _, _, element, linked = self.lines[k]
            links = 2 * linked - len(text)
            sums[element] += (links, -1 if dense[k] else 1, dense[k] and links <= 0, 1)
        for k in range(len(sums) - 1, 0, -1):
            sums[self.parent[k]] += sums[k]
        menu = (sums[:, 0] > 0) & (sums[:, 1] >= 0) & (sums[:, 2] == 0) & (sums[:, 3] > 0)
        found = set()
        for k in range(1, len(sums)):
            if self.parent[k] in found or menu[k] and self.names[k] in _GROUPS:
                found.add(k)
        return found


def _smooth(values: np.ndarray, width: float = 1.0) -> np.ndarray:
    reach = np.arange(-3, 4)
    kernel = np.exp(-((reach / width) ** 2) / 2)
    padded = np.pad(values, 3, mode="edge")
    return np.convolve(padded, kernel / kernel.sum(), mode="valid")


def main_text(html: str | None) -> str:
    """The article of a page, one block a line; empty if there is none or ``html`` is null.

    White space inside a block becomes one space.  All blocks of the article stay,
    however short.  A tag that the page's end cuts off is no text.
    """
    if not html:
        return ""
    page = _Lines()
    for begin, end in (("<!--", "-->"), ("<![", "]]>")):  # without an end, they end with the next tag
        last = html.rfind(end) + 1
        html = html[:last] + html[last:].replace(begin, "<!")
    end = html.rfind(">") + 1
    page.feed(html[:end] + _TAG_BEGINS.split(html[end:], maxsplit=1)[0])
    page.close()
    page.end_line()
    lines = page.lines
    dropped = page.little_text()
    content = np.array([x[2] and x[3] not in dropped for x in lines], bool)
    if not content.any():
        return ""
    size = np.array([max(0, len(x[0]) - x[4]) for x in lines], float)
    ratio = _smooth(np.where(content, size, 0) / np.array([max(1, x[1]) for x in lines]))
    dense = content & (ratio >= ratio.std())
    if not dense.any():
        dense = content
    if "article" not in page.names:
        menus = page.menus(content, dense)
        content = content & np.array([x[3] not in menus for x in lines])
        dense = dense & content

    # Marked lines in each element: those above the threshold, and headings, paragraphs and sentences, however short.
    # Without an article element, the article is the smallest element that holds them all.
    inside, marked = [0] * len(page.parent), [0] * len(page.parent)
    for k in np.flatnonzero(content):
        inside[lines[k][3]] += int(dense[k])
        marked[lines[k][3]] += int(dense[k] or page.names[lines[k][3]] in _TEXT or lines[k][0].endswith(_SENTENCE_ENDS))
    for k in range(len(inside) - 1, 0, -1):
        inside[page.parent[k]] += inside[k]
        marked[page.parent[k]] += marked[k]
    named = [k for k, name in enumerate(page.names) if name in ("article", "main") and inside[k] > 0]
    best = max(k for k in range(len(marked)) if marked[k] == marked[0])
    if named:
        regions = {k for k in named if page.names[k] == "article"} or set(named)
    else:
        while page.names[best] not in ("div", "section", "td", "body", "html", ""):  # a lone paragraph stands for its container
            best = page.parent[best]
        regions = {best}
    within = [k in regions for k in range(len(page.parent))]
    for k in range(1, len(within)):
        within[k] = within[k] or within[page.parent[k]]
    return "\n".join(line[0] for line, ok in zip(lines, content) if ok and within[line[3]])


@arrow_udf(StringType())
def _texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(x.as_py()) for x in pages], pa.string())


def extract(html: Column | str) -> Column:
    """Main text of a column of pages, see :func:`main_text`."""
    return _texts(html)
