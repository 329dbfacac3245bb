"""Main text of web pages by tree scoring.

Every paragraph earns points for its length and commas, less its share of link
text, and passes them on to the elements around it, fewer with each level. The
element with the most points holds the article; its siblings are kept where
they hold running text too. Menus, notices, adverts, forms, comments and the
like never earn points and are left out wherever they stand. Names of classes
and ids mark such parts too, but also wrappers that say what the page has; an
element that holds the main element, the only article or, where none stands
elsewhere, most of the paragraph points is therefore not left out for its name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from requestflow.llm.batches import map_batches, slices, texts

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = frozenset(
    "aside button canvas datalist dialog footer form head iframe math menu nav noscript object script select style "
    "svg template textarea title".split()
)
#: Those of them that can stand within a sentence, which goes on after them.
IN_SENTENCES = frozenset("button canvas datalist iframe math noscript object script select style svg template textarea".split())
LEFT_OUT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
#: Words of class and id values that mark other things than the article.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer login masthead menu modal nav navbar navigation newsletter notice overlay pagination popup promo "
    "promotion recommended related replies respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
#: Words that stand beside them in such values. Within an article, a value with other words speaks of its subject.
BESIDE_NAMES = frozenset(
    "area articles bar block bottom box button buttons container content email facebook feed footer for form group header icon "
    "icons inline inner item items js left link links list module on outer page panel post posts reply right row section "
    "site sticky stories text thread title tools top twitter unit us wrap wrapper".split()
)
#: Words of headings over links that lead away from the article.
ELSEWHERE = LEFT_OUT_NAMES | frozenset("also categories contents latest like more next popular previous read tags topics trending".split())
#: The words of left-out names that mark what readers wrote, which may be longer than the article.
READERS_NAMES = frozenset("comment comments disqus replies respond".split())
#: An open element that one of these starting tags ends.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"},
    "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody"}, "th": {"td", "th", "tr", "tbody"},
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
WHOLE = frozenset(("article", "main"))
#: Elements that hold a paragraph's text but not other paragraphs.
PARAGRAPHS = HEADINGS | {"p", "pre", "li", "dt", "dd", "blockquote", "figcaption", "td", "th", "address", "summary"}
LEVELS = 5


class Element:
    __slots__ = (
        "tag", "parent", "out", "names", "link", "whole", "points", "chars", "link_chars", "links", "kept", "held", "mains", "articles", "titles",
        "style", "last", "heading",
    )

    def __init__(self, tag: str, parent: Element | None, out: bool, names: frozenset[str] = frozenset(), style: str = ""):
        self.tag, self.parent, self.names, self.style = tag, parent, names, style
        self.last: Element | None = None  # the child that began last
        self.heading: Element | None = None  # the heading right before the element or at its start
        self.out = out or bool(parent and parent.out)
        self.link = tag == "a" or bool(parent and parent.link)
        self.whole = self if tag in WHOLE else parent and parent.whole
        self.points, self.chars, self.link_chars, self.links, self.kept = 0.0, 0, 0, 0, False
        self.held, self.mains, self.articles, self.titles = 0.0, int(tag == "main"), int(tag == "article"), int(tag == "h1")


class PageTree(HTMLParser):
    """Elements in page order, and blocks of text with the element that each stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        root = Element("html", None, False)
        self.elements, self.open = [root], [root]
        self.depth = Counter((root.tag,))  # how many open elements have a tag, so that stray end tags cost nothing
        self.blocks: list[tuple[Element, list[str], int]] = []
        self.fresh = True
        self.feed(html)
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # the base class fails on unknown ones

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            self.fresh |= tag == "hr"
            return
        if tag not in INLINE and tag not in IN_SENTENCES and not self.open[-1].out:
            self.fresh = True
            self._end("p")
        while len(self.open) > 1 and tag in ENDED_BY.get(self.open[-1].tag, ()):
            self._close(len(self.open) - 1)
        parent = self.open[-1]
        named = dict(attrs)
        names = frozenset() if tag in INLINE or tag in WHOLE and not parent.whole else self._names(named, bool(parent.whole))
        at = Element(tag, parent, self._left_out(tag, named, parent), names, named.get("class") or "")
        if parent.last and parent.last.tag in HEADINGS:
            at.heading = parent.last
        elif tag in HEADINGS and not parent.last:
            parent.heading = at
        parent.last = at
        self.open.append(at)
        self.depth[tag] += 1
        self.elements.append(at)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in IN_SENTENCES and not self.open[-1].out:
            self.fresh = True
        self._end(tag)

    def handle_data(self, data: str) -> None:
        at = self.open[-1]
        if at.out:
            return
        if self.fresh or not self.blocks:
            block = at
            while block.tag in INLINE:
                block = block.parent
            self.blocks.append((block, [], 0))
            self.fresh = False
        block, parts, linked = self.blocks[-1]
        parts.append(data)
        if at.link:
            self.blocks[-1] = (block, parts, linked + len(data.strip()))

    def _end(self, tag: str) -> None:
        """Closes the innermost open element of this tag; one outside the current block stays open."""
        inline = tag in INLINE or tag == "p"
        for i in range(len(self.open) - 1, 0, -1) if self.depth[tag] else ():
            if self.open[i].tag == tag:
                self._close(i)
                return
            if inline and self.open[i].tag not in INLINE:
                return

    def _close(self, i: int) -> None:
        self.depth.subtract(e.tag for e in self.open[i:])
        del self.open[i:]

    @staticmethod
    def _left_out(tag: str, named: dict[str, str | None], parent: Element) -> bool:
        if tag in LEFT_OUT or tag == "header" and not parent.whole:
            return True
        if tag in WHOLE and not parent.whole or tag in INLINE:
            return False
        return named.get("role") in LEFT_OUT_ROLES or "hidden" in named

    @staticmethod
    def _names(named: dict[str, str | None], in_article: bool) -> frozenset[str]:
        """Words of class and id that speak for leaving the element out."""
        found: set[str] = set()
        for name in f"{named.get('class') or ''} {named.get('id') or ''}".split():
            words = frozenset(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))
            if not in_article or words <= LEFT_OUT_NAMES | BESIDE_NAMES:
                found |= words & LEFT_OUT_NAMES
        return frozenset(found)


def paragraph_points(at: Element, text: str, linked: int) -> float:
    share = min(1.0, linked / len(text))
    return 0.0 if at.tag in HEADINGS else (len(text) / 100 + text.count(",") + text.count("，")) * (1 - share)


def leave_out_by_name(elements: list[Element]) -> None:
    """Leaves out elements for their names, but not those that the article stands in.

    ``held`` has their own paragraph points. An element is judged within the
    article or main element around it, or else within the page. What readers
    wrote counts for nothing there, and never holds the page's title.
    """
    for e in reversed(elements[1:]):  # children come after their parents
        e.parent.mains, e.parent.titles = e.parent.mains + e.mains, e.parent.titles + e.titles
        if not e.names & READERS_NAMES:
            e.parent.held, e.parent.articles = e.parent.held + e.held, e.parent.articles + e.articles
    for e in elements[1:]:
        if e.names and not (e.out or e.parent.out):
            around = e.parent.whole or elements[0]
            articles = around.articles - (around.tag == "article")
            if e.names & READERS_NAMES:
                wraps = e.mains > 0 or e.titles > 0 or not around.held
                if wraps:  # what it holds was not counted
                    around.held, around.articles = around.held + e.held, around.articles + e.articles
            elif e.mains:
                wraps = True
            elif around.mains > (around.tag == "main"):
                wraps = False
            else:
                wraps = e.articles == articles and (articles == 1 or e.held > around.held / 2)
            e.out = not wraps
        e.out |= e.parent.out


def main_text(html: str) -> str:
    """The article of a page, one line for each block; empty if the page has no text outside menus and the like."""
    page = PageTree(html)
    blocks = [(at, text, linked) for at, parts, linked in page.blocks if (text := " ".join("".join(parts).split()))]
    for at, text, linked in blocks:
        at.held += paragraph_points(at, text, linked)
    leave_out_by_name(page.elements)
    blocks = [block for block in blocks if not block[0].out]
    if not blocks:
        return ""
    for at, text, linked in blocks:
        points = paragraph_points(at, text, linked)
        holder = at.parent if at.tag in PARAGRAPHS and at.parent else at
        holder.chars, holder.link_chars = holder.chars + len(text), holder.link_chars + linked
        holder.links += bool(linked)
        for level in range(LEVELS):
            holder.points += points / 2**level
            if not (holder := holder.parent):
                break
    for e in reversed(page.elements[1:]):  # children come after their parents
        up = e.parent
        up.chars, up.link_chars, up.links = up.chars + e.chars, up.link_chars + e.link_chars, up.links + e.links
    for e in page.elements:
        e.points *= 1 - min(1.0, e.link_chars / max(1, e.chars))
    best = max(page.elements, key=lambda e: e.points)
    best = best.whole or best
    best.kept = True
    beside = best.parent
    elsewhere = {at for at, text, _ in blocks if at.tag in HEADINGS and ELSEWHERE.intersection(re.findall(r"[a-z]+", text.lower()))}
    for e in page.elements[1:]:
        if e.parent is beside and beside and not e.out:
            alike = e.tag == best.tag and e.style == best.style and (e.style or e.tag == "section")
            running = e.held > 0 and e.link_chars < 0.3 * e.chars
            e.kept |= e.tag in HEADINGS or e.tag in PARAGRAPHS or e.points >= best.points / 5 or bool(alike and running)
        e.kept |= e.parent.kept
        if e.links >= 3 and e.link_chars >= 0.8 * e.chars and (not e.heading or e.heading in elsewhere):
            e.kept = False  # a list of links that is no section of the article, as its sources are
    return "\n".join(text for at, text, _ in blocks if at.kept)


def extract_main_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """Rows of ``key``, ``text`` and ``n_chars`` (its code points) for every page.

    Null and empty pages have an empty text. Every row gives one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, html):
            found = [main_text(t) for t in texts(rows, html)]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in others), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                [*others, "text", "n_chars"],
            )

    others = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    out = StructType([*(pages.schema[c] for c in others), StructField("text", StringType()), StructField("n_chars", LongType())])
    return map_batches(pages.select(*others, html), run, out)
