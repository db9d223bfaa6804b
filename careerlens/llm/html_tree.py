"""A web page as a tree of elements and text blocks, and the alignment of two
such trees by simple tree matching.  No step recurses, so pages may nest as
deeply as they like."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that start and end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main",
    "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "title", "tr", "ul",
}
#: Elements that end with the next one of their kind.
SELF_ENDING = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"tr"}, "th": {"tr"}, "tr": {"table"}}


@dataclass
class Element:
    """An element, or a text block (``tag`` is ``#text``).

    ``path`` is a hash of the blocks around it, so it has the same size however
    deep the page is; ``digest`` is equal for equal elements with equal contents.
    """

    tag: str
    marks: frozenset[str] = frozenset()
    text: str = ""
    path: bytes = b""
    digest: int = 0
    children: list[Element] = field(default_factory=list)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#page")
        self.open = [self.root]
        self.elements = [self.root]
        self.words: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words.clear()
        if text:
            # A block belongs to the nearest element that starts blocks.
            owner = next(e for e in reversed(self.open) if e.tag in BLOCKS or e is self.root)
            self._add(owner, Element("#text", text=text, path=owner.path))

    def _add(self, parent: Element, element: Element) -> None:
        parent.children.append(element)
        self.elements.append(element)

    def close(self) -> None:
        super().close()
        self.end_block()
        for e in reversed(self.elements):  # children come after their parents
            e.digest = hash((e.tag, e.marks, e.text, tuple(c.digest for c in e.children)))

    def _pop(self, tag: str, until: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in until:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.words.append(" ")
        if tag in BLOCKS:
            self.end_block()
            self._pop("p", BLOCKS - {"p"})
            if tag in SELF_ENDING:
                self._pop(tag, SELF_ENDING[tag])
        if tag in VOID:
            return
        named = {k: v or "" for k, v in attrs}
        marks = " ".join(named.get(k, "") for k in ("class", "id", "role")).lower().split()
        parent, path = self.open[-1], self.open[-1].path
        if tag in BLOCKS:
            path = blake2b(path + " ".join([tag, *marks]).encode("utf-8", "replace"), digest_size=12).digest()
        element = Element(tag, frozenset(marks), path=path)
        self._add(parent, element)
        self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self._pop(tag, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag not in ("script", "style"):
            self.words.append(data)


def parse_page(html: str | None) -> Element:
    """The tree of a page; unclosed and stray tags are mended as browsers do."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _anchors(one: list[Element], other: list[Element]) -> list[tuple[int, int]]:
    """Places of equal children in the longest order-keeping selection, among
    those that each list has once."""
    counts = Counter(c.digest for c in one), Counter(c.digest for c in other)
    places = {c.digest: j for j, c in enumerate(other) if counts[1][c.digest] == 1}
    pairs = [(i, places[c.digest]) for i, c in enumerate(one) if counts[0][c.digest] == 1 and c.digest in places]
    ends: list[int] = []  # the least place that a selection of each length ends with
    chosen, before = [], []
    for n, (_, j) in enumerate(pairs):
        at = bisect_left(ends, j)
        before.append(chosen[at - 1] if at else -1)
        ends[at: at + 1], chosen[at: at + 1] = [j], [n]
    found, n = [], chosen[-1] if chosen else -1
    while n >= 0:
        found.append(pairs[n])
        n = before[n]
    return found[::-1]


def match_children(one: list[Element], other: list[Element]) -> Iterator[tuple[Element, Element]]:
    """An order-keeping alignment of two lists of elements, in near linear time.

    Equal children are matched first; between them each child takes the next one
    that is equal, or else the next of its kind.
    """
    i = j = 0
    for end_i, end_j in [*_anchors(one, other), (len(one), len(other))]:
        places = defaultdict(list)
        for at in range(j, end_j):
            places[other[at].digest].append(at)
            places[other[at].tag, other[at].marks].append(at)
        for child in one[i:end_i]:
            for key in (child.digest, (child.tag, child.marks)):
                own = places.get(key, [])
                at = bisect_left(own, j)
                if at < len(own):
                    yield child, other[own[at]]
                    j = own[at] + 1
                    break
        if end_i < len(one):
            yield one[end_i], other[end_j]
        i, j = end_i + 1, end_j + 1


def constant_texts(one: Element, other: Element) -> Iterator[Element]:
    """Text blocks of ``one`` that a tree matching finds unchanged in ``other``.

    Trees are matched from the root down: elements match if tag and class names are
    equal, and their children are aligned in order.
    """
    waiting = [(one, other)]
    while waiting:
        a, b = waiting.pop()
        if a.digest == b.digest:
            if a.tag == "#text":
                yield a
            waiting.extend((c, c) for c in a.children)
        elif (a.tag, a.marks) == (b.tag, b.marks):
            waiting.extend(match_children(a.children, b.children))


ASIDE_TAGS = {
    "aside", "button", "dialog", "footer", "form", "head", "iframe", "nav", "noscript", "script", "select", "style",
    "svg", "template", "textarea",
}
#: Class names, ids and roles of elements beside the article, compared whole.
ASIDE_MARKS = frozenset("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments comment-list
    comment-form comment-section commentlist comments-area comments-section consent cookie cookies cookie-banner
    cookie-consent cookie-notice disqus_thread footer menu modal nav navbar navigation newsletter notice notices popup
    promo promotion related related-articles related-posts respond share sharing share-buttons sidebar site-footer
    site-header site-nav skip-link social social-links sponsor sponsored subscribe toolbar widget widgets
    contentinfo complementary search dialog alert
""".split())
#: Elements that hold the article and are never left out for their class names.
ARTICLE_TAGS = {"html", "body", "main", "article"}


def main_blocks(root: Element) -> list[Element]:
    """Text blocks of the article, or of the page without its asides if it
    marks no article, in page order."""
    inside: list[Element] = []
    outside: list[Element] = []
    stack = [(root, False)]
    while stack:
        node, in_article = stack.pop()
        if node.tag == "#text":
            (inside if in_article else outside).append(node)
            continue
        if node.tag not in ARTICLE_TAGS and (
                node.tag in ASIDE_TAGS or node.marks & ASIDE_MARKS or node.tag == "header" and not in_article):
            continue
        in_article = in_article or node.tag in ("article", "main") or "main" in node.marks
        stack.extend((child, in_article) for child in reversed(node.children))
    return inside or outside
