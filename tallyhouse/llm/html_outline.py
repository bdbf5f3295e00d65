"""Parse the block structure of web pages into flat arrays with Python's HTML tokenizer, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

# Node kinds. A TEXT node is a leaf holding the text between two block boundaries.
TEXT, BOX, PARAGRAPH, HEADLINE, HEADING, LIST, ITEM, TABLE, CELL = range(9)

# Block-level HTML elements by node kind. All other standard elements are treated as inline.
_BLOCK_TAGS = {
    BOX: "address article aside center details dialog div fieldset footer form header hgroup main nav search section",
    PARAGRAPH: "blockquote caption figcaption figure legend p pre summary",
    HEADLINE: "h1",
    HEADING: "h2 h3 h4 h5 h6",
    LIST: "dl menu ol ul",
    ITEM: "dd dt li",
    TABLE: "table tbody tfoot thead tr",
    CELL: "td th",
}
_TAG_KINDS = {tag: kind for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()}
# Void elements (no end tag), elements whose content is not visible page text, and form controls.
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_CONTROL_TAGS = frozenset("button input select textarea".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Keywords that commonly identify each page part in tag names, classes, ids and roles.
PART_KEYWORDS = {
    "article": "article post entry story",
    "main": "main",
    "content": "content body text prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topnav skip",
    "header": "header masthead topbar logo",
    "footer": "footer foot copyright colophon contentinfo legal imprint",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending teaser",
    "notice": "notice cookie cookies consent gdpr banner alert dialog modal popup overlay disclaimer paywall",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promoted",
    "form": "form search newsletter subscribe signup login",
    "comment": "comment comments commentlist reply replies respond responses discussion",
    "detail": "byline meta share sharing social tags author",
}
CONTENT_PARTS = ("article", "main", "content")
_PART_BITS = {
    word: 1 << bit
    for bit, words in enumerate(PART_KEYWORDS.values())
    for word in words.split()
}
# Modifier classes such as "has-sidebar" describe an element's context, not the element itself.
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_FIELDS = (
    "end",
    "parent",
    "root",
    "holder",
    "depth",
    "kind",
    "parts",
    "twin",
    "link_chars",
    "marks",
    "controls",
)
_END, _HOLDER, _CONTROL_COUNT = map(_FIELDS.index, ("end", "holder", "controls"))


class _PageParser(HTMLParser):
    """Appends one page to an outline's rows and texts. Unmatched end tags are ignored and missing ones inferred."""

    def __init__(self, rows: list[list[int]], texts: list[str]):
        super().__init__()
        self.title = ""
        self._rows = rows
        self._texts = texts
        self._root = len(rows)
        # Stack of open elements as (tag, node index). The index is None if the element's text is not visible.
        self._open: list[tuple[str, int | None]] = [("", self._root)]
        self._open_counts: Counter[str] = Counter()
        self._twins: dict[tuple, int] = {}
        self._run: list[str] = []
        self._link_chars = self._marks = self._link_depth = 0
        rows.append(
            [0, self._root, self._root, self._root, 0, BOX, 0, self._root, 0, 0, 0]
        )
        texts.append("")

    def read(self, html: str) -> None:
        # The tokenizer fails on overlong character references and on marked sections (comments to a browser).
        sanitized = _OVERLONG_CHAR_REF.sub("\ufffd", html).replace("<![", "<! [")
        # Append an empty comment to terminate any truncated tag or comment.
        self.feed(sanitized + "<!---->")
        self.close()
        while self._open:
            self._end_element()

    def _add_node(self, kind: int, parts: int, signature: tuple, text: str = "") -> int:
        node, parent = len(self._rows), self._open[-1][1]
        container = node if kind in (BOX, CELL) else self._rows[parent][_HOLDER]
        first_sibling = self._twins.setdefault((parent, *signature), node)
        tree_fields = [node + 1, parent, self._root, container, len(self._open)]
        self._rows.append(
            [
                *tree_fields,
                kind,
                parts,
                first_sibling,
                min(self._link_chars, len(text)),
                self._marks,
                0,
            ]
        )
        self._texts.append(text)
        return node

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self._add_node(TEXT, 0, (), text)
        self._run.clear()
        self._link_chars = self._marks = 0

    def _end_element(self) -> str:
        tag, node = self._open[-1]
        if node is not None:
            self._end_run()
            self._rows[node][_END] = len(self._rows)
        self._open.pop()
        self._open_counts[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag

    def _start_block(self, tag: str, attributes: dict) -> int:
        self._end_run()
        signature = (tag, (attributes.get("class") or "").partition(" ")[0])
        return self._add_node(
            _TAG_KINDS.get(tag, BOX), _detect_parts(tag, attributes), signature
        )

    def handle_starttag(self, tag, attrs):
        if tag in _TAG_KINDS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while self._open[-1][0] == "p" or self._open[-1][0] in tags_to_close:
                self._end_element()
        parent = self._open[-1][1]
        attributes = dict(attrs)
        if tag in _CONTROL_TAGS and parent is not None:
            self._rows[parent][_CONTROL_COUNT] += 1
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        if (
            parent is None
            or tag in _NON_CONTENT_TAGS
            or (attributes and _is_hidden(attributes))
        ):
            self._open.append((tag, None))
        elif (
            tag in _TAG_KINDS
            or "-" in tag
            or _detect_parts(tag, attributes) & _PART_BITS["advert"]
        ):
            self._open.append((tag, self._start_block(tag, attributes)))
        else:
            self._marks += 1
            if tag == "a" and "href" in attributes:
                self._link_depth = len(self._open)
            return
        self._open_counts[tag] += 1

    def handle_endtag(self, tag):
        if tag == "a":
            self._link_depth = 0
        if self._open_counts.get(tag):
            while self._end_element() != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data):
        tag, node = self._open[-1]
        if node is not None:
            self._run.append(data)
            if self._link_depth:
                self._link_chars += len(data)
        elif tag == "title":
            self.title = self.title or " ".join(data.split())


def part_mask(*parts: str) -> int:
    """Return the bitmask for the given ``PART_KEYWORDS`` keys."""
    return sum(1 << list(PART_KEYWORDS).index(part) for part in parts)


def _detect_parts(tag: str, attributes: dict) -> int:
    mask = _PART_BITS.get(tag, 0)
    for name in filter(
        None,
        ["-" in tag and tag, *map(attributes.get, ("class", "id", "role", "itemprop"))],
    ):
        for word in _NAME_WORD.findall(_MODIFIER.sub("", name)):
            mask |= _PART_BITS.get(word.lower(), 0)
    return mask


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


@dataclass(frozen=True)
class Outline:
    """The nodes of a batch of pages in document order. A node's subtree spans from its index to ``end`` (exclusive).

    A page's ``root`` is its own ``parent``. ``holder`` is the nearest box or cell among a node and its ancestors,
    and ``twin`` is its first sibling with the same tag and class. ``parts`` is a bitmask of the ``PART_KEYWORDS``
    entries matched by its tag and attributes. ``marks`` counts a text node's inline tags, and ``controls`` counts
    the form controls directly inside an element.
    """

    titles: list[str]
    texts: list[str]
    end: np.ndarray
    parent: np.ndarray
    root: np.ndarray
    holder: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    parts: np.ndarray
    twin: np.ndarray
    link_chars: np.ndarray
    marks: np.ndarray
    controls: np.ndarray

    @staticmethod
    def of(pages: Iterable[str]) -> Outline:
        """Parse each page in full, regardless of size, nesting depth or validity."""
        titles, texts, rows = [], [], []
        for html in pages:
            parser = _PageParser(rows, texts)
            parser.read(html)
            titles.append(parser.title)
        return Outline(
            titles, texts, *np.array(rows, np.int64).reshape(-1, len(_FIELDS)).T.copy()
        )

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.depth == 0)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def ancestor_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])
