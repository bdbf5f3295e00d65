"""Synthetic pages in common web layouts with known main text, used as training data when no labelled pages exist."""

from __future__ import annotations

import random
import string
from collections.abc import Callable

from tallyhouse.llm.html_outline import CONTENT_PARTS, PART_KEYWORDS

# Semantic HTML tag for each page part that has one.
_SEMANTIC_TAGS = {
    "article": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}


class _SyntheticPageBuilder:
    """Builds one random page that uses semantic tags, descriptive class names, both or neither."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.semantic, self.named = self.chance(0.5), self.chance(0.6)
        self.main_blocks: list[str] = []
        self._classes: dict[str, str] = {}

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, *options):
        return self.random.choice(options)

    def maybe(self, probability: float, build_part: Callable[[], str]) -> str:
        return build_part() if self.chance(probability) else ""

    def several(
        self, min_count: int, max_count: int, build_part: Callable[[], str]
    ) -> str:
        return "".join(
            build_part() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        return " ".join(
            "".join(self.random.choices(string.ascii_lowercase, k=5))
            for _ in range(count)
        )

    def prose(self, max_words: int = 120) -> str:
        return self.words(self.pick(1, 8, 8), max_words) + "." * self.chance(0.9)

    def main(self, text: str) -> str:
        """Record ``text`` as a main-text block and return it with optional random inline markup."""
        self.main_blocks.append(text)
        if self.chance(0.02):
            return f'<a href="/">{text}</a>'
        first, space, rest = text.partition(" ")
        markup = self.pick(
            "{}", "{}", "{}", "<b>{}</b>", '<a href="/">{}</a>' if rest else "{}"
        )
        return markup.format(first) + space + rest

    def box(self, part: str, inner_html: str) -> str:
        """Wrap a page part in a container element, reusing the same class for every occurrence of that part."""
        if part not in self._classes:
            use_keyword = self.named and part in PART_KEYWORDS and self.chance(0.85)
            self._classes[part] = (
                self.random.choice(PART_KEYWORDS[part].split())
                if use_keyword
                else self.words(1, 1)
            )
            if use_keyword and self.chance(0.15):
                # Real class names can mix content and boilerplate keywords, e.g. "comment-body" or "post author-ann".
                opposite = [
                    other
                    for other in PART_KEYWORDS
                    if (other in CONTENT_PARTS) != (part in CONTENT_PARTS)
                ]
                self._classes[part] += "-" + self.pick(
                    *PART_KEYWORDS[self.pick(*opposite)].split()
                )
        tag = _SEMANTIC_TAGS.get(part, "div") if self.semantic else "div"
        return f'<{tag} class="{self._classes[part]}">{inner_html}</{tag}>'

    def line(self, text: str) -> str:
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a> '

    def links(self, max_words: int = 3) -> str:
        if self.chance(0.7):
            return f"<ul>{self.several(2, 7, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        return self.several(2, 7, lambda: self.link(max_words))

    def caption(self) -> str:
        return self.maybe(
            0.6,
            lambda: "<h{0}>{1}</h{0}>".format(
                self.random.randint(2, 4), self.words(1, 4)
            ),
        )

    def menu(self) -> str:
        return self.box("menu", self.links())

    def header(self) -> str:
        logo = self.pick("<h1>{}</h1>", "<div>{}</div>", "{}").format(self.link())
        tagline = self.maybe(0.4, lambda: f"<p>{self.prose(14)}</p>")
        return self.box("header", logo + tagline + self.maybe(0.6, self.menu))

    def footer(self) -> str:
        return self.box(
            "footer",
            self.maybe(0.5, self.links)
            + self.several(1, 2, lambda: self.line(self.prose(50))),
        )

    def notice(self) -> str:
        return self.box(
            "notice",
            self.line(self.prose(60))
            + self.pick("", "<button>ok</button>", self.link()),
        )

    def advert(self) -> str:
        if self.named and self.chance(0.3):
            return (
                f'<p class="{self.pick("ad", "promo", "notice")}">{self.prose(40)}</p>'
            )
        return self.box(
            "advert", self.link(12) if self.chance(0.3) else self.line(self.prose(40))
        )

    def form(self) -> str:
        fields = (
            f"{self.caption()}{self.line(self.prose(25))}<input><button>ok</button>"
        )
        return (
            f"<form>{fields}</form>" if self.chance(0.6) else self.box("form", fields)
        )

    def detail(self) -> str:
        return self.box(
            "detail", self.links(2) if self.chance(0.6) else self.words(2, 6)
        )

    def teaser(self) -> str:
        return self.box("teaser", f"<h3>{self.link(9)}</h3><p>{self.prose(40)}</p>")

    def sidebar(self) -> str:
        widgets = (
            lambda: self.links(10),
            lambda: f"<p>{self.prose(70)}</p>",
            lambda: self.several(2, 3, self.teaser),
        )
        return self.box(
            "sidebar",
            self.several(1, 2, lambda: self.caption() + self.random.choice(widgets)()),
        )

    def comments(self) -> str:
        layout = self.pick(
            "<div>{}</div><p>{}</p>",
            "<b>{}</b><p>{}</p>",
            "<p><b>{}</b> {}</p>",
            "<b>{}</b> {}",
            "<p>{1}",
        )
        wrapper = self.pick(
            "<li>{}</li>",
            "<article>{}</article>",
            "<p>{}",
            *[self.box("reader", "{}")] * 3,
        )
        build_author = self.link if self.chance(0.5) else lambda: self.words(1, 4)
        thread = self.several(
            1, 6, lambda: wrapper.format(layout.format(build_author(), self.prose()))
        )
        thread = f"<ol>{thread}</ol>" if wrapper.startswith("<li>") else thread
        return self.box("comment", self.caption() + thread + self.maybe(0.3, self.form))

    def insert(self) -> str:
        """Generate a random non-paragraph element to place between the article's paragraphs."""

        def build_row() -> str:
            return f"<tr>{self.several(2, 3, lambda: f'<td>{self.main(self.words(1, 5))}</td>')}</tr>"

        builders = (
            lambda: f"<h2>{self.main(self.words(1, 9))}</h2>",
            lambda: f"<ul>{self.several(2, 5, lambda: f'<li>{self.main(self.prose(20))}</li>')}</ul>",
            lambda: f"<ol>{self.several(2, 5, lambda: f'<li>{self.main(self.words(1, 6))}</li>')}</ol>",
            lambda: f"<blockquote>{self.line(self.main(self.prose()))}</blockquote>",
            lambda: f"<pre>{self.main(self.words(2, 30))}</pre>",
            lambda: f"<table>{self.several(1, 3, build_row)}</table>",
        )
        return self.pick(
            *builders,
            builders[0],
            self.advert,
            self.advert,
            self.form,
            self.sidebar,
            self.detail,
        )()

    def paragraphs(self) -> str:
        style = self.pick(*["<p>{}</p>"] * 8, self.box("paragraph", "{}"), "{}<p></p>")

        def build_text() -> str:
            count = 80 if self.chance(0.02) else self.pick(1, 3, 6, 10)
            return self.several(
                1,
                count,
                lambda: style.format(self.main(self.prose()))
                + self.maybe(0.15, self.insert),
            )

        return (
            self.several(2, 4, lambda: self.box("section", build_text()))
            if self.chance(0.2)
            else build_text()
        )

    def headline(self, title: str) -> str:
        return self.maybe(
            0.9,
            lambda: "<h{0}>{1}</h{0}>".format(self.pick(1, 1, 1, 2), self.main(title)),
        )

    def article(self, title: str) -> str:
        if (self.semantic or self.named) and self.chance(0.06):
            return self.maybe(0.5, lambda: self.box("article", ""))
        header = self.headline(title) + self.maybe(0.25, self.detail)
        header = self.box("header", header) if self.chance(0.2) else header
        body = (
            self.box("content", self.paragraphs())
            if self.chance(0.4)
            else self.paragraphs()
        )
        content = body + self.maybe(0.25, self.detail) + self.maybe(0.12, self.comments)
        if self.chance(0.08):
            return header + content
        return (
            header + self.box("article", content)
            if self.chance(0.1)
            else self.box("article", header + content)
        )

    def table_layout(self, title: str) -> str:
        cells = [
            self.links(),
            self.headline(title) + self.paragraphs(),
            self.maybe(0.4, self.sidebar),
        ]
        rows = [
            self.maybe(0.6, self.header),
            "<td>".join(cells),
            self.line(self.prose(20)),
        ]
        return f"<table><tr><td>{'<tr><td>'.join(rows)}</table>"

    def page(self) -> str:
        title = self.words(1, 14) + "." * self.chance(0.2)
        page_title = self.pick(
            title, title, f"{title} | {self.words(1, 3)}", self.words(1, 6), ""
        )
        if self.chance(0.08):
            return f"<title>{page_title}</title>{self.article(title) if self.chance(0.5) else self.paragraphs()}"
        if self.chance(0.08):
            return f"<title>{page_title}</title>{self.table_layout(title)}"
        column = (
            self.maybe(0.2, self.menu)
            + self.maybe(0.3, self.advert)
            + self.article(title)
        )
        column += (
            self.maybe(0.2, self.sidebar)
            + self.maybe(0.45, self.comments)
            + self.maybe(0.15, self.advert)
        )
        column = self.pick(
            column,
            self.box("column", column),
            f"<main>{column}</main>" if self.semantic else column,
        )
        columns = self.random.sample([column, self.maybe(0.6, self.sidebar)], 2)
        content = (
            "<table><tr><td>{}<td>{}</table>".format(*columns)
            if self.chance(0.08)
            else "".join(columns)
        )
        content = self.pick(
            *["{}", self.box("row", "{}")] * 8, '<div class="sidebar-left">{}</div>'
        ).format(content)
        body = (
            self.maybe(0.3, self.notice)
            + self.maybe(0.7, self.header)
            + self.maybe(0.5, self.menu)
            + content
        )
        body += (
            self.maybe(0.2, self.form)
            + self.maybe(0.9, self.footer)
            + self.maybe(0.2, self.notice)
        )
        for _ in range(self.pick(0, 0, 1, 2, 6)):
            body = (
                f"<form>{body}</form>"
                if self.chance(0.03)
                else self.box("wrapper", body)
            )
        return f"<title>{page_title}</title>{body}"


def compose_page(seed: int) -> tuple[str, list[str]]:
    """Return a synthetic page's HTML and its main-text blocks. The output is deterministic for a given seed."""
    builder = _SyntheticPageBuilder(seed)
    return builder.page(), builder.main_blocks
