"""Synthetic training pages for the block labeller, built from corpus words in layouts with known main text.

Pages that mark up their article provide their own labels, but do not generalise to sites without such markup. Their
words are therefore also used in random layouts with semantic tags, descriptive class names, or neither.
"""

import random
from collections.abc import Sequence
from html import escape

from hoistway.llm.html_blocks import HINTS, QUALIFIERS, Block, extract_leaf_blocks

_MAIN_MARK = "\ue000"
_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "content": "article",
}
_GENERIC_NAMES = (
    "box",
    "col",
    "row",
    "wrap",
    "inner",
    "container",
    "block",
    "item",
    "page",
    "left",
    "grid",
    "text",
    "body",
)
# Typical boilerplate for the sections around an article.
_BOILERPLATE_PHRASES = {
    "footer": ("© All rights reserved.", "Copyright", "Privacy policy", "Terms of use"),
    "notice": (
        "We use cookies to improve your experience.",
        "This site uses cookies.",
        "Accept all cookies",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now"),
    "form": ("Subscribe to our newsletter", "Sign up", "Search", "Email"),
    "comments": ("Comments", "Leave a reply", "Reply", "wrote:"),
    "links": ("Related articles", "Share this", "Read more"),
}


def generate_random_page(
    vocabulary: Sequence[str], rng: random.Random
) -> tuple[list[Block], list[bool]]:
    """Generate a random page and return its blocks and their labels (``True`` for main text)."""
    blocks = extract_leaf_blocks(_LayoutGenerator(vocabulary, rng).page())
    labels = [_MAIN_MARK in block.text for block in blocks]
    return [
        block._replace(text=block.text.replace(_MAIN_MARK, "")) for block in blocks
    ], labels


def _render_element(tag: str, inner: str) -> str:
    return f"<{tag}>{inner}</{tag}>"


class _LayoutGenerator:
    def __init__(self, vocabulary: Sequence[str], rng: random.Random):
        self._vocabulary = vocabulary
        self._rng = rng
        self._style = rng.choice(["tags", "tags", "names", "names", "bare"])
        self._unmarked_share = 0.0

    def page(self) -> str:
        article = self._article() if self._chance(0.95) else ""
        # Many sites mark up their article but not all of the surrounding boilerplate.
        self._unmarked_share = (
            self._rng.choice([0.0, 0.0, 0.3, 0.7]) if article else 0.0
        )
        before = self._some(
            ("notice", 0.3),
            ("header", 0.6),
            ("menu", 0.8),
            ("advert", 0.4),
            ("form", 0.15),
        )
        after = self._some(
            ("advert", 0.2), ("form", 0.2), ("footer", 0.85), ("notice", 0.2)
        )
        middle = article + self._some(
            ("links", 0.3), ("comments", 0.45), ("form", 0.15)
        )
        left = self._some(("menu", 0.15), ("sidebar", 0.2))
        middle = self._frame(middle)
        middle = self._frame(left + middle + self._some(("sidebar", 0.4)))
        body = article if self._chance(0.06) else before + middle + after
        if self._chance(0.03):
            body = f"<form>{body}</form>"
        return (
            f"<body>{self._plain(body) if self._chance(0.3) else body}</body>"
            if self._chance(0.9)
            else body
        )

    def _article(self) -> str:
        rng, has_hints = self._rng, self._style != "bare"
        title = (
            _render_element(rng.choice(["h1", "h1", "h1", "h2"]), self._main(1, 14))
            if self._chance(0.85)
            else ""
        )
        if self._style == "tags" and self._chance(0.15):
            title = f"<header>{title}</header>"
        paragraph_tag = rng.choice(["p"] * 6 + ["div"])
        parts = []
        for _ in range(
            rng.choice([0, 1, 1, 2, 3, 4, 6, 9, 14])
            if has_hints and title
            else rng.randint(1, 12)
        ):
            parts.append(
                f"<{paragraph_tag}>{self._main(1, rng.choice([8, 40, 90, 140]))}</{paragraph_tag}>"
            )
            if self._chance(0.25):
                parts.append(self._special_block())
            if has_hints and self._chance(0.1):
                parts.append(
                    self._part(
                        rng.choice(
                            ["advert", "links", "sidebar", "form", "notice", "menu"]
                        )
                    )
                )
        body = "".join(parts)
        body = rng.choice(
            [body, body, body, self._plain(body), f"<section>{body}</section>"]
        )
        tail = (
            self._some(("links", 0.2), ("footer", 0.15), ("comments", 0.2))
            if has_hints
            else ""
        )
        if self._chance(0.1):
            return self._frame(title + self._wrap("content", body + tail))
        return (
            self._wrap("content", title + body + tail)
            if has_hints or self._chance(0.8)
            else title + body
        )

    def _special_block(self) -> str:
        template, tag, max_items, max_words = self._rng.choice(
            [
                ("{}", "h2", 1, 8),
                ("{}", "h3", 1, 8),
                ("{}", "h4", 1, 8),
                ("{}", "pre", 1, 30),
                ("{}", "blockquote", 1, 40),
                ("<blockquote>{}</blockquote>", "p", 2, 40),
                ("<figure>{}</figure>", "figcaption", 1, 15),
                ("<ul>{}</ul>", "li", 5, 15),
                ("<ol>{}</ol>", "li", 5, 15),
                ("<dl>{}</dl>", self._rng.choice(["dt", "dd"]), 4, 10),
                ("<table><tr>{}</tr></table>", self._rng.choice(["td", "th"]), 5, 6),
            ]
        )
        return template.format(
            "".join(
                _render_element(tag, self._main(1, max_words))
                for _ in range(self._rng.randint(1, max_items))
            )
        )

    def _part(self, kind: str) -> str:
        rng = self._rng
        heading = (
            _render_element(rng.choice(["h2", "h3", "h4"]), self._wording(kind, 4))
            if self._chance(0.5)
            else ""
        )
        text = rng.choice(["{}", "<p>{}</p>"]).format(
            self._wording(kind, 15 if self._style == "bare" else 70)
        )
        if kind == "menu":
            inner = self._links()
        elif kind == "header":
            site_name = rng.choice(
                ["<h1>{}</h1>", "<h1><a>{}</a></h1>", "<a>{}</a>", "<p>{}</p>", "{}"]
            )
            inner = site_name.format(self._words(1, 6)) + self._some(("menu", 0.4))
        elif kind in ("sidebar", "links", "footer"):
            inner = heading * (kind != "footer") + rng.choice(
                [text, self._links(), self._links() + text, text + text]
            )
        elif kind == "form":
            inner = text * self._chance(0.5) + _render_element(
                "label", self._wording(kind, 3)
            )
            inner += _render_element("button", self._words(1, 2))
            return (
                f"<form>{inner}</form>"
                if self._chance(0.7)
                else self._wrap(kind, inner)
            )
        elif kind == "comments":
            wrapper = rng.choice(
                [
                    "{}",
                    "<div>{}</div>",
                    "<li>{}</li>",
                    "<article>{}</article>",
                    self._wrap(kind, "{}"),
                ]
            )
            author = rng.choice(
                ["", "<b>{}</b>", "<div><a>{}</a></div>", "<h4>{}</h4>"]
            )
            comment = rng.choice(
                ["<p>{}</p>"] * 3 + ["<div>{}</div>", "<blockquote>{}</blockquote>"]
            )
            if self._style != "bare" and self._chance(0.2):
                comment = f'<div class="content">{comment}</div>'
            count = rng.randint(1, 6)
            entries = (
                author.format(self._words(1, 3)) + comment.format(self._words(3, 70))
                for _ in range(count)
            )
            inner = heading + "".join(map(wrapper.format, entries))
        else:
            inner = text + rng.choice(
                [
                    "",
                    "",
                    f"<a>{self._words(1, 3)}</a>",
                    f"<button>{self._words(1, 2)}</button>",
                ]
            )
        return self._wrap(kind, inner)

    def _wrap(self, kind: str, inner: str) -> str:
        """Wrap a section in an element whose tag or class indicates its kind, if the page style allows."""
        if self._style == "bare" or self._chance(self._unmarked_share):
            return self._plain(inner)
        modifier_class = (
            self._mention() if self._chance(0.3 if kind == "content" else 0.1) else ""
        )
        if self._style == "tags" and kind in _TAGS and self._chance(0.9):
            tag = "main" if kind == "content" and self._chance(0.15) else _TAGS[kind]
            return f'<{tag} class="{modifier_class}">{inner}</{tag}>'
        tag = self._rng.choice(
            ["div"] * 4 + ["section"] + ["p"] * ("<" not in inner and "{" not in inner)
        )
        extra_class = self._rng.choice(
            ["", "", *self._rng.sample(_GENERIC_NAMES, 2), "post"]
        )
        return f'<{tag} class="{self._rng.choice(HINTS[kind])} {extra_class} {modifier_class}">{inner}</{tag}>'

    def _mention(self) -> str:
        """Return a CSS modifier class that refers to another page section, such as ``has-sidebar``."""
        section_hints = self._rng.choice(
            [hints for kind, hints in HINTS.items() if kind != "content"]
        )
        return f"{self._rng.choice(QUALIFIERS)}-{self._rng.choice(section_hints)}"

    def _frame(self, inner: str) -> str:
        wrappers = [
            "{}",
            "{}",
            self._plain("{}"),
            "<table><tr><td>{}</td></tr></table>" if self._chance(0.2) else "{}",
        ]
        wrappers += {
            "tags": ["<main>{}</main>"],
            "names": ['<div id="main">{}</div>'],
            "bare": [],
        }[self._style]
        return self._rng.choice(wrappers).format(inner)

    def _plain(self, inner: str) -> str:
        return f'<div class="{self._rng.choice(("", *_GENERIC_NAMES, self._words(1, 1)))}">{inner}</div>'

    def _some(self, *kind_probabilities: tuple[str, float]) -> str:
        return "".join(
            self._part(kind)
            for kind, probability in kind_probabilities
            if self._chance(probability)
        )

    def _links(self) -> str:
        wrapper, item = self._rng.choice(
            [
                ("<ul>{}</ul>", "<li><a>{}</a></li>"),
                ("{}", "<a>{}</a> | "),
                ("{}", "<p><a>{}</a></p>"),
            ]
        )
        max_words = self._rng.choice([1, 2, 9])
        return wrapper.format(
            "".join(
                item.format(self._words(1, max_words))
                for _ in range(self._rng.randint(1, 6))
            )
        )

    def _main(self, min_words: int, max_words: int) -> str:
        link = (
            f" <a>{self._words(1, 4)}</a> {self._words(2, 9)}"
            if max_words > 30 and self._chance(0.2)
            else ""
        )
        return (
            _MAIN_MARK
            + self._words(min_words, max_words)
            + link
            + "." * self._chance(0.8 if max_words > 14 else 0.4)
        )

    def _wording(self, kind: str, max_words: int) -> str:
        phrase = (
            self._rng.choice(_BOILERPLATE_PHRASES[kind])
            if kind in _BOILERPLATE_PHRASES and self._chance(0.5)
            else ""
        )
        return f"{phrase} {self._words(not phrase, max_words)}" + "." * self._chance(
            0.6 * (max_words > 4)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        text = escape(
            " ".join(
                self._rng.choices(
                    self._vocabulary, k=self._rng.randint(min_words, max_words)
                )
            )
        )
        return text.replace("{", "").replace("}", "")

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
