"""Generate synthetic training pages with random layouts and known labels for the block classifier.

A single crawl covers few layouts, and only pages with simple markup can be labelled by rules. Synthetic pages cover
the rest: menus, adverts and reader comments marked by semantic tags, by descriptive class names, or not at all, and
articles inside wrappers with a misleading tag or class name.
"""

import random
from collections.abc import Sequence
from html import escape

from screenlens.llm.page_blocks import SECTION_KEYWORDS, SECTION_TAGS

# Typical phrases for each section, mixed in with the randomly sampled words.
_BOILERPLATE_PHRASES = {
    "menu": ("Home", "About", "Contact", "News", "Log in", "Next", "Previous"),
    "footer": ("© All rights reserved.", "Privacy policy", "Terms of use"),
    "sidebar": ("Related articles", "Most read", "Archives", "You may also like"),
    "notice": (
        "We use cookies to improve your experience.",
        "Accept",
        "Your browser is out of date.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now!"),
    "form": ("Subscribe to our newsletter", "Email", "Search", "Submit"),
    "share": ("Share", "Share this", "Print"),
    "comments": ("Comments", "Leave a reply", "Reply", "3 comments"),
}


class SyntheticPageGenerator:
    """Generates random pages. Content and boilerplate share one vocabulary, so only their layout differs."""

    def __init__(self, words: Sequence[str], seed: int = 0):
        self._words = words
        self._random = random.Random(seed)
        self._main_texts: set[str] = set()
        self._hints = (1, 1, 1)
        self._is_misleading = False

    def draw(self) -> tuple[str, set[str]]:
        """Generate a page and return its HTML and the texts of its article blocks."""
        self._main_texts = set()
        self._hints = self._random.choice(
            [(8, 2, 0), (8, 2, 1), (0, 1, 0), (1, 6, 1), (0, 0, 1), (1, 1, 1)]
        )
        self._is_misleading = self._chance(0.3)
        page_top = self._some(notice=0.3, header=0.6, menu=0.8, form=0.1, advert=0.4)
        side_column = self._some(sidebar=0.25, menu=0.15)
        after_article = self._some(
            share=0.2, advert=0.2, comments=0.45, form=0.2, sidebar=0.5
        )
        page_bottom = self._some(menu=0.15, footer=0.85, notice=0.2)
        columns = [
            side_column,
            self._misleading(self._wrapped(self._article())),
            after_article,
        ]
        if self._chance(0.1):
            content = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        else:
            content = (
                self._part("article", "".join(columns))
                if self._chance(0.25)
                else self._wrapped("".join(columns))
            )
        body = (
            columns[1]
            if self._chance(0.06)
            else self._wrapped(page_top + self._misleading(content) + page_bottom)
        )
        body = self._misleading(body)
        return (
            f"<html><body>{body}</body></html>" if self._chance(0.9) else body
        ), self._main_texts

    def _article(self) -> str:
        title = self._main("h1", 1, 12) if self._chance(0.85) else ""
        parts = [f"<header>{title}</header>" if self._chance(0.1) else title]
        max_words = self._random.choice([6, 30, 60, 60, 150])
        for _ in range(self._random.choice([1, 1, 2, 3, 5, 8, 12, 20])):
            parts.append(
                self._main(self._random.choices(["p", "div"], [12, 1])[0], 1, max_words)
            )
            if self._chance(0.15):
                parts.append(self._inset())
            if self._chance(0.15) and (self._hints[0] or self._hints[1]):
                parts.append(
                    self._boilerplate(
                        self._random.choice([*_BOILERPLATE_PHRASES]), hinted=True
                    )
                )
        if self._chance(0.25):
            body = "".join(parts[1:])
            parts[1:] = [
                (
                    self._part("article", body)
                    if self._chance(0.6)
                    else self._wrapped(body)
                )
            ]
        if self._is_misleading:
            class_names = f"{self._article_name() * self._chance(0.5)} {self._other_name() * self._chance(0.3)}"
            article_html = f'<article class="{class_names}">{"".join(parts)}</article>'
            return (
                article_html
                if self._chance(0.7)
                else f'<div class="{self._article_name()}">{"".join(parts)}</div>'
            )
        return (
            self._part("article", "".join(parts))
            if self._chance(0.95)
            else "".join(parts)
        )

    def _inset(self) -> str:
        """Generate non-paragraph article content, such as a heading, list or table."""
        outer_tag, item_tag, n_items, max_words = self._random.choice(
            [
                ("", "h2", 1, 8),
                ("", "h3", 1, 8),
                ("", "pre", 1, 30),
                ("", "blockquote", 1, 40),
                ("blockquote", "p", 1, 40),
                ("ul", "li", 3, 14),
                ("ol", "li", 4, 14),
                ("table", "td", 4, 4),
                ("figure", "figcaption", 1, 12),
                ("section", "p", 2, 60),
            ]
        )
        items = "".join(self._main(item_tag, 1, max_words) for _ in range(n_items))
        return f"<{outer_tag}>{items}</{outer_tag}>" if outer_tag else items

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._phrase(min_words, max_words).split()
        self._main_texts.add(" ".join(words))
        words = list(map(escape, words))
        if len(words) > 4 and self._chance(0.3):
            words[2] = self._random.choice(
                ['<a href="/">{}</a>', "<b>{}</b>", "<span>{}</span>"]
            ).format(words[2])
        inline_template = self._random.choices(
            ["{}", "<b>{}</b>", "<span>{}</span>"], [20, 2, 1]
        )[0]
        return f"<{tag}>{inline_template.format(' '.join(words))}</{tag}>"

    def _boilerplate(self, section: str, hinted: bool = False) -> str:
        def render_label(tag: str) -> str:
            return f"<{tag}>{self._label(section, 5)}</{tag}>"

        def render_paragraph(max_words: int) -> str:
            tag = self._random.choice(["p", "p", "div"])
            return f"<{tag}>{escape(self._phrase(2, max_words))}</{tag}>"

        def render_comment() -> str:
            author_template = self._random.choice(
                [
                    '<div><a href="/">{}</a></div>',
                    "<div><b>{}</b></div>",
                    "<h4>{}</h4>",
                    "",
                ]
            )
            comment_html = author_template.format(
                self._label(section, 3)
            ) + render_paragraph(60)
            return self._part(
                section,
                (
                    f"<article>{comment_html}</article>"
                    if self._hints[0] and self._chance(0.2)
                    else comment_html
                ),
            )

        if section in ("menu", "share"):
            inner_html = self._links(section)
        elif section == "comments":
            inner_html = render_label("h3") * self._chance(0.7) + "".join(
                render_comment() for _ in range(self._random.randint(1, 4))
            )
        elif section == "form":
            inner_html = (
                render_paragraph(15) * self._chance(0.5)
                + render_label("label")
                + "<input>"
                + render_label("button")
            )
        else:
            heading = render_label(
                self._random.choice(
                    ["h1", "div"] if section == "header" else ["h2", "h3", "h4", "div"]
                )
            )
            plain_text = (
                escape(self._phrase(1, 30))
                if self._chance(0.8)
                else self._label(section, 5)
            )
            choices = [
                heading,
                render_paragraph(12 if section == "header" else 45),
                self._links(section),
                plain_text,
            ]
            sampled_indices = sorted(
                self._random.sample(range(len(choices)), self._random.randint(1, 3))
            )
            inner_html = "".join(choices[i] for i in sampled_indices)
        return self._part(section, inner_html, hinted)

    def _links(self, section: str) -> str:
        max_words = 8 if section == "sidebar" else 2
        links = [
            f'<a href="/">{self._label(section, max_words)}</a>'
            for _ in range(self._random.randint(1, 6))
        ]
        if self._chance(0.6):
            return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        return (
            f"<div>{self._random.choice([' | ', ' ', '</div><div>']).join(links)}</div>"
        )

    def _part(self, section: str, inner_html: str, hinted: bool = False) -> str:
        """Wrap a section in its semantic tag, or in a generic tag with a descriptive or uninformative class name."""
        tag_weight, name_weight, none_weight = self._hints
        hint_type = self._random.choices(
            ["tag", "name", "none"],
            [tag_weight, name_weight, 0 if hinted else none_weight],
        )[0]
        if hint_type == "tag" and section in SECTION_TAGS:
            tag = self._random.choice(SECTION_TAGS[section])
            class_names = self._any_name() * self._chance(0.3)
        else:
            section_class = (
                ""
                if hint_type == "none"
                else self._random.choice(SECTION_KEYWORDS[section])
            )
            misleading_class = self._article_name() * (
                bool(section_class) and self._chance(0.15)
            )
            tag = self._random.choices(["div", "section"], [5, 1])[0]
            class_names = f"{section_class} {misleading_class} {self._any_name() * self._chance(0.5)}"
        return f'<{tag} class="{class_names}">{inner_html}</{tag}>'

    def _some(self, **probabilities: float) -> str:
        return "".join(
            self._boilerplate(section)
            for section, probability in probabilities.items()
            if self._chance(probability)
        )

    def _wrapped(self, inner_html: str) -> str:
        return (
            f'<div class="{self._any_name()}">{inner_html}</div>'
            if self._chance(0.35)
            else inner_html
        )

    def _misleading(self, inner_html: str) -> str:
        """On misleading pages, randomly wrap the article in a page-wide form or a div named after another section."""
        if not (self._is_misleading and self._chance(0.4)):
            return inner_html
        if self._chance(0.3):
            return f"<form>{inner_html}</form>"
        return f'<div class="{self._other_name()} {self._any_name() * self._chance(0.7)}">{inner_html}</div>'

    def _article_name(self) -> str:
        return self._random.choice(SECTION_KEYWORDS["article"])

    def _other_name(self) -> str:
        return self._random.choice(
            SECTION_KEYWORDS[self._random.choice([*_BOILERPLATE_PHRASES])]
        )

    def _label(self, section: str, max_words: int) -> str:
        use_boilerplate = section in _BOILERPLATE_PHRASES and self._chance(0.3)
        return escape(
            self._random.choice(_BOILERPLATE_PHRASES[section])
            if use_boilerplate
            else self._phrase(1, max_words, full_stop=0.1)
        )

    def _phrase(self, min_words: int, max_words: int, full_stop: float = 0.8) -> str:
        words = self._random.choices(
            self._words, k=self._random.randint(min_words, max_words)
        )
        return " ".join(words) + "." * self._chance(
            full_stop if max_words > 14 else full_stop / 3
        )

    def _any_name(self) -> str:
        return "".join(self._random.choices("bcfghjkqvwxz", k=4))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
