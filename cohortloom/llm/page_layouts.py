"""Synthetic labelled training pages, generated from common website components.

Pages that mark their article with semantic tags can be labelled automatically, but provide no training signal for
pages that do not. The generated pages use the same structure in three styles: semantic tags, descriptive class names,
and neither. Their text is random filler.
"""

from __future__ import annotations

import random
import string

STYLES = ("semantic", "named", "anonymous")
# Maps each page component to its semantic tag and common class names.
PARTS = {
    "header": ("header", ["header", "site-header", "masthead", "top"]),
    "menu": ("nav", ["nav", "menu", "navbar", "breadcrumbs", "links"]),
    "notice": ("div", ["cookie-notice", "consent", "alert", "banner", "bar"]),
    "advert": ("div", ["ad", "advert", "promo", "sponsored"]),
    "main": ("main", ["main", "content", "page", "wrapper"]),
    "article": ("article", ["article", "post", "story", "entry"]),
    "body": ("div", ["entry-content", "article-body", "text"]),
    "section": ("section", ["section", "part"]),
    "sharing": ("div", ["share", "social", "tags", "tools"]),
    "sidebar": ("aside", ["sidebar", "related", "widget", "rail"]),
    "comments": ("section", ["comments", "discussion", "responses"]),
    "comment": ("article", ["comment", "reply", "item"]),
    "footer": ("footer", ["footer", "site-footer", "bottom"]),
}


def generate_synthetic_pages(count: int) -> list[tuple[str, str]]:
    """Generate ``count`` deterministic (HTML, main text) pairs."""
    return [_PageGenerator(seed).page() for seed in range(count)]


class _PageGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.style = STYLES[seed % len(STYLES)]
        self.main_text = []

    def page(self) -> tuple[str, str]:
        headline = self.kept(self.words(1, 12))
        brand = self.random.choice(
            ["<h1><a href=/>{}</a></h1>", "<div>{}</div>", "<p>{}</p>"]
        ).format(self.words(1, 6))
        header = self.some(
            self.part("header", brand + self.some(self.menu())),
            self.menu(),
            self.notice(),
            self.advert(),
        )
        sidebar = self.part(
            "sidebar",
            f"<h3>{self.words(1, 3)}</h3>" + self.some(self.links(8), self.blurb(60)),
        )
        main_parts = [
            self.article(headline) + self.some(self.comments(), self.advert()),
            self.some(sidebar),
        ]
        self.random.shuffle(main_parts)
        legal_text = f"{self.some('&copy; ')}{self.sentence(30)}"
        legal_text = self.random.choice([legal_text, f"<p>{legal_text}</p>"])
        footer = self.part("footer", self.some(self.links(2)) + legal_text)
        body = (
            header
            + self.maybe_in("main", "".join(main_parts))
            + self.some(self.form(), self.notice())
            + footer
        )
        title = self.some(headline) + f" - {self.words(1, 2)}"
        return (
            f"<html><head><title>{title}</title></head><body>{body}</body></html>",
            "\n".join(self.main_text),
        )

    def article(self, headline: str) -> str:
        tag, sections = self.random.choice("p p p div".split()), []
        for _ in range(self.random.choice([1, 1, 1, 2, 4])):
            heading = f"<h2>{self.kept(self.words(1, 7))}</h2>" if sections else ""
            sections.append(
                heading
                + "".join(self.passage(tag) for _ in range(self.random.randint(1, 8)))
            )
        if len(sections) > 1 and self.random.random() < 0.5:
            sections = [self.part("section", section) for section in sections]
        header = self.random.choice(
            ["<h1>{}</h1>", "<h1>{}</h1>", "<h2>{}</h2>"]
        ).format(headline)
        if (
            self.style == "semantic"
            and header.startswith("<h1")
            and self.random.random() < 0.4
        ):
            header = f"<header>{header}<p>{self.words(2, 8)}</p></header>"
        share_links = self.some(self.part("sharing", self.links(2)))
        return self.part(
            "article", header + self.maybe_in("body", "".join(sections)) + share_links
        )

    def passage(self, tag: str) -> str:
        random_value = self.random.random()
        if random_value < 0.06:
            return (
                "<ul>"
                + "".join(f"<li>{self.kept(self.words(2, 20))}</li>" for _ in range(3))
                + "</ul>"
            )
        if random_value < 0.09:
            return (
                "<table><tr>"
                + "".join(f"<td>{self.kept(self.words(1, 8))}</td>" for _ in range(3))
                + "</table>"
            )
        if random_value < 0.16:
            tag = self.random.choice(["blockquote", "pre", "h3"])
        prefix = self.words(0, 12)
        link_text = self.words(0, 3)
        suffix = self.sentence(self.random.choice([3, 30, 120]))
        self.kept(f"{prefix} {link_text} {suffix}")
        inline_ad = (
            self.advert() if random_value > 0.93 and self.style != "anonymous" else ""
        )
        return f"<{tag}>{prefix} <a {self.some('href=/')}>{link_text}</a> {suffix}</{tag}>{inline_ad}"

    def comments(self) -> str:
        heading = self.some(f"<h3>{self.words(1, 2)}</h3>")
        authors = [
            self.some(f"<div>{self.words(1, 4)}</div>")
            for _ in range(self.random.randint(1, 6))
        ]
        posts = "".join(
            self.part("comment", author + self.blurb(60)) for author in authors
        )
        return self.part("comments", heading + posts + self.some(self.form()))

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def links(self, max_words: int) -> str:
        links = [
            f"<a href=/>{self.words(1, max_words)}</a>"
            for _ in range(self.random.randint(2, 7))
        ]
        return self.random.choice(
            ["<ul><li>" + "<li>".join(links) + "</ul>", " | ".join(links)]
        )

    def notice(self) -> str:
        return self.part(
            "notice", self.random.choice([self.blurb(35), self.sentence(35)])
        )

    def advert(self) -> str:
        markup = self.random.choice(["{}", "<p>{}</p>", "<a href=/>{}</a>"])
        return self.part("advert", markup.format(self.sentence(25)))

    def form(self) -> str:
        return f"<form>{self.some(self.blurb(15))}<label>{self.words(1, 4)}</label><input></form>"

    def blurb(self, max_words: int) -> str:
        return f"<p>{self.sentence(max_words)}</p>"

    def part(self, name: str, inner_html: str) -> str:
        tag, classes = PARTS[name]
        class_name = (
            self.words(1, 1) + "7"
            if self.style == "anonymous"
            else self.random.choice(classes)
        )
        tag = tag if self.style == "semantic" else "div"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def maybe_in(self, name: str, inner_html: str) -> str:
        return self.random.choice([inner_html, self.part(name, inner_html)])

    def some(self, *options: str) -> str:
        return "".join(option for option in options if self.random.random() < 0.55)

    def kept(self, text: str) -> str:
        self.main_text.append(" ".join(text.split()))
        return text

    def sentence(self, max_words: int) -> str:
        return self.words(1, max_words) + self.random.choice([".", ".", ".", ""])

    def words(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(min_words, max_words)
        return " ".join(
            ["".join(self.random.choices(string.ascii_lowercase, k=6))] * count
        )
