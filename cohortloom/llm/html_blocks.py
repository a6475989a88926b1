"""Parse an HTML page into DOM leaf blocks.

A leaf block is the text between two block-level tags. Malformed markup is handled much as browsers handle it: missing
end tags are implied, and unmatched end tags are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Standard HTML tags, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base col embed hr input link meta param track".split())
RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
IGNORED_TAGS = frozenset(
    "template svg canvas object video audio select button datalist".split()
)
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "option": {"option"},
}
IMPLIED_END_TAGS |= dict.fromkeys(["td", "th"], frozenset({"td", "th", "tr"}))

# Tag names and keywords in class, id and role attributes that indicate main content or boilerplate.
CONTENT_NAMES = frozenset("article main content entry post story prose".split())
BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer contentinfo copyright "
    "aside sidebar complementary widget related recommended share social tags byline notice cookie cookies consent "
    "alert dialog modal popup ad ads advert adverts advertisement promo sponsor sponsored form search login newsletter "
    "subscribe signup comment comments reply replies discussion".split()
)

TAG_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.DOTALL,
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" describe the surrounding layout, not the element's own role.
MODIFIER_PATTERN = re.compile(r"\b(?:has|with|without|no)[-_]\S*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
WHITESPACE_PATTERN = re.compile(r"\s+")


class Element:
    """An open or closed block-level element.

    ``role`` records whether its tag and attributes mark it as content or as boilerplate (``"furniture"``).
    """

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.unseen = tag in IGNORED_TAGS or bool(parent and parent.unseen)
        names = {tag}
        for name, value in ATTRIBUTE_PATTERN.findall(attributes) if attributes else ():
            name = name.lower()
            if name in ("class", "id", "role", "itemprop") and tag not in (
                "html",
                "body",
            ):
                names.update(
                    map(
                        str.lower,
                        NAME_WORD_PATTERN.findall(MODIFIER_PATTERN.sub("", value)),
                    )
                )
            self.unseen |= name == "hidden" or (
                name == "style" and bool(HIDDEN_STYLE_PATTERN.search(value))
            )
        self.role = (
            "furniture"
            if names & BOILERPLATE_NAMES
            else "content" if names & CONTENT_NAMES else ""
        )


class Block(NamedTuple):
    text: str
    link_chars: int
    element: Element


class Page:
    """A parsed page: its ``blocks`` in document order, its ``elements`` (parents first) and its ``title``."""

    def __init__(self, html: str):
        self.elements = [Element("", "", None)]
        self.blocks = []
        self.title = ""
        self._stack = self.elements[:]
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        position = 0
        while match := TAG_PATTERN.search(html, position):
            self._add_text(html[position : match.start()])
            (closing, tag, attributes), position = match.groups(""), match.end()
            tag = tag.lower()
            if tag in RAW_TEXT_END_PATTERNS and not closing:
                end = RAW_TEXT_END_PATTERNS[tag].search(html, position)
                if tag == "title" and end and not self.title:
                    self.title = " ".join(
                        unescape(html[position : end.start()]).split()
                    )
                position = end.end() if end else len(html)
            elif tag == "a":
                self._in_link = not closing and "href" in attributes.lower()
            elif tag == "br":
                self._add_text(" ")
            elif tag and tag not in INLINE_TAGS:
                if tag not in IGNORED_TAGS and not self._stack[-1].unseen:
                    self._end_block()
                if closing:
                    self._close(tag)
                else:
                    self._begin(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].unseen:
            self._parts.append(unescape(text))
            self._link_chars += len(self._parts[-1].strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if self._parts:
            text = "".join(self._parts).strip()
            if text:
                normalized = (
                    text
                    if text.isprintable() and "  " not in text
                    else WHITESPACE_PATTERN.sub(" ", text)
                )
                self.blocks.append(
                    Block(
                        normalized,
                        min(self._link_chars, len(normalized)),
                        self._stack[-1],
                    )
                )
            self._parts, self._link_chars = [], 0

    def _begin(self, tag: str, attributes: str) -> None:
        if (
            tag in VOID_TAGS
            or tag == "head"
            or (tag in IGNORED_TAGS and attributes.endswith("/"))
        ):
            return
        while tag not in IGNORED_TAGS and (
            (top := self._stack[-1].tag) == "p" or tag in IMPLIED_END_TAGS.get(top, ())
        ):
            self._close(top)
        self.elements.append(Element(tag, attributes, self._stack[-1]))
        self._stack.append(self.elements[-1])
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        depth = self._open[tag]
        while 0 < depth == self._open[tag]:
            self._open[self._stack.pop().tag] -= 1
