"""Feature extraction for a page's leaf blocks: text, ancestor tags and position relative to the main content."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from cohortloom.llm.html_blocks import CONTENT_NAMES, BOILERPLATE_NAMES, Element, Page

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p pre blockquote ul ol li dl dt dd".split())
INFORMATIVE_TAGS = PROSE_TAGS | CONTENT_NAMES | BOILERPLATE_NAMES
WORD_COUNT_STEPS = (2, 4, 8, 16, 32, 64)
SHARE_STEPS = (0.01, 0.3, 0.6, 0.9)
# Main container score multipliers for text that is marked as content and text that directly follows a headline.
MARKED_WEIGHT, HEADED_WEIGHT = 4, 3


class _Context(NamedTuple):
    ancestors: frozenset[str]
    zone: str


def block_features(page: Page) -> list[list[str]]:
    """Return the feature names for each block."""
    roles = _resolve_roles(page)
    containers = _find_containers(page)
    main_container, headline_index = _find_main_container(page, roles, containers)
    contexts = _build_contexts(page, roles, main_container, headline_index)
    features = []
    for index, (text, link_chars, element) in enumerate(page.blocks):
        (ancestors, zone), role = contexts[element], roles[element]
        link_density_bucket = bisect_right(SHARE_STEPS, link_chars / len(text))
        tag_group = "h" if element.tag in HEADING_TAGS else element.tag
        relative_position = (
            "none"
            if headline_index is None
            else (
                "before"
                if index < headline_index
                else "after" if index > headline_index else "is"
            )
        )
        features.append(
            [
                f"tag {element.tag}",
                f"role {role}",
                f"zone {zone} {role}",
                f"kind {zone} {tag_group}",
                f"directly in core {containers[element] is main_container}",
                f"headline {relative_position}",
                f"words {bisect_right(WORD_COUNT_STEPS, text.count(' ') + 1)}",
                f"links {link_density_bucket}",
                f"links {link_density_bucket} {zone} {tag_group}",
                f"sentence {text[-1] in '.!?'}",
                f"copyright {'©' in text}",
                *ancestors,
            ]
        )
    return features


def label_blocks_from_markup(page: Page) -> list[bool] | None:
    """Flag the blocks marked up as article content. Return None unless exactly one article is outside boilerplate."""
    roles = _resolve_roles(page)
    article_elements = {
        element
        for element in page.elements
        if element.tag == "article" and roles[element] == "content"
    }
    if len(article_elements) != 1:
        return None
    for element in page.elements:
        if element.parent in article_elements:
            article_elements.add(element)
    block_elements = (block.element for block in page.blocks)
    return [
        e in article_elements
        and (roles[e] == "content" or (roles[e] == "title" and e.tag in HEADING_TAGS))
        for e in block_elements
    ]


def _with_ancestors(elements: Iterable[Element]) -> dict[Element, None]:
    """Return the elements and their ancestors as an ordered set, with each element's ancestors innermost first."""
    visited = {}
    for element in elements:
        while element and element not in visited:
            visited[element], element = None, element.parent
    return visited


def _resolve_roles(page: Page) -> dict[Element, str]:
    """Resolve each element's role from its position in the tree.

    All descendants of boilerplate (the "furniture" role) are boilerplate, even the "content" of a comment.
    """
    root, *elements = page.elements
    block_counts = Counter(
        block.element for block in page.blocks if block.link_chars < len(block.text)
    )
    for element in reversed(elements):
        block_counts[element.parent] += block_counts[element]
    wrappers = _with_ancestors(
        element for element in elements if element.tag in ("h1", "main")
    )
    roles = {root: ""}
    for element in elements:
        parent_role = roles[element.parent]
        own_role = element.role
        if own_role == "furniture" and element in wrappers:
            # An element wrapping the headline and most blocks is page layout, such as one big form.
            # Otherwise, if it is inside content, it is the title container.
            is_layout = (
                2 * block_counts[element] > block_counts[root]
                and element.tag != "header"
            )
            own_role = "" if is_layout else "title" if parent_role else own_role
        roles[element] = (
            parent_role if parent_role == "furniture" else own_role or parent_role
        )
    return roles


def _find_containers(page: Page) -> dict[Element, Element]:
    """Map each element to its nearest ancestor-or-self that is neither a prose element nor a leaf."""
    parents = {element.parent for element in page.elements}
    containers = {}
    for element in page.elements:
        is_text = element.parent and (
            element.tag in PROSE_TAGS or element not in parents
        )
        containers[element] = containers[element.parent] if is_text else element
    return containers


def _find_main_container(
    page: Page, roles: dict[Element, str], containers: dict[Element, Element]
) -> tuple[Element, int | None]:
    """Return the container scoring highest on non-link, non-boilerplate text, and the block index of its headline."""
    scores = Counter({page.elements[0]: 0})
    headline_indices = {}
    headed_containers = set()
    headline_index = None
    follows_headline = False
    for index, (text, link_chars, element) in enumerate(page.blocks):
        if roles[element] == "furniture" or link_chars == len(text):
            continue
        container = containers[element]
        scores[container] += (len(text) - link_chars) * (
            MARKED_WEIGHT if roles[element] else 1
        )
        if element.tag == "h1" or (
            element.tag in HEADING_TAGS and page.title.startswith(text)
        ):
            headline_index, follows_headline = index, True
        else:
            headline_indices.setdefault(container, headline_index)
            headed_containers.add(container if follows_headline else None)
            follows_headline = False
    main_container = max(
        scores,
        key=lambda container: scores[container]
        * (HEADED_WEIGHT if container in headed_containers else 1),
    )
    return main_container, headline_indices.get(main_container, headline_index)


def _build_contexts(
    page: Page,
    roles: dict[Element, str],
    main_container: Element,
    headline_index: int | None,
) -> dict[Element, _Context]:
    """Return each element's ancestor tags and zone.

    The zones are "core" (the main container), "twin" (a sibling with the same tag and attributes), "near" (within the
    lowest common ancestor of the main container and the headline) and "far" (everything else).
    """
    headline_ancestors = _with_ancestors(
        [
            (
                main_container.parent
                if headline_index is None
                else page.blocks[headline_index].element
            )
        ]
    )
    common_ancestor = next(
        (
            element
            for element in _with_ancestors([main_container])
            if element in headline_ancestors
        ),
        main_container,
    )
    main_signature = (
        main_container.parent,
        main_container.tag,
        main_container.attributes,
    )
    contexts = {None: _Context(frozenset(), "far")}
    for element in page.elements:
        ancestors, zone = contexts[element.parent]
        if element is main_container or element is common_ancestor:
            zone = "core" if element is main_container else "near"
        elif (
            zone == "near"
            and (element.parent, element.tag, element.attributes) == main_signature
        ):
            zone = "twin"
        if element.tag in INFORMATIVE_TAGS and (
            element.role != "furniture" or roles[element] in ("furniture", "title")
        ):
            ancestors |= {f"in {element.tag}"}
        contexts[element] = _Context(ancestors, zone)
    return contexts
