"""Article extraction based on cross-page statistics for each slot of the wrapper (the induced page template).

The article is the smallest element containing most of the non-link text that varies across pages.
Boilerplate, menus and constant containers inside it are excluded. Class names only flag suspected
boilerplate: a flagged element is retained if it contains the article or resembles article text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from touchline.llm.page_tokens import (
    ARTICLE,
    BANNER,
    DOUBTFUL,
    HEADINGS,
    MAIN,
    SUSPECT,
    is_prose,
)
from touchline.llm.wrappers import GROUP, TEXT, Pattern, align

# Weight multiplier for text in an element that is marked as main content or contains the headline.
_EMPHASIS_WEIGHT = 5
_DOMINANT_SHARE = 0.6
_MENU_LINK_SHARE = 0.6
# Fraction of an element's text that must be variable, and outside links and records, to count as article prose.
_PROSE_SHARE = 0.75
# Below this ratio of variable to constant text, the pages are duplicates and no template can be inferred.
_MIN_VARIETY = 0.15
# Suspected boilerplate is an article container if it has this many times the surrounding text (floored at one line).
_FRAME_ODDS = 2
_LINE_CHARS = 40
_RECORD_TAGS = ("article", "div", "li")
# Distinguishes a lead paragraph from a date or byline: it ends like a sentence or has at least 12 words.
_SENTENCE = re.compile(r"""(?:\S+ ){2}.*[.!?…]["'”’»)]*$|.*[。！？]$|(?:\S+ ){11}""")


class _ContentStats(NamedTuple):
    """Mean per-page character counts and marker counts for an element's subtree, excluding boilerplate.

    *Records* are repeated containers with several ``texts`` each and no subheading, such as user comments.
    """

    varying: float = 0
    constant: float = 0
    linked: float = 0
    in_headings: float = 0
    in_records: float = 0
    texts: int = 0
    headlines: int = 0
    mains: int = 0

    @property
    def telling(self) -> float:
        """Variable text length, with records down-weighted because they are a weak signal of article location."""
        return self.varying - self.in_records * (1 - 1 / _EMPHASIS_WEIGHT)


@dataclass(slots=True, eq=False)
class _AlignedNode:
    """A page ``node`` and its matching wrapper node, ``twin`` (the node itself if unmatched).

    ``inner`` holds the subtree's stats and ``content`` those propagated to the parent (almost none for boilerplate).
    ``suspect`` is the outermost descendant still suspected of being boilerplate with the highest ``at_stake``,
    the amount of text that retaining it would add.
    """

    node: Pattern
    twin: Pattern
    mains_above: int = 0
    children: list[_AlignedNode] = field(default_factory=list)
    inner: _ContentStats = _ContentStats()
    content: _ContentStats = _ContentStats()
    is_furniture: bool = False
    is_frame: bool = False
    suspect: _AlignedNode | None = None
    at_stake: float = 0


class ArticleFinder:
    """Extracts article blocks from pages that share a wrapper."""

    def __init__(self, wrapper: Pattern):
        self.wrapper = wrapper
        self.page_chars = (wrapper.chars - wrapper.link_chars) / wrapper.pages
        self.template = {
            checksum
            for node in wrapper.nodes()
            if node.is_constant
            for checksum in node.checksums
        }

    def article(self, page: Pattern, blocks: Sequence[str]) -> list[str]:
        """Return the ``blocks`` that belong to the page's article, in document order."""
        elements = self._aligned(page)
        self._appraise(elements)
        if _mark_article_containers(elements[0]):
            self._appraise(elements)
        page_stats = elements[0].content
        include_constants = page_stats.varying < _MIN_VARIETY * page_stats.constant
        body, heading = elements[0], []
        while (
            body.node.label[1] != ARTICLE
            and (index := _find_dominant_sibling(body.children, include_constants))
            is not None
        ):
            if not body.children[index].content.headlines:
                heading = [
                    child for child in body.children[:index] if child.content.headlines
                ][-1:] or heading
            body = body.children[index]
        return [
            blocks[i]
            for i in sorted(
                _iter_article_blocks([*heading, body], blocks, include_constants)
            )
        ]

    def _aligned(self, page: Pattern) -> list[_AlignedNode]:
        """Align the page with the wrapper and return its nodes, parents first, with text node stats populated."""
        elements = [_AlignedNode(page, self.wrapper)]
        for element in elements:
            main_count = element.mains_above + (
                element.node.label[1] in (MAIN, ARTICLE)
            )
            for slots, nodes in (
                align(element.twin.children, element.node.children)
                if element.node.children
                else ()
            ):
                element.children += [
                    _AlignedNode(node, slots[0] if slots else node, main_count)
                    for node in nodes
                ]
            elements += element.children
        text_nodes = [element for element in elements if element.node.label == TEXT]
        slot_counts = Counter(text_node.twin for text_node in text_nodes)
        for text_node in text_nodes:
            slot = text_node.twin
            occurrences = text_node.twin.pages * slot_counts[text_node.twin]
            non_link_chars = (slot.chars - slot.link_chars) / occurrences
            # If the slot is unique to this page, detect template text by its checksum.
            is_constant = slot.is_constant or (
                slot.pages == 1 and self.template.issuperset(slot.checksums)
            )
            varying, constant = (
                (0, non_link_chars) if is_constant else (non_link_chars, 0)
            )
            text_node.content = _ContentStats(
                varying, constant, slot.link_chars / occurrences, texts=1
            )
        return elements

    def _appraise(self, elements: list[_AlignedNode]) -> None:
        for element in reversed(elements):
            tag, role, _ = element.node.label
            if element.node.label == TEXT:
                continue
            stats = _ContentStats(
                *map(sum, zip(*(child.content for child in element.children)))
            )
            if tag in HEADINGS:
                stats = stats._replace(
                    in_headings=stats.varying,
                    headlines=tag == "h1" and stats.varying > 0,
                )
            elif (
                element.twin.repeated
                and tag in _RECORD_TAGS
                and stats.texts > 1
                and not stats.in_headings
            ):
                stats = stats._replace(in_records=stats.varying)
            elif role in (MAIN, ARTICLE):
                stats = stats._replace(mains=stats.mains + 1)
            element.inner = element.content = stats
            suspects = [
                child if _is_suspected_boilerplate(child) else child.suspect
                for child in element.children
            ]
            element.suspect = max(
                filter(None, suspects),
                key=lambda suspect: suspect.at_stake,
                default=None,
            )
            element.is_furniture = role not in (
                "",
                MAIN,
                ARTICLE,
            ) and self._is_furniture(element)
            if _is_suspected_boilerplate(element):
                element.at_stake = stats.telling + (
                    element.suspect.at_stake if element.suspect else 0
                )
            elif element.is_furniture:
                element.suspect = None
            if element.is_furniture:
                # Treat a banner's heading as the site name unless it varies across pages.
                headlines = (
                    (node for node in element.twin.nodes() if node.label[0] == "h1")
                    if role == BANNER
                    else ()
                )
                element.content = _ContentStats(
                    headlines=stats.headlines
                    and any(map(_has_variable_text, headlines))
                )

    def _is_furniture(self, element: _AlignedNode) -> bool:
        (tag, role, _), stats = element.node.label, element.inner
        contains_article = stats.headlines and (
            stats.mains or 2 * stats.varying > self.page_chars
        )
        if role == DOUBTFUL and (
            tag == "section" or tag in HEADINGS or element.twin.pages > 1
        ):
            prose_chars = stats.varying - stats.in_records
            # A valid subheading can be identical in every article.
            is_subheading = (
                tag in HEADINGS and not stats.linked and not element.node.label[2]
            )
            contains_article |= is_subheading or prose_chars > _PROSE_SHARE * (
                stats.varying + stats.constant + stats.linked
            )
        return not (contains_article or element.is_frame)


def _is_suspected_boilerplate(element: _AlignedNode) -> bool:
    return element.is_furniture and element.node.label[1] in (SUSPECT, DOUBTFUL)


def _is_paragraph(element: _AlignedNode) -> bool:
    return [child.label for child in element.twin.children] == [TEXT]


def _has_variable_text(pattern: Pattern) -> bool:
    return any(node.wordings > 1 for node in pattern.nodes())


def _mark_article_containers(root: _AlignedNode) -> bool:
    """Mark the nested suspected-boilerplate elements that contain the article. Return True if any were marked."""
    element = root
    surrounding_chars = 0
    main_count = 0
    while suspect := element.suspect:
        surrounding_chars = (
            surrounding_chars + element.inner.varying - element.inner.in_headings
        )
        main_count = main_count + element.inner.mains
        has_other_main = main_count > suspect.mains_above
        is_dominant = suspect.at_stake > _FRAME_ODDS * max(
            surrounding_chars, _LINE_CHARS
        )
        if suspect.inner.mains:
            suspect.is_frame = is_dominant or (
                not has_other_main
                and suspect.at_stake * _FRAME_ODDS > surrounding_chars
            )
        else:
            suspect.is_frame = is_dominant and not has_other_main
        if not suspect.is_frame:
            break
        element = suspect
    return element is not root


def _find_dominant_sibling(
    siblings: list[_AlignedNode], include_constants: bool
) -> int | None:
    """Return the index of the sibling containing the article body, or None if the siblings jointly form the body."""
    marker_counts = [
        bool(sibling.content.headlines) + bool(sibling.content.mains)
        for sibling in siblings
    ]
    text_scores = [
        sibling.content.telling + include_constants * sibling.content.constant
        for sibling in siblings
    ]
    weights = [
        score * _EMPHASIS_WEIGHT**marker_count
        for score, marker_count in zip(text_scores, marker_counts)
    ]
    if max(weights, default=0) <= _DOMINANT_SHARE * sum(weights):
        return None
    index = weights.index(max(weights))
    best = siblings[index]
    label = siblings[index].node.label
    shares_label = sum(sibling.node.label == label for sibling in siblings) > 1
    in_series = shares_label and (best.twin.repeated or _is_paragraph(best) or label[2])
    others = [
        sibling
        for weight, sibling in zip(weights, siblings)
        if weight and sibling is not best
    ]
    in_sections = label[0] == "section" and any(
        sibling.node.label[0] == "section" for sibling in others
    )
    has_prose_sibling = any(
        sibling.node.label == GROUP and not sibling.content.headlines
        for sibling in others
    )
    spans_siblings = (
        in_series
        or (in_sections and (shares_label or not marker_counts[index]))
        or (has_prose_sibling and not marker_counts[index])
    )
    return None if spans_siblings or label in (GROUP, TEXT) else index


def _iter_article_blocks(
    roots: list[_AlignedNode], blocks: Sequence[str], include_constants: bool
) -> Iterator[int]:
    """Yield the indices of article blocks under ``roots``, tracking the tags and roles of retained ancestors."""
    stack = [(root, frozenset()) for root in roots]
    while stack:
        element, ancestors = stack.pop()
        (tag, role, _), stats = element.node.label, element.content
        content_chars = stats.varying + include_constants * stats.constant
        if element.is_furniture or (role == ARTICLE and ARTICLE in ancestors):
            if role == BANNER and (stats.headlines or ARTICLE in ancestors):
                yield from _iter_title_and_lead_blocks(element, blocks)
            continue
        # Prose is never treated as template text, however often it repeats. Tables are kept or dropped as a unit.
        is_container = not (
            is_prose(element.node)
            or element.node.label == GROUP
            or tag.startswith("h")
            or "table" in ancestors
        )
        is_menu = stats.linked > _MENU_LINK_SHARE * (stats.linked + content_chars)
        if (
            not is_container
            or stats.headlines
            or (content_chars and (role or not is_menu))
        ):
            yield from element.node.blocks
            stack += [(child, ancestors | {tag, role}) for child in element.children]


def _iter_title_and_lead_blocks(
    banner: _AlignedNode, blocks: Sequence[str]
) -> Iterator[int]:
    """Yield block indices from the article's header: headings, and sentences that vary across pages."""
    stack = list(banner.children)
    while stack:
        element = stack.pop()
        if element.is_furniture and element.node.label[1] != BANNER:
            continue
        if element.node.label[0] == "h1" or (
            element.node.label[0] in HEADINGS and element.content.varying
        ):
            yield from (i for node in element.node.nodes() for i in node.blocks)
        elif (
            element.node.label == TEXT
            and element.content.varying > element.content.linked
        ):
            yield from (i for i in element.node.blocks if _SENTENCE.match(blocks[i]))
        else:
            stack += element.children
