"""Wrapper induction: infer union-free regular expressions over page tokens (Crescenzi et al., 2001).

A wrapper is initialized from one page and aligned with further pages one at a time. A text mismatch
produces a text slot. A tag mismatch produces a repeated group if the unmatched element repeats its
neighbour, and an optional group otherwise. Expressions are stored as trees, so a group always spans
whole elements. All traversals are iterative, so the recursion limit does not restrict tree depth.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache

# Labels are (tag, role, class names). These two are synthetic and do not correspond to HTML elements.
TEXT = ("#text", "", "")
GROUP = ("#group", "", "")

# Without class names, two elements with these tags may look alike yet be different parts of the layout.
_LAYOUT_TAGS = {"#text", "#group", "div", "section", "table", "td", "tr"}
_MIN_LAYOUT_RUN = 5
_OCCURRENCES_PER_TEXT = 3
# Size of the k-minimum-values sketch that estimates a slot's distinct count (Bar-Yossef et al., 2002).
_SKETCH_SIZE = 128
_CHECKSUM_RANGE = 2**32

Runs = list[tuple[list["Pattern"], list["Pattern"]]]


@dataclass(slots=True, eq=False)
class Pattern:
    """An element, group or text node, with ``chars`` and ``link_chars`` summed over the ``pages`` that contain it.

    Text nodes also track their distinct value count (``wordings``, estimated from ``checksums``) and
    how often those values occurred across pages (``sightings``). In a single-page pattern, ``blocks``
    holds the indices of the matched text blocks.
    """

    label: tuple[str, str, str]
    children: list[Pattern] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    wordings: int = 0
    sightings: int = 0
    checksums: Sequence[int] = ()
    blocks: Sequence[int] = ()

    @property
    def is_constant(self) -> bool:
        """Whether this is template text: identical on two pages, or drawn from frequently recurring values."""
        return 0 < _OCCURRENCES_PER_TEXT * self.wordings <= self.sightings + 1

    def adopt(self, child: Pattern) -> None:
        self.children.append(child)
        self.chars += child.chars
        self.link_chars += child.link_chars

    def nodes(self) -> list[Pattern]:
        """Return this node and its descendants in breadth-first order."""
        queue = [self]
        for node in queue:
            queue += node.children
        return queue

    def __str__(self) -> str:
        rendered = {}
        for node in reversed(self.nodes()):
            tag = node.label[0]
            inner = "".join(map(rendered.pop, node.children))
            if node.label == TEXT:
                inner = "CONSTANT" if node.is_constant else "#TEXT"
            elif node.label != GROUP:
                inner = f"<{tag}>{inner}</{tag}>"
            quantifier = ["", "?", "+", "*"][node.optional + 2 * node.repeated]
            rendered[node] = f"({inner}){quantifier}" if quantifier else inner
        return rendered[self]


def generalise(pattern: Pattern, other: Pattern, same_pages: bool = False) -> Pattern:
    """Generalise ``pattern`` in place to also cover ``other``, whose nodes are reused rather than copied."""
    pending_merges = [(pattern, other, same_pages)]
    while pending_merges:
        pending_merges += reversed(_merge_nodes(*pending_merges.pop()))
    return pattern


def align(left: list[Pattern], right: list[Pattern]) -> Runs:
    """Align two sibling lists into pairs of runs. A multi-node run is a repetition; an empty run is a gap."""
    if [node.label for node in left] == [node.label for node in right]:
        return [
            ([left_node], [right_node]) for left_node, right_node in zip(left, right)
        ]
    runs = []
    for left_run, right_run in _best_alignment(left, right):
        # Treat an unmatched element that resembles its neighbour as another repetition of the same group.
        if (
            runs
            and not all((left_run, right_run, *runs[-1]))
            and _is_repeat((runs[-1][0] or runs[-1][1])[0], (left_run or right_run)[0])
        ):
            runs[-1][0].extend(left_run)
            runs[-1][1].extend(right_run)
        else:
            runs.append((left_run, right_run))
    return runs


def fold_repeats(siblings: list[Pattern]) -> list[Pattern]:
    """Collapse runs that are too long to be layout into repeated groups, before aligning with other pages."""
    if len(siblings) < _MIN_LAYOUT_RUN:
        return siblings
    runs = []
    for node in siblings:
        if (
            runs
            and runs[-1][0].label == node.label
            and _descendant_labels(runs[-1][0]) == _descendant_labels(node)
        ):
            runs[-1].append(node)
        else:
            runs.append([node])
    return [
        node
        for run in runs
        for node in (run if len(run) < _MIN_LAYOUT_RUN else [_merge_repeated_run(run)])
    ]


def make_unordered_group(siblings: list[Pattern]) -> Pattern:
    """Build ``(a? b? c?)+``, the union-free expression that matches the siblings in any order."""
    nodes_by_label = defaultdict(list)
    group = Pattern(GROUP, repeated=True)
    for node in siblings:
        nodes_by_label[node.label].append(node)
    for label in sorted(nodes_by_label):
        member = _merge_repeated_run(nodes_by_label[label])
        member.optional, member.repeated = len(nodes_by_label) > 1, False
        group.adopt(member)
    return group


def to_bytes(pattern: Pattern) -> bytes:
    rows = [
        (
            node.label,
            len(node.children),
            node.optional,
            node.repeated,
            node.pages,
            node.chars,
            node.link_chars,
        )
        + (
            (node.wordings, node.sightings, node.checksums, node.blocks)
            if node.wordings
            else ()
        )
        for node in pattern.nodes()
    ]
    return zlib.compress(json.dumps(rows, separators=(",", ":")).encode())


def from_bytes(stored: bytes) -> Pattern:
    rows = json.loads(zlib.decompress(stored))
    nodes = [
        Pattern(tuple(label), [], *field_values) for label, _, *field_values in rows
    ]
    start = 1
    for node, row in zip(nodes, rows):
        node.children, start = nodes[start : start + row[1]], start + row[1]
    return nodes[0]


def finished(wrapper: Pattern) -> Pattern:
    """Finalize the wrapper in place by dropping its variable slots' checksums, which are only needed for training."""
    for node in wrapper.nodes():
        if node.pages > 1 and not node.is_constant:
            node.checksums = ()
    return wrapper


def _merge_nodes(
    pattern: Pattern, other: Pattern, same_pages: bool
) -> list[tuple[Pattern, Pattern, bool]]:
    """Merge two nodes, align their children and return the pending child merges in order."""
    pattern.optional |= other.optional
    pattern.repeated |= other.repeated
    pattern.pages = (
        max(pattern.pages, other.pages) if same_pages else pattern.pages + other.pages
    )
    pattern.chars += other.chars
    pattern.link_chars += other.link_chars
    if pattern.label == TEXT:
        _merge_text_stats(pattern, other)
        return []
    runs, pattern.children, pending_merges = (
        align(pattern.children, other.children),
        [],
        [],
    )
    for left_run, right_run in runs:
        for run in (left_run, right_run):
            if len(run) > 1:
                run[0].repeated = True
                pending_merges += [(run[0], repetition, True) for repetition in run[1:]]
        pattern.children.append((left_run or right_run)[0])
        if left_run and right_run:
            pending_merges.append((left_run[0], right_run[0], same_pages))
        else:
            pattern.children[-1].optional = True
    if pattern.label == GROUP and pattern.repeated:
        pattern.children.sort(key=lambda member: member.label)
    return pending_merges


def _merge_repeated_run(run: list[Pattern]) -> Pattern:
    for repetition in run[1:]:
        generalise(run[0], repetition, same_pages=True).repeated = True
    return run[0]


def _merge_text_stats(text: Pattern, other: Pattern) -> None:
    text.checksums = sorted({*text.checksums, *other.checksums})[:_SKETCH_SIZE]
    text.wordings = len(text.checksums)
    if text.wordings == _SKETCH_SIZE:
        text.wordings = max(
            _SKETCH_SIZE, (_SKETCH_SIZE - 1) * _CHECKSUM_RANGE // text.checksums[-1]
        )
    if text.pages == 1:
        text.sightings = text.wordings
        text.blocks += other.blocks
    else:
        text.sightings, text.blocks = text.sightings + other.sightings, []


def _best_alignment(left: list[Pattern], right: list[Pattern]) -> Runs:
    """Return the order-preserving alignment with the highest total similarity, keeping unmatched elements in position.

    ``chains[k]`` is the best alignment so far that ends at ``ends[k]`` in ``right``; scores increase with ``k``.
    """
    cached_labels = cache(_descendant_labels)
    ends = [-1]
    chains = [(0.0, None)]
    for i, j in sorted(
        _candidate_pairs(left, right), key=lambda pair: (pair[0], -pair[1])
    ):
        score, chain = chains[(start := bisect_left(ends, j)) - 1]
        score += _similarity(left[i], right[j]) + 2 * _jaccard_similarity(
            cached_labels(left[i]), cached_labels(right[j])
        )
        if score > chains[(stop := bisect_right(ends, j)) - 1][0]:
            while stop < len(ends) and chains[stop][0] <= score:
                stop += 1
            ends[start:stop], chains[start:stop] = [j], [(score, (i, j, chain))]
    reversed_runs, chain, left_stop, right_stop = (
        [],
        chains[-1][1],
        len(left),
        len(right),
    )
    while left_stop >= 0:
        i, j, chain = chain or (-1, -1, None)
        reversed_runs += [([], [node]) for node in reversed(right[j + 1 : right_stop])]
        reversed_runs += [([node], []) for node in reversed(left[i + 1 : left_stop])]
        reversed_runs += [([left[i]], [right[j]])] if i >= 0 else []
        left_stop, right_stop = i, j
    return reversed_runs[::-1]


def _candidate_pairs(left: list[Pattern], right: list[Pattern]) -> set[tuple[int, int]]:
    """Return the index pairs of elements that have the same label or share a class name.

    Matching siblings that are too numerous to be layout are treated as a sequence and only paired with
    those of similar rank, counted from either end. This keeps the pair count linear in the number of siblings.
    """
    left_positions = _positions_by_feature(left)
    right_positions = _positions_by_feature(right)
    pairs = set()
    for feature in left_positions.keys() & right_positions.keys():
        for rank, i in enumerate(left_positions[feature]):
            for centre in {
                rank,
                rank + len(right_positions[feature]) - len(left_positions[feature]),
            }:
                window = right_positions[feature][
                    max(centre - _MIN_LAYOUT_RUN + 1, 0) : max(
                        centre + _MIN_LAYOUT_RUN, 0
                    )
                ]
                pairs.update((i, j) for j in window)
    return pairs


def _positions_by_feature(siblings: list[Pattern]) -> dict[tuple, list[int]]:
    positions = defaultdict(list)
    for position, node in enumerate(siblings):
        for feature in (
            node.label,
            *((node.label[:2], class_name) for class_name in node.label[2].split()),
        ):
            positions[feature].append(position)
    return positions


def _similarity(pattern: Pattern, other: Pattern) -> float:
    """Score two nodes by class name overlap and the ratio of their average text lengths."""
    shorter, longer = sorted(1 + node.chars / node.pages for node in (pattern, other))
    return (
        1
        + _jaccard_similarity(
            set(pattern.label[2].split()), set(other.label[2].split())
        )
        + shorter / longer
    )


def _is_repeat(pattern: Pattern, other: Pattern) -> bool:
    tag, _, class_names = pattern.label
    may_be_layout = tag in _LAYOUT_TAGS and not (
        class_names or pattern.repeated or other.repeated
    )
    return (
        pattern.label == other.label
        and not may_be_layout
        and _jaccard_similarity(_descendant_labels(pattern), _descendant_labels(other))
        > 0.5
    )


def _descendant_labels(node: Pattern) -> set:
    """Return the labels of the node's children and grandchildren."""
    return {
        (child.label, descendant.label)
        for child in node.children
        for descendant in (child, *child.children)
    }


def _jaccard_similarity(items: set, other: set) -> float:
    return len(items & other) / len(items | other) if items or other else 1
