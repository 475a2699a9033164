"""Detect licence texts and notices in documents using the Dice coefficient over word bigrams.

A notice is usually a small part of its document, so every span of the normalised text is a
candidate. A span of ``n`` bigrams can reach a coefficient ``t`` against a template of ``m`` bigrams only
if ``n`` lies between ``m * t / (2 - t)`` and ``m * (2 - t) / t``, and their overlap is at least that
lower bound. These size bounds prune nearly all templates up front with no false negatives.
The scan is a single pass over the documents with no shuffle.
"""

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from touchline.llm.license_templates import DEFAULT_TEMPLATES
from touchline.llm.rows import map_texts

Bigram = tuple[str, str]

_WORD = re.compile(r"[^\W_]+")
# Spelling variants found across copies of the same licence, mapped to their canonical forms.
_SPELLINGS = {"licenc": "licens", "&": " and "}
_FLOAT_TOLERANCE = 1e-9


class Match(NamedTuple):
    license: str
    dice: float
    first_word: int
    n_words: int


def normalised_words(text: str) -> list[str]:
    """Split text into alphanumeric tokens after normalising Unicode (NFKC), case and spelling variants."""
    text = unicodedata.normalize("NFKC", text).lower()
    for variant, canonical in _SPELLINGS.items():
        text = text.replace(variant, canonical)
    return _WORD.findall(text)


class LicenseScanner:
    """An inverted index from bigrams to licence templates. Templates with fewer than two words never match."""

    def __init__(self, templates: Iterable[tuple[str, str]], min_dice: float):
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must be above 0 and at most 1")
        self.min_dice = min_dice
        self.least_share = min_dice / (2 - min_dice) - _FLOAT_TOLERANCE
        self.templates = [
            (name, Counter(pairwise(normalised_words(text))))
            for name, text in templates
        ]
        self.sizes = [bigrams.total() for _, bigrams in self.templates]
        self.postings = {}
        for template_id, (_, bigrams) in enumerate(self.templates):
            for bigram, count in bigrams.items():
                self.postings.setdefault(bigram, []).append((template_id, count))

    def scan(self, text: str) -> list[Match]:
        """Return matching spans by descending score, keeping only the highest-scoring span where they overlap."""
        postings = self.postings
        hits = [
            (pos, bigram)
            for pos, bigram in enumerate(pairwise(normalised_words(text)))
            if bigram in postings
        ]
        overlaps = defaultdict(int)
        for bigram, count in Counter(bigram for _, bigram in hits).items():
            for template_id, template_freq in postings[bigram]:
                overlaps[template_id] += min(count, template_freq)
        candidates = [
            i
            for i, count in overlaps.items()
            if count >= self.least_share * self.sizes[i]
        ]

        spans = [
            match
            for template_id in candidates
            for match in self._passages(template_id, hits)
        ]
        matches, covered = [], set()
        for match in sorted(
            spans,
            key=lambda match: (
                -(match.n_words - 1) * match.dice**2,
                match.first_word,
                match,
            ),
        ):
            if covered.isdisjoint(
                positions := range(match.first_word, match.first_word + match.n_words)
            ):
                matches.append(match)
                covered.update(positions)
        return matches

    def _passages(
        self, template_id: int, hits: list[tuple[int, Bigram]]
    ) -> Iterator[Match]:
        """Yield the span most similar to the template from each candidate start, if it reaches ``min_dice``."""
        (name, bigrams), size = self.templates[template_id], self.sizes[template_id]
        # Clip counts to the template's frequency: an occurrence adds to the overlap only if the span
        # starts after its cutoff, the earlier occurrence that would push the count over that limit.
        positions = []
        cutoffs = []
        occurrences = defaultdict(list)
        for pos, bigram in hits:
            if template_freq := bigrams.get(bigram):
                previous = occurrences[bigram]
                cutoffs.append(
                    previous[-template_freq] if len(previous) >= template_freq else -1
                )
                previous.append(len(positions))
                positions.append(pos)
        positions = np.array(positions)
        cutoffs = np.array(cutoffs)
        stops = np.searchsorted(positions, positions + size / self.least_share)
        # Extending a span left to an adjacent matching bigram always helps, unless it clips a later occurrence.
        can_extend = np.append(
            False,
            (np.diff(positions) == 1)
            & ~np.isin(np.arange(len(positions) - 1), cutoffs),
        )
        for start in np.flatnonzero(
            ~can_extend & (stops - np.arange(len(positions)) >= self.least_share * size)
        ):
            lengths = positions[start : stops[start]] - positions[start] + 1
            dice = (
                2 * np.cumsum(cutoffs[start : stops[start]] < start) / (lengths + size)
            )
            if dice.max() >= self.min_dice:
                yield Match(
                    name,
                    float(dice.max()),
                    int(positions[start]),
                    int(lengths[dice.argmax()]) + 1,
                )


def scan_licenses(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] = DEFAULT_TEMPLATES,
    min_dice: float = 0.85,
    text_column: str = "text",
) -> DataFrame:
    """Add the ``matches`` found in each row's full text, plus the ``license`` and ``dice`` of the best match.

    ``templates`` are (name, text) pairs. Each match has a ``license``, a ``dice`` coefficient of at least
    ``min_dice``, and the ``first_word`` (zero-based) and ``n_words`` of its span. Matches are scored by length
    times squared coefficient; ties go to the earlier span, then the smaller name. Null, empty and
    unmatched texts get no matches and a null licence. Duplicate rows are preserved, existing columns
    with the output names are overwritten, and empty input returns an empty result.
    """
    scanner = LicenseScanner(templates, min_dice)
    result_type = (
        "array<struct<license: string, dice: double, first_word: int, n_words: int>>"
    )
    matches = map_texts(
        lambda raw: scanner.scan(raw.decode(errors="replace")), result_type, text_column
    )
    best = get("matches", 0)
    return documents.withColumn("matches", matches).withColumns(
        {"license": best["license"], "dice": best["dice"]}
    )
