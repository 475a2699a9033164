"""Find spelling variants (words at edit distance 1) using pivotal prefix filtering (Deng, Li and Feng, 2014).

Bigrams are ranked by ascending frequency, and a word's three rarest are its *prefix*. Two non-overlapping
prefix bigrams are its *pivots*. A single edit leaves at least one pivot intact, so for two words one edit
apart, the one whose prefix ends at the lower rank has a pivot in the other's prefix.

A position filter prunes candidates further. If the edit comes after the left pivot, both words are equal
up to that pivot's end; otherwise they are equal from the right pivot on. A pivot is therefore joined only
to prefix grams at the same offset from that end of the word, with the same characters in between.
"""

import heapq
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    inline,
    left,
    levenshtein,
    lit,
    log2,
    lower,
    min_by,
    octet_length,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from touchline.functions.values import coalesce_zero
from touchline.operators.groups import explode_variants
from touchline.runtime import materialize, short_lived_tables

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PREFIX_GRAMS = 3
_NUM_PIVOTS = 2
# An edit creates at most two new bigrams, so an unchanged one moves at most that many places later in the order.
_NEW_GRAMS = 2
# Bigrams are counted by the low byte of each letter. This is exact for Latin-1 and bounds the table for any script.
_LETTER_CODES = 256
_LONG_WORD_BYTES = 1000
_SIGNATURE = pa.struct(
    {
        "pivots": pa.list_(pa.int32()),
        "prefix": pa.list_(pa.int32()),
        "last_rank": pa.int32(),
    }
)


class Gram(NamedTuple):
    """A bigram's global frequency rank, position in the word, and weight (how many words it may match)."""

    rank: int
    position: int
    weight: int


def extract_word_occurrences(
    documents: DataFrame,
    pattern: str = LATIN_WORD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and ``word`` for every match of ``pattern`` in the full texts, with A to Z lowercased.

    Null or empty text produces no rows, duplicate rows produce duplicate words, and other columns are ignored.
    """
    matches = documents.select(
        id_column,
        explode(regexp_extract_all(text_column, lit(pattern), 0)).alias("word"),
    )
    is_ascii = F.length("word") == octet_length("word")
    lowercased = when(is_ascii, lower("word")).otherwise(
        translate("word", _CAPITALS, _CAPITALS.lower())
    )
    return matches.withColumn("word", lowercased)


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: int = 5,
    max_bucket_words: int = 64,
    word_column: str = "word",
) -> DataFrame:
    """Return one row per word with ``word``, ``form``, ``root``, its count ``n``, ``n_near`` and ``form_n``.

    Only values with at least ``min_length`` code points and ``min_count`` occurrences count as words.
    ``form`` is the most frequent word one edit away (ties broken by code point order) if it is at least
    ``ratio`` times as frequent, and null otherwise. ``root`` is the last word in the chain of forms.

    Every row counts as one occurrence, including duplicates. Null and empty values are skipped, very long
    values are compared in full, other columns are ignored, and empty input returns an empty result.
    """
    if min_length <= _PREFIX_GRAMS or ratio <= 1:
        raise ValueError(f"need a min_length above {_PREFIX_GRAMS} and a ratio above 1")
    with short_lived_tables(occurrences.sparkSession) as retain:
        eligible = occurrences.select(col(word_column).alias("word")).filter(
            F.length("word") >= min_length
        )
        words = materialize(
            eligible.groupBy("word")
            .agg(F.count("*").alias("n"))
            .filter(col("n") >= min_count)
        )
        forms = materialize(
            _with_forms(words, find_one_edit_pairs(words, max_bucket_words), ratio)
        )
        resolved = forms.join(_resolve_roots(forms), "word", "left").withColumn(
            "root", coalesce("root", "word")
        )
        return retain(resolved.select("word", "form", "root", "n", "n_near", "form_n"))


def find_one_edit_pairs(words: DataFrame, max_bucket_words: int = 64) -> DataFrame:
    """Return row pairs ``a`` and ``b`` whose ``word`` differs by one inserted, deleted or substituted code point.

    The words must be distinct and at least four code points long. A bucket with more than
    ``max_bucket_words`` prefix grams is not compared pairwise: it is split by deletion variant (the word
    with the edited character removed), which words one edit apart share. No pair is lost either way.
    """
    signatures = words.select(
        struct("*").alias("row"),
        "word",
        _signature(_bigram_counts(words)).alias("signature"),
    )
    signatures = materialize(signatures.select("row", "word", "signature.*"))
    anchors = (True, False)
    pivot_entries = [
        _index_entry(col("pivots")[i], anchor, delta)
        for i, anchor in enumerate(anchors)
        for delta in (-1, 0, 1)
    ]
    pivots = signatures.select("*", inline(array(*pivot_entries)))
    prefix_entries = flatten(
        transform(
            "prefix",
            lambda position: array(
                *(_index_entry(position, anchor) for anchor in anchors)
            ),
        )
    )
    prefixes = signatures.select("*", inline(prefix_entries))
    oversized = materialize(
        prefixes.groupBy("bucket").count().filter(col("count") > max_bucket_words)
    )

    def prepare_join_side(grams: DataFrame, side: str) -> DataFrame:
        buckets = when(col("count").isNull(), array("bucket")).otherwise(
            _split_buckets()
        )
        bucketed = grams.join(oversized, "bucket", "left").select(
            explode(buckets), "row", "last_rank"
        )
        return bucketed.toDF("bucket", side, f"{side}_last_rank")

    candidates = prepare_join_side(pivots, "a").join(
        prepare_join_side(prefixes, "b").hint("merge"), "bucket"
    )
    # If both prefixes end at the same rank, either word's pivots work, so break the tie by word order.
    a, b = (
        struct(col(f"{side}_last_rank").alias("last_rank"), f"{side}.word")
        for side in "ab"
    )
    return (
        candidates.filter((a < b) & _one_edit_apart(col("a.word"), col("b.word")))
        .select("a", "b")
        .distinct()
    )


def choose_pivots(prefix: Sequence[Gram], count: int = _NUM_PIVOTS) -> tuple[int, ...]:
    """Return the ascending positions of the ``count`` non-overlapping bigrams with the minimum total weight.

    Uses dynamic programming: ``best[i]`` is the best choice among the first ``i`` grams by position,
    and each iteration adds one pivot.
    """
    grams = sorted(prefix, key=lambda gram: gram.position)
    predecessor_counts = [
        sum(other.position + 1 < gram.position for other in grams) for gram in grams
    ]
    best = [(0, ())] * (len(grams) + 1)
    for _ in range(count):
        previous_best, best = best, [(float("inf"), ())]
        for gram, num_predecessors in zip(grams, predecessor_counts):
            weight, positions = previous_best[num_predecessors]
            best.append(
                min(best[-1], (weight + gram.weight, (*positions, gram.position)))
            )
    return best[-1][1]


def _bigram_counts(words: DataFrame) -> np.ndarray:
    letters = transform(
        split("word", ""), lambda letter: F.ascii(letter) % _LETTER_CODES
    )
    next_letters = F.slice("letters", 2, size("letters"))
    codes = zip_with(
        "letters", next_letters, lambda first, second: first * _LETTER_CODES + second
    )
    grams = (
        words.select(letters.alias("letters"))
        .select(explode(codes).alias("code"))
        .dropna()
    )
    totals = grams.groupBy("code").count().toArrow()
    counts = np.zeros(_LETTER_CODES**2, np.int64)
    counts[totals["code"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _signature(counts: np.ndarray) -> Column:
    """Return a struct of a word's ``pivots`` and ``prefix`` positions and the ``last_rank`` of that prefix."""
    ranks = np.argsort(np.argsort(counts, kind="stable")).astype(np.uint16)

    def compute_signature(
        word: str, rank_by_code: list[int], weight_by_code: list[int]
    ) -> tuple:
        codes = [
            a * _LETTER_CODES + b
            for a, b in pairwise(ord(letter) % _LETTER_CODES for letter in word)
        ]
        grams = (
            Gram(rank_by_code[code], position, weight_by_code[code])
            for position, code in enumerate(codes)
        )
        rarest = heapq.nsmallest(_PREFIX_GRAMS + _NEW_GRAMS, grams)
        last_rank = rarest[_PREFIX_GRAMS - 1].rank
        # If the last prefix gram repeats in the word, another word's pivot may match a later occurrence.
        prefix = [gram.position for gram in rarest if gram.rank <= last_rank]
        return choose_pivots(rarest[:_PREFIX_GRAMS]), prefix, last_rank

    @arrow_udf("pivots array<int>, prefix array<int>, last_rank int")
    def signature_udf(words: pa.Array) -> pa.Array:
        rank_by_code = ranks.tolist()
        weight_by_code = counts.tolist()
        return pa.array(
            [
                compute_signature(word, rank_by_code, weight_by_code)
                for word in words.to_pylist()
            ],
            _SIGNATURE,
        )

    return signature_udf("word")


def _index_entry(
    position: Column, from_start: bool, length_delta: int | None = None
) -> Column:
    """Return a bigram's ``bucket`` and the candidate deletion positions, ``first`` to ``last``, in its word.

    The bucket is a hash of the bigram, all characters between it and one end of the word, and the length of
    the prefix-side word. A pivot probes for words longer by ``length_delta``, which is None for a prefix gram.
    The edit lies on the bigram's other side, and the shorter word of a pair matches without deletion (``whole``).
    """
    word, length = col("word"), F.length("word")
    anchored = left(word, position + 2) if from_start else substr(word, position + 1)
    first, last = (position + 2, length - 1) if from_start else (lit(0), position - 1)
    return struct(
        xxhash64(lit(from_start), anchored, length + (length_delta or 0)).alias(
            "bucket"
        ),
        first.alias("first"),
        (lit(-1) if length_delta == 1 else last).alias("last"),
        lit(length_delta in (1, None)).alias("whole"),
    )


def _split_buckets() -> Column:
    """Return sub-bucket keys by hashing an entry's bucket with each deletion variant of its word."""
    word = col("word")

    def hash_deletion_variant(position: Column) -> Column:
        return xxhash64(
            "bucket", concat(left(word, position), substr(word, position + 2))
        )

    # Deleting the position just past the end leaves the word unchanged.
    positions = when(col("first") <= col("last"), sequence("first", "last")).otherwise(
        array().cast("array<int>")
    )
    positions = when(col("whole"), array_append(positions, F.length(word))).otherwise(
        positions
    )
    return array_distinct(transform(positions, hash_deletion_variant))


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Check for edit distance 1. Spark's Levenshtein is quadratic, so strip common halves from long words first."""

    def strip_common_half(pair: Column, _: Column) -> Column:
        half = shiftright(array_min(transform(pair, lambda word: F.length(word))), 1)
        same_prefix, same_suffix = (
            take(pair[0], half) == take(pair[1], half) for take in (left, right)
        )
        without_prefix = transform(pair, lambda word: substr(word, half + 1))
        return when(same_prefix, without_prefix).when(
            same_suffix, transform(pair, lambda w: left(w, F.length(w) - half))
        )

    steps = sequence(lit(0), log2(F.length(a)).cast("int"))
    long_word_distance = aggregate(
        steps,
        array(a, b),
        strip_common_half,
        lambda pair: levenshtein(pair[0], pair[1], 1),
    )
    return (
        when(octet_length(a) <= _LONG_WORD_BYTES, levenshtein(a, b, 1)).otherwise(
            long_word_distance
        )
        == 1
    )


def _with_forms(words: DataFrame, pairs: DataFrame, ratio: int) -> DataFrame:
    edges = pairs.select(
        explode_variants(
            *(
                {"word": col(f"{src}.word"), "near": col(dst)}
                for src, dst in ("ab", "ba")
            )
        )
    )
    most_frequent = min_by("near", struct(-col("near.n"), "near.word"))
    neighbors = edges.groupBy("word").agg(
        F.count("*").alias("n_near"), most_frequent.alias("best")
    )
    form = when(col("best.n") >= col("n") * ratio, col("best"))
    return words.join(neighbors, "word", "left").select(
        "word",
        "n",
        coalesce_zero("n_near").alias("n_near"),
        form["word"].alias("form"),
        form["n"].alias("form_n"),
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form, using pointer jumping.

    Counts increase along a chain, so there are no cycles. Each pass halves the chain length.
    """
    pointers = forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        joined = materialize(
            pointers.join(pointers.toDF("root", "further"), "root", "left")
        )
        pointers = joined.select("word", coalesce("further", "root").alias("root"))
        if joined.filter(col("further").isNotNull()).isEmpty():
            return pointers
