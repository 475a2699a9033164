"""Near-duplicate document detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``r`` if and only if some variant is within ``floor(r / 2)``
bit flips of one and ``ceil(r / 2)`` of the other. Each distinct fingerprint therefore emits all its
variants within half the radius, a shuffle groups equal variants, and the colliding pairs are
deduplicated and verified. There are no false negatives.

A radius of 3 gives 2,081 variants per fingerprint. They are partitioned into *cells* by their low
bits, and all of a fingerprint's variants in one cell are shuffled as a single row that the receiving
task expands. An oversized cell is split on additional bits, at worst down to a single variant.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    get,
    lit,
    shiftleft,
)

from touchline.llm.linking import min_value_per_component, build_spanning_forest
from touchline.llm.rows import pack_rows, map_texts, concat_ranges, row_key
from touchline.operators.groups import union_by_name
from touchline.runtime import materialize, short_lived_tables

_SEED = 42
_BITS = 64
_BITS_PER_SPLIT = 8
_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max
_VARIANT_BATCH_SIZE = 1 << 16
# The odd number nearest to 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full text as a long.

    A to Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half the shingles, including duplicates. Text with too few words forms a single shingle;
    null or blank text has fingerprint 0.
    """

    def compute_simhash(raw: bytes) -> int:
        words = raw.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    return map_texts(compute_simhash, "long", text)


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are linked. Null and blank texts have
    fingerprint 0 and are linked like any other. Duplicate rows are preserved. ``component_id`` is null only
    if all ids in the component are null. Other columns are ignored, and empty input returns an empty result.
    """
    groups = _assign_groups(
        documents, shingle_words, max_distance, id_column, text_column
    )
    return groups.select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate each ``simhash_groups`` group to exactly one row with the smallest id, preserving all columns."""
    groups = _assign_groups(
        documents, shingle_words, max_distance, id_column, text_column
    )
    leaders = groups.filter(col("key") == col("leader"))
    # Matching the key types exactly lets the deduplication and the join share one shuffle of the texts.
    key = row_key(id_column, text_column).cast(leaders.schema["key"].dataType)
    return (
        pack_rows(documents, key)
        .dropDuplicates(["key"])
        .join(leaders, "key", "left_semi")
        .select("row.*")
    )


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = 250_000
) -> DataFrame:
    """Return edges ``a``-``b`` that give the same connected components as all pairs within ``max_distance``.

    The ``fingerprint`` values must be distinct. No task holds a cell of more than ``max_cell_rows``
    rows, unless that cell is a single variant.
    """
    edges, num_fingerprints = [], fingerprints.count()
    pending = fingerprints.select("fingerprint", col("fingerprint").alias("variant"))
    for cell_bits in range(_BITS_PER_SPLIT, _BITS + 1, _BITS_PER_SPLIT):
        routed = _route_to_cells(pending, cell_bits, max_distance)
        # While even the average cell is oversized, split all cells in the same scan without counting or materializing.
        mean_cell_rows = (
            num_fingerprints
            * len(_bit_flip_masks(range(cell_bits), (max_distance + 1) // 2))
            / 2**cell_bits
        )
        if cell_bits < _BITS and mean_cell_rows > max_cell_rows:
            pending = routed.drop("cell")
            continue
        oversized = materialize(
            routed.groupBy("cell").count().filter(col("count") > max_cell_rows)
        )
        if cell_bits == _BITS or oversized.isEmpty():
            edges.append(_link_within_cells(routed, cell_bits, max_distance))
            break
        edges.append(
            _link_within_cells(
                routed.join(oversized, "cell", "left_anti"), cell_bits, max_distance
            )
        )
        pending = materialize(routed.join(oversized, "cell", "left_semi").drop("cell"))
    return union_by_name(edges)


def _assign_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the smallest key in its group."""
    key = row_key(id_column, text_column)
    simhash = fingerprint(text_column, shingle_words)
    fingerprinted = materialize(
        documents.select(key.alias("key"), simhash.alias("fingerprint"))
    )
    with short_lived_tables(documents.sparkSession) as retain:
        distinct = materialize(
            fingerprinted.groupBy("fingerprint").agg(F.min("key").alias("first"))
        )
        components = min_value_per_component(
            distinct, materialize(find_hamming_links(distinct, max_distance))
        )
        leaders = distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        leaders = retain(
            leaders.select("fingerprint", coalesce("smallest", "first").alias("leader"))
        )
    return fingerprinted.join(leaders, "fingerprint")


def _bit_flip_masks(bit_positions: range, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip up to ``max_flips`` of the given bits."""
    subsets = (
        subset
        for count in range(max_flips + 1)
        for subset in combinations(bit_positions, count)
    )
    return np.array(
        [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
    ).view(np.int64)


def _route_to_cells(df: DataFrame, cell_bits: int, max_distance: int) -> DataFrame:
    """Widen the cell key to ``cell_bits``, emitting each variant of the new bits within a row's remaining flips."""
    outer_radius = (max_distance + 1) // 2
    new_bits = range(cell_bits - _BITS_PER_SPLIT, cell_bits)
    masks = array(
        *(
            lit(_bit_flip_masks(new_bits, outer_radius - flips))
            for flips in range(outer_radius + 1)
        )
    )
    variant = col("variant")
    flipped = df.withColumn(
        "mask", explode(get(masks, bit_count(variant.bitwiseXOR(col("fingerprint")))))
    )
    flipped = flipped.select(
        "fingerprint", variant.bitwiseXOR(col("mask")).alias("variant")
    )
    return flipped.withColumn("cell", shiftleft(variant, _BITS - cell_bits))


def _link_within_cells(
    routed: DataFrame, cell_bits: int, max_distance: int
) -> DataFrame:
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    masks = [
        _bit_flip_masks(range(cell_bits, _BITS), flips).view(np.uint64)
        for flips in range(outer_radius + 1)
    ]

    def link_cell(cell: pa.Table) -> pa.Table:
        fingerprints, variants = (
            cell[name].to_numpy().view(np.uint64) for name in ("fingerprint", "variant")
        )
        a = b = fingerprints[:0]
        inner_balls, outer_balls = (
            _expand_hamming_balls(fingerprints, variants, masks, radius)
            for radius in (inner_radius, outer_radius)
        )
        for left, right, variant in _find_collisions(inner_balls, outer_balls):
            # A pair collides on several variants. Keep only the one where ``left`` flipped the lowest differing bits.
            remaining_bits = left ^ right
            for _ in range(inner_radius):
                remaining_bits &= remaining_bits - np.uint64(1)
            is_canonical = (left < right) & (variant == right ^ remaining_bits)
            verified = is_canonical & (np.bitwise_count(left ^ right) <= max_distance)
            if verified.any():
                a, b = build_spanning_forest(
                    np.append(a, left[verified]), np.append(b, right[verified])
                )
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    # Group by a recomputed cell key so adaptive execution can still split the skewed join with the oversized cells.
    return routed.groupBy(shiftleft("variant", _BITS - cell_bits)).applyInArrow(
        link_cell, "a long, b long"
    )


def _expand_hamming_balls(
    fingerprints: np.ndarray, variants: np.ndarray, masks: list[np.ndarray], radius: int
) -> Iterator[tuple]:
    """Expand a cell's rows in batches, yielding fingerprints and a matrix of their variants within ``radius``."""
    used_flips = np.bitwise_count(fingerprints ^ variants)
    for flips in range(radius + 1):
        rows = np.flatnonzero(used_flips == flips)
        remaining_masks = masks[radius - flips]
        for chunk in np.array_split(
            rows, len(rows) * len(remaining_masks) // _VARIANT_BATCH_SIZE + 1
        ):
            yield fingerprints[chunk], variants[chunk, None] ^ remaining_masks


def _find_collisions(
    inner_balls: Iterator[tuple], outer_balls: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield inner fingerprints, outer fingerprints and their shared variants. Only the inner balls stay in memory."""
    inner_batches = [
        (np.repeat(fingerprints, ball.shape[1]), ball.ravel())
        for fingerprints, ball in inner_balls
    ]
    inner_fingerprints, inner_variants = map(np.concatenate, zip(*inner_batches))
    order = np.argsort(inner_variants)
    inner_fingerprints, inner_variants = (
        inner_fingerprints[order],
        inner_variants[order],
    )

    # Most outer variants have no match, and a sparse hash table rules them out faster than a binary search.
    slot_bits = len(order).bit_length() + 5
    shift = np.uint64(_BITS - slot_bits)
    occupied = np.zeros(1 << slot_bits, bool)
    occupied[inner_variants * _HASH_MULTIPLIER >> shift] = True
    for fingerprints, ball in outer_balls:
        row, column = np.nonzero(
            occupied[(ball * _HASH_MULTIPLIER >> shift).view(np.int64)]
        )
        starts, stops = (
            np.searchsorted(inner_variants, ball[row, column], side)
            for side in ("left", "right")
        )
        matches = concat_ranges(starts, stops - starts)
        yield inner_fingerprints[matches], np.repeat(
            fingerprints[row], stops - starts
        ), inner_variants[matches]
