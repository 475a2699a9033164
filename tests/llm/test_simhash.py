import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    get_physical_plan,
    generate_text,
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows, to_tuples
from touchline.llm import queries
from touchline.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_hamming_links,
    simhash_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprint_matches_reference_on_edge_cases(spark):
    long_text = "a b c " * 23_000 + generate_text(random.Random(1), 500)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "Two Words",
        "a b c d",
        "É é x\x0by\x1cz",
        long_text,
    ]
    df = table(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    assert_rows_equal(
        df.select("doc_id", fingerprint("text")),
        enumerate(to_signed_int64(reference_fingerprint(t)) for t in texts),
    )
    assert (
        spark.range(1)
        .select(fingerprint(lit("A  b")) == xxhash64(lit("a b")))
        .first()[0]
    )


@pytest.mark.parametrize(
    "max_distance, max_cell_rows", [(1, 1000), (3, 1000), (3, 40), (3, 20), (4, 1000)]
)
def test_hamming_link_components_match_brute_force(spark, max_distance, max_cell_rows):
    rng = random.Random(max_distance)
    fingerprints = {0, -1, 7, to_signed_int64(7 << 61)}
    for _ in range(120):
        centre = rng.getrandbits(64)
        fingerprints |= {
            to_signed_int64(centre),
            to_signed_int64(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            ),
        }
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    links_df = find_hamming_links(
        table(spark, "fingerprint long", zip(fingerprints)), max_distance, max_cell_rows
    )
    assert reference_connected_components(
        fingerprints, to_tuples(links_df)
    ) == reference_connected_components(fingerprints, similar_pairs)


def test_splits_without_materializing_variants_when_all_cells_are_oversized(
    spark, unread_tables
):
    links_df = find_hamming_links(
        spark.range(2000).select(xxhash64("id").alias("fingerprint")),
        3,
        max_cell_rows=100,
    )
    assert links_df.inputFiles() == [] and len(unread_tables(links_df)) == 1


def test_query_matches_brute_force(spark, sample, unread_tables):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table_rows(sample, "documents")
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = reference_connected_components(fingerprints, similar_pairs)
    groups_df = queries.simhash_dedup(spark, sample)
    assert_rows_equal(
        groups_df,
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
            for doc_id in fingerprints
        ],
    )
    assert not unread_tables(groups_df)


def test_chained_edits_are_grouped_transitively_beyond_max_distance(spark):
    rng = random.Random(4)
    words, texts = generate_text(rng, 900).split(), []
    for _ in range(40):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        texts.append(" ".join(words))
    fingerprints = [reference_fingerprint(text) for text in texts]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(40), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = reference_connected_components(range(40), similar_pairs)
    assert any(
        distance(fingerprints[doc_id], fingerprints[component_id]) > 3
        for doc_id, component_id in component_ids.items()
    )
    assert_rows_equal(
        simhash_groups(table(spark, DOCUMENTS_SCHEMA, enumerate(texts))).drop(
            "fingerprint"
        ),
        component_ids.items(),
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark, as_if_large):
    text_a, text_b, text_c = (
        generate_text(random.Random(seed), 60) for seed in range(3)
    )
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, text_a.upper()),
        (5, text_b),
        (None, text_c),
        (2, None),
        (1, " "),
    ]
    documents_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    groups_df = simhash_groups(documents_df).select("doc_id", "component_id")
    assert_rows_equal(
        groups_df,
        [(5, 5), (5, 5), (None, 5), (7, 5), (5, 5), (None, None), (2, 1), (1, 1)],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert (
        get_physical_plan(deduplicated_df)
        .partition("partial_first(row")[0]
        .count("Exchange")
        == 1
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(5, text_a), (5, text_b), (None, text_c), (1, " ")],
    )


def test_empty_table(spark):
    assert simhash_groups(table(spark, DOCUMENTS_SCHEMA, [])).count() == 0
