import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_tuples
from touchline.llm.spelling_variants import (
    Gram,
    choose_pivots,
    group_spellings,
    find_one_edit_pairs,
    extract_word_occurrences,
)


def are_spelling_variants(a: str, b: str) -> bool:
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def reference_variant_groups(texts) -> list[tuple]:
    lowercased = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "") for text in texts
    )
    counts = Counter(
        word for text in lowercased for word in re.findall("[a-zÀ-ÿ]+", text)
    )
    vocab = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    neighbours = defaultdict(list)
    for a, b in combinations(vocab, 2):
        if are_spelling_variants(a, b):
            neighbours[a].append(b)
            neighbours[b].append(a)
    top_neighbour = {
        word: min(variants, key=lambda variant: (-vocab[variant], variant))
        for word, variants in neighbours.items()
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if vocab[form] >= 5 * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), vocab.get(forms.get(w)))
        for w, n in vocab.items()
    ]


@given(
    st.dictionaries(st.integers(0, 12), st.integers(1, 9), min_size=5),
    st.integers(1, 3),
)
def test_pivots_are_minimum_weight_disjoint_grams(weights, count):
    pivots = choose_pivots(
        [Gram(0, position, weight) for position, weight in weights.items()], count
    )
    disjoint = [
        positions
        for positions in combinations(sorted(weights), count)
        if not any(pos + 1 in positions for pos in positions)
    ]
    assert pivots in disjoint
    assert sum(map(weights.get, pivots)) == min(
        sum(map(weights.get, positions)) for positions in disjoint
    )


@pytest.mark.parametrize("max_bucket_words", [0, 4, 10_000])
def test_one_edit_pairs_match_brute_force(spark, as_if_large, max_bucket_words):
    rng = random.Random(2)
    words = {
        "".join(letters)
        for length in range(4, 9)
        for letters in product("ab", repeat=length)
    }
    for _ in range(150):
        word = "".join(rng.choices("aaaacdéšx😀", k=rng.randint(5, 14)))
        pos = rng.randrange(len(word))
        words |= {
            word,
            word[:pos] + word[pos + 1 :],
            word[:pos] + "š" + word[pos:],
            word[:pos] + "a" + word[pos + 1 :],
        }
    pairs_df = find_one_edit_pairs(
        table(spark, "word string", zip(words)), max_bucket_words
    ).select("a.word", "b.word")
    assert_rows_equal(
        map(sorted, to_tuples(pairs_df)),
        [
            pair
            for pair in combinations(sorted(words), 2)
            if are_spelling_variants(*pair)
        ],
    )


def test_spelling_groups_match_brute_force(spark, unread_tables):
    rng = random.Random(6)
    texts = [
        generate_text(rng, 200, ["ka"] * 9 + ["ko", "k", "lé", "lÉ", "ver", "ver"])
        for _ in range(150)
    ]
    groups_df = group_spellings(
        extract_word_occurrences(table(spark, DOCUMENTS_SCHEMA, enumerate(texts)))
    )
    assert groups_df.filter("form != root").count() > 0
    assert_rows_equal(groups_df, reference_variant_groups(texts))
    assert not unread_tables(groups_df)


def test_resolves_chains_breaks_ties_and_enforces_frequency_ratio(spark):
    chain = {"b" * step + "a" * (6 - step): 2**step for step in range(7)}
    counts = chain | {"tiedup": 1, "tiedué": 2, "tieduz": 2, "almost": 2, "almosts": 3}
    occurrences_df = table(spark, "word string", zip(Counter(counts).elements()))
    groups = {
        row.word: row
        for row in group_spellings(occurrences_df, min_count=1, ratio=2).collect()
    }
    assert {groups[word].root for word in chain} == {"bbbbbb"}
    assert tuple(groups["tiedup"]) == ("tiedup", "tieduz", "tieduz", 1, 2, 2)
    assert tuple(groups["almost"]) == ("almost", None, "almost", 2, 1, None)


def test_handles_nulls_duplicates_long_words_and_conflicting_columns(spark):
    long_word = "ab" * 150_000
    rows = [
        (1, None),
        (2, ""),
        (None, "SPELLING, spelling-Élégant 1234567 " * 13),
        *[(3, "speling élégant")] * 5,
    ]
    rows += [
        (4, f"{long_word} " * 25),
        (5, f"{long_word[:7001]}{long_word[7002:]} " * 5),
    ]
    occurrences_df = extract_word_occurrences(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    )
    occurrences_df = occurrences_df.union(
        table(spark, "doc_id long, word string", [(6, None), (6, "")] * 5)
    )
    assert_rows_equal(
        group_spellings(with_conflicting_columns(occurrences_df)),
        reference_variant_groups(text for _, text in rows),
    )


def test_empty_table(spark):
    assert (
        group_spellings(
            extract_word_occurrences(table(spark, DOCUMENTS_SCHEMA, []))
        ).count()
        == 0
    )
