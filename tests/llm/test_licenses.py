import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows
from touchline.llm import queries
from touchline.llm.license_templates import (
    DEFAULT_TEMPLATES,
    LICENSE_TEXTS_DIR,
    load_templates,
)
from touchline.llm.licenses import LicenseScanner, normalised_words, scan_licenses

SCANNER = LicenseScanner(DEFAULT_TEMPLATES, 0.85)


def dice(left: list[str], right: list[str]) -> float:
    left_bigrams = Counter(pairwise(left))
    right_bigrams = Counter(pairwise(right))
    return (
        2
        * (left_bigrams & right_bigrams).total()
        / (left_bigrams.total() + right_bigrams.total())
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.75, 1.0])
def test_length_pruning_has_no_false_negatives(min_dice):
    rng = random.Random(1)
    for _ in range(300):
        template, words = rng.choices("abcd", k=rng.randint(2, 9)), rng.choices(
            "abcde", k=rng.randint(2, 22)
        )
        best_score = max(
            dice(words[first : last + 1], template)
            for first, last in combinations(range(len(words)), 2)
        )
        matches = LicenseScanner([("made up", " ".join(template))], min_dice).scan(
            " ".join(words)
        )
        assert bool(matches) == (best_score >= min_dice)
        for match in matches:
            assert (
                min_dice
                <= match.dice
                == dice(words[match.first_word :][: match.n_words], template)
            )


def test_distinguishes_each_template_from_similar_licenses():
    prefix = generate_text(random.Random(1), 40)
    suffix = generate_text(random.Random(2), 40)
    for name, template in DEFAULT_TEMPLATES:
        assert SCANNER.scan(f"{prefix} {template}\n{suffix}") == [
            (name, 1.0, 40, len(normalised_words(template)))
        ]


def test_detects_reworded_license_in_comment_block():
    template = next(text for name, text in DEFAULT_TEMPLATES if name == "MIT")
    altered = (
        template.upper()
        .replace("\n", "\n * ")
        .replace("SUBLICENSE", "sublicence")
        .replace("ANY PERSON", "anyone")
    )
    (match,) = SCANNER.scan(altered)
    assert match.license == "MIT" and 0.9 < match.dice < 1
    assert (
        SCANNER.scan(
            "The bar is licensed under the law, and all its rights are reserved."
        )
        == []
    )


@pytest.mark.parametrize(
    "name, text",
    load_templates(LICENSE_TEXTS_DIR),
    ids=lambda value: value[:12].strip(),
)
def test_identifies_license_file_with_or_without_appendix(name, text):
    terms = re.split(
        r"END OF TERMS AND CONDITIONS|ADDENDUM: How to|(?mi:^Exhibit A -)", text
    )[0]
    rng = random.Random(1)
    noisy_terms = " ".join(word for word in terms.split() if rng.random() > 0.01)
    for variant in (text, terms, noisy_terms):
        assert [match.license for match in SCANNER.scan(variant)] == [name]


def test_loads_custom_templates_from_directory(spark, tmp_path):
    # Synthetic license text.
    (tmp_path / "LicenseRef-Own.txt").write_text(
        custom_license := generate_text(random.Random(5), 300)
    )
    documents = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, f"Licensed under the MIT License. {custom_license}")],
    )
    scanned = scan_licenses(documents, [*DEFAULT_TEMPLATES, *load_templates(tmp_path)])
    assert_rows_equal(scanned.select("matches.license"), [(["LicenseRef-Own", "MIT"],)])


def reference_best_match(words: list[str]) -> tuple:
    """Return the license and Dice score of the highest-weighted match, by brute force from every shared bigram."""
    candidates = []
    for name, template in (
        (name, normalised_words(text)) for name, text in DEFAULT_TEMPLATES
    ):
        template_bigrams, template_size = Counter(pairwise(template)), len(template) - 1
        for start in (
            i for i, bigram in enumerate(pairwise(words)) if bigram in template_bigrams
        ):
            passages = [
                Counter(pairwise(words[start:stop]))
                for stop in range(start + 2, len(words) + 1)
            ]
            scores = [
                2
                * (bigrams & template_bigrams).total()
                / (bigrams.total() + template_size)
                for bigrams in passages
            ]
            if (best_score := max(scores)) >= 0.85:
                candidates.append(
                    (
                        -(scores.index(best_score) + 1) * best_score**2,
                        start,
                        name,
                        best_score,
                    )
                )
    return min(candidates, default=(None,) * 4)[2:]


def test_query_matches_brute_force(spark, tmp_path):
    rng, texts = random.Random(3), []
    for _, text in rng.sample(
        [pair for pair in DEFAULT_TEMPLATES if len(pair[1]) < 300], 30
    ):
        words = normalised_words(
            f"{generate_text(rng, 2)} {text} {generate_text(rng, 2)}"
        )
        texts.append(" ".join(word for word in words if rng.random() > 0.05))
    expected = [
        (doc_id, *reference_best_match(text.split()))
        for doc_id, text in enumerate(texts)
    ]
    table(spark, DOCUMENTS_SCHEMA, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(
        queries.license_scan(spark, str(tmp_path)).drop("matches"), expected
    )


def test_query_detects_notices_without_false_positives(spark, sample):
    markers = {
        "MIT Lic": "MIT",
        "Apache Lic": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU General": "GPL-3.0",
    }
    markers["All rights reserved"] = "LicenseRef-All-Rights-Reserved"
    scanned = queries.license_scan(spark, sample).collect()
    actual = {row.doc_id: {match.license for match in row.matches} for row in scanned}
    documents = read_table_rows(sample, "documents")
    assert actual == {
        row["doc_id"]: {
            name for marker, name in markers.items() if marker in row["text"]
        }
        for row in documents
    }


def test_edge_case_rows_and_conflicting_columns(spark):
    long_text = (
        f"{generate_text(random.Random(1), 200_000)} Released under the ISC licence."
    )
    tied_notices = "Licensed under the MIT License. Licensed under the ISC License."
    rows = [(1, None), (2, ""), *[(None, tied_notices)] * 2, (3, long_text)]
    scanned = scan_licenses(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    )
    expected = [
        (1, None, None, 0),
        (2, None, None, 0),
        *[(None, "MIT", 1.0, 2)] * 2,
        (3, "ISC", 1.0, 1),
    ]
    assert_rows_equal(
        scanned.selectExpr("doc_id", "license", "dice", "size(matches)"), expected
    )
    assert (
        "Exchange" not in get_physical_plan(scanned)
        and get_physical_plan(scanned).count("EvalPython") == 1
    )


def test_empty_table(spark):
    assert scan_licenses(table(spark, DOCUMENTS_SCHEMA, [])).collect() == []
