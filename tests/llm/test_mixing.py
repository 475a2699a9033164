import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import get_physical_plan, table, with_conflicting_columns
from tests.support import assert_rows_equal, read_table_rows, to_tuples
from touchline.llm import queries
from touchline.llm.mixing import mix_sources, pivotal_sample, plan_mix

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: i % 3 + 1 for i, name in enumerate(sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                name
                for name in weights
                if weights[name] * size_per_weight > 3 * sizes[name]
            ]
        ):
            return targets | {
                name: weight * size_per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 3.0 * sizes[name]
            del weights[name]


def assert_valid_plan(plan: list, rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    sizes_by_source = defaultdict(list)
    sampled_totals = Counter()
    for _, source, size in doc_sizes:
        sizes_by_source[source].append(size)
    targets = reference_targets(
        {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    )
    assert_rows_equal(
        [
            (row.doc_id, row.source, row.size, row.source_size, row.target)
            for row in plan
        ],
        [
            (doc_id, source, size, sum(sizes_by_source[source]), targets[source])
            for doc_id, source, size in doc_sizes
        ],
    )
    for row in plan:
        assert row.taken == row.copies * row.size <= 3 * row.size
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
        sampled_totals[row.source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_totals[source] - target)
            <= max(sizes_by_source[source]) / 2 + 1e-6
        )


def test_query_meets_every_target(spark, sample):
    plan = queries.source_mixing(spark, sample)
    assert plan.dtypes[:5] == [
        (name, "double" if name == "target" else "bigint") for name in plan.columns[:5]
    ]
    assert_valid_plan(
        plan.collect(),
        [
            (r["doc_id"], r["text"], r["source"])
            for r in read_table_rows(sample, "documents")
        ],
    )
    assert "Python" not in get_physical_plan(plan)


def test_edge_case_rows_and_capped_sources_are_order_independent(spark):
    rng = random.Random(2)
    sources = rng.choices(
        ["hot", "Z", "é", "\U0001f600", "Ａ", None], [150, 60, 2, 12, 25, 20], k=400
    )
    rows = [
        (doc_id, "w " * rng.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (None, "a\tb", "Z"),
        (1, None, "blank"),
        (2, " ", "hot"),
        *[(3, "x", "hot")] * 3,
    ]
    rows.append((4, "w\n" * 9000, "long"))
    plan = plan_mix(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)),
        (1, 2, 3),
        fan_in=4,
    ).collect()
    assert_valid_plan(plan, rows)
    assert any(row.target == 3 * row.source_size > 0 for row in plan)

    reordered = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows[::-1])
    ).repartition(3)
    mixed = mix_sources(reordered, (1, 2, 3), fan_in=4)
    assert mixed.columns == reordered.columns
    assert_rows_equal(
        mixed.select("doc_id", "source"),
        [(row.doc_id, row.source) for row in plan for _ in range(row.copies)],
    )


def test_pivotal_sample_preserves_inclusion_probabilities_and_totals(spark):
    probabilities = [0.1, 0.3, 0.5, 0.5, 0.7, 0.9]
    rows = [
        (trial, trial * 6 + item, 2, 2 * prob)
        for trial in range(2000)
        for item, prob in enumerate(probabilities)
    ]
    items = table(spark, "source long, key long, size long, mass double", rows)
    sampled_keys = [
        key
        for (key,) in to_tuples(pivotal_sample(items, most_items=6, seed=1, fan_in=2))
    ]
    assert Counter(key // 6 for key in sampled_keys) == dict.fromkeys(range(2000), 3)
    inclusion_counts = Counter(key % 6 for key in sampled_keys)
    assert [inclusion_counts[item] / 2000 for item in range(6)] == pytest.approx(
        probabilities, abs=0.035
    )


def test_preserves_inclusion_probability_and_total_with_long_document(spark):
    sizes = [100, *[10] * 30]
    rows = [
        (trial * 100 + n, "w " * size, str(trial))
        for trial in range(400)
        for n, size in enumerate(sizes)
    ]
    plan = plan_mix(table(spark, DOCUMENTS_SCHEMA, rows), [1], share=0.4).collect()
    assert Counter(row.source for row in plan for _ in range(row.taken)) == {
        str(trial): 160 for trial in range(400)
    }
    assert sum(row.copies for row in plan if row.size == 100) / 400 == pytest.approx(
        0.4, abs=0.07
    )


def test_meets_targets_with_heavily_duplicated_rows(spark, as_if_large, unread_tables):
    rows = [
        (doc_id, "w " * (doc_id % 7 + 1), "ab"[doc_id % 2]) for doc_id in range(200)
    ]
    rows += [(7, "x y z", "a")] * 150 + [(None, "u v", "only repeats")] * 301
    documents = table(spark, DOCUMENTS_SCHEMA, rows)
    indexed_documents = table(
        spark,
        f"{DOCUMENTS_SCHEMA}, serial long",
        [(*row, i) for i, row in enumerate(rows)],
    )
    mixed = mix_sources(indexed_documents, (1, 2, 3))
    assert not unread_tables(mixed)

    plan = plan_mix(documents, (1, 2, 3)).collect()
    assert_valid_plan(plan, rows)
    copy_counts = mixed.groupBy("serial", "doc_id", "source").count().drop("serial")
    assert_rows_equal(
        copy_counts,
        [(row.doc_id, row.source, row.copies) for row in plan if row.copies],
    )


def test_weights_by_source_name(spark):
    rows = [
        (doc_id, "a b", source)
        for doc_id, source in enumerate(["books", "web", "spam", None] * 10)
    ]
    plan = plan_mix(
        table(spark, DOCUMENTS_SCHEMA, rows),
        {"books": 2.5, "web": 1, None: 0.5},
        share=0.8,
    )
    assert_rows_equal(
        plan.groupBy("source").sum("taken"),
        [("books", 40), ("web", 16), ("spam", 0), (None, 8)],
    )


def test_empty_table(spark):
    assert plan_mix(table(spark, DOCUMENTS_SCHEMA, []), (1, 2, 3)).count() == 0
