"""Tests that only keys that may violate a constraint are shuffled individually. All rows are synthetic."""

from tests.support import assert_rows_equal, create_df, to_tuples
from touchline.operators import groups
from touchline.quality.integrity import check_integrity
from touchline.sources.schemas import MODEL_SCHEMAS


def count_shuffle_records(plan) -> int:
    """Return the total shuffle records written by the Exchange nodes of an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffle_records(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffle_records(plan.plan())
    node_records = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_records + sum(
        count_shuffle_records(plan.children().apply(index))
        for index in range(plan.children().size())
    )


def test_counts_violations_exactly_without_shuffling_valid_keys(spark, as_if_large):
    keys = [*range(-10_000, 10_000), -(2**63), 2**63 - 1]
    players = [{"idjoueur": key} for key in [*keys, 63, 63, None] if key != -64]
    statistics = [
        {"idstats": n, "idjoueur": key}
        for n, key in enumerate([*keys, -64, 2**40, None])
    ]
    tables = {"joueur": players, "statistiquejoueur": statistics}
    report_df = check_integrity(
        {
            table: create_df(spark, table, tables.get(table, []))
            for table in MODEL_SCHEMAS
        }
    )
    violations = [row for row in to_tuples(report_df.collect()) if row[3]]
    assert_rows_equal(
        violations,
        [
            ("primary_key", "joueur", "idjoueur", 4),
            ("foreign_key", "statistiquejoueur", "idjoueur", 3),
        ],
    )
    assert (
        0 < count_shuffle_records(report_df._jdf.queryExecution().executedPlan()) < 1000
    )


def test_duplicate_candidates_include_all_duplicates_and_few_false_positives(
    spark, as_if_large
):
    duplicate_rows = [(f"Club {number}", None) for number in range(50)] * 2 + [
        (None, None)
    ] * 3
    unique_rows = [(f"Club {number}", "Birch") for number in range(2000)]
    matches_df = spark.createDataFrame(
        duplicate_rows + unique_rows, "team string, opponent string"
    )
    candidates_df = groups.find_duplicate_candidates(matches_df, matches_df.columns)
    assert_rows_equal(candidates_df.filter("opponent IS NULL"), duplicate_rows)
    assert candidates_df.count() < len(duplicate_rows) + 20
