import hashlib
import random
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, lower, trim

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    get_physical_plan,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from touchline.llm import queries
from touchline.llm.exact_dedup import (
    drop_exact_duplicates,
    group_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from touchline.operators.key_filter import KeyFilter
from touchline.runtime import MAX_FILTER_BYTES
from touchline.sql_text import load_sql


def reference_exact_groups(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    max_id_by_text = {
        text: max((doc_id for doc_id in doc_ids if doc_id is not None), default=None)
        for text, doc_ids in ids_by_text.items()
    }
    return [
        (
            doc_id,
            max_id_by_text[text],
            len(doc_ids),
            doc_id == max_id_by_text[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, doc_ids in ids_by_text.items()
        for doc_id in doc_ids
    ]


def generate_skewed_rows() -> list[tuple]:
    rng = random.Random(3)
    texts = (
        ["hot"] * 1000
        + ["warm"] * 400
        + [f"rare {rng.randrange(900)}" for _ in range(1600)]
    )
    return list(enumerate(rng.sample(texts, len(texts))))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), max_size=6), st.integers(1, 5)
)
def test_misra_gries_undercount_is_within_error_bound(batches, counters):
    arrays = [
        pa.array([bytes([value]) for value in batch], pa.binary()) for batch in batches
    ]
    summary = misra_gries(
        (pa.record_batch({"digest": digests}) for digests in arrays), counters
    )
    weights = {
        row["digest"][0]: row["weight"]
        for batch in summary
        for row in batch.to_pylist()
    }
    counts = Counter(value for batch in batches for value in batch)
    assert len(weights) <= counters
    assert all(
        0 <= count - weights.get(value, 0) <= counts.total() / (counters + 1)
        for value, count in counts.items()
    )


def test_finds_heavy_hitters_regardless_of_partitioning(spark):
    rows = generate_skewed_rows()
    digests_df = table(
        spark,
        "id long, digest binary",
        [(doc_id, text.encode()) for doc_id, text in rows],
    )
    max_id_by_text = {text: doc_id for doc_id, text in rows}
    for partitioned_df in (
        digests_df.repartition(7),
        digests_df.repartitionByRange(5, "digest", "id"),
    ):
        assert_rows_equal(
            find_heavy_hitters(partitioned_df, 9),
            [
                (b"hot", max_id_by_text["hot"], 1000),
                (b"warm", max_id_by_text["warm"], 400),
            ],
        )


@pytest.mark.parametrize("counters", [1, 9, 20_000])
def test_groups_do_not_depend_on_number_of_counters(spark, as_if_large, counters):
    rows = generate_skewed_rows()
    documents_df = table(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    assert_rows_equal(
        group_exact_duplicates(documents_df, counters=counters),
        reference_exact_groups(rows),
    )
    max_id_by_text = {text: doc_id for doc_id, text in rows}
    assert_rows_equal(
        drop_exact_duplicates(documents_df, counters=counters).select("text", "doc_id"),
        max_id_by_text.items(),
    )


def test_heavy_hitters_are_grouped_without_a_shuffle(spark, as_if_large):
    plan = get_physical_plan(
        group_exact_duplicates(
            table(spark, DOCUMENTS_SCHEMA, generate_skewed_rows()), counters=9
        )
    )
    heavy_hitter_plan, _, long_tail_plan = plan.partition("Window")
    assert "Exchange hashpartitioning" not in heavy_hitter_plan
    assert long_tail_plan.index("Exchange hashpartitioning") < long_tail_plan.index(
        "isnull(group_size"
    )


def test_query_matches_reference_sql(spark, sample, unread_tables):
    groups_df = queries.exact_dedup(spark, sample)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = pa.table(connection.sql(load_sql("exact_dedup")))
    assert groups_df.columns == expected.column_names
    assert_rows_equal(groups_df, expected)
    assert not unread_tables(groups_df)


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "é " * 1_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "a"),
        (4, "a"),
        (4, "a"),
        (4, "A"),
        (None, "b"),
        (None, "b"),
    ]
    rows += [(5, long_text), (6, long_text), (7, long_text + ".")]
    documents_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows)
    ).withColumn("keep_id", lit(0))
    assert_rows_equal(
        group_exact_duplicates(documents_df), reference_exact_groups(rows)
    )
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [rows[i] for i in (1, 2, 4, 6, 7, 10, 11)]
    )


def test_normalizer_defines_dedup_key_without_modifying_text(spark):
    documents_df = table(
        spark, DOCUMENTS_SCHEMA, [(1, "Same"), (2, " SAME "), (3, "other")]
    )
    assert_rows_equal(
        drop_exact_duplicates(documents_df, lambda text: lower(trim(text))),
        [(2, " SAME "), (3, "other")],
    )


def test_empty_table(spark):
    assert group_exact_duplicates(table(spark, DOCUMENTS_SCHEMA, [])).count() == 0
    assert drop_exact_duplicates(table(spark, DOCUMENTS_SCHEMA, [])).count() == 0


@pytest.mark.parametrize("filter_bytes, most_shuffled", [("100000", 230), ("64", 5206)])
def test_unique_texts_bypass_the_shuffle(
    spark, as_if_large, configure, monkeypatch, filter_bytes, most_shuffled
):
    configure({MAX_FILTER_BYTES: filter_bytes})
    texts = (
        [f"single {n}" for n in range(5000)]
        + [f"pair {n}" for n in range(100)] * 2
        + ["hot"] * 2600
    )
    rows = [
        *enumerate(texts),
        (7, "single 7"),
        (None, "single 8"),
        (None, "no id"),
        (None, "no id"),
    ]
    rows.append(rows[len(texts) - 1])
    shuffled_dfs = []
    original_admitted = KeyFilter.admitted
    monkeypatch.setattr(
        KeyFilter,
        "admitted",
        lambda *args: shuffled_dfs.append(original_admitted(*args)) or shuffled_dfs[0],
    )
    deduped_df = drop_exact_duplicates(
        table(spark, DOCUMENTS_SCHEMA, rows), counters=10
    )
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)} | {
        "no id": None
    }
    assert_rows_equal(deduped_df.select("text", "doc_id"), max_id_by_text.items())
    assert 200 < shuffled_dfs[0].count() <= most_shuffled
