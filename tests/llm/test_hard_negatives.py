import math
import random

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows_equal, read_table_rows
from touchline.llm.hard_negatives import mine_hard_negatives

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_triplets(
    rows, anchor_step: int, positives: int = 5, negatives: int = 3, window=(50, 95)
) -> list[tuple]:
    quantized = {
        vec_id: (label, [math.floor(256 * value) for value in vector])
        for vec_id, vector, label in rows
    }
    triplets = []
    for anchor in (vec_id for vec_id in quantized if vec_id % anchor_step == 0):
        label, vector = quantized[anchor]
        candidates = {
            vec_id: candidate
            for vec_id, candidate in quantized.items()
            if vec_id != anchor and len(candidate[1]) == len(vector)
        }
        scores = {
            vec_id: math.sumprod(vector, candidate[1])
            for vec_id, candidate in candidates.items()
        }
        ranked_ids = sorted(candidates, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [
            vec_id for vec_id in ranked_ids if candidates[vec_id][0] == label
        ][:positives]:
            lower, upper = (percent * scores[positive] for percent in window)
            negative_ids = [
                vec_id
                for vec_id in ranked_ids
                if candidates[vec_id][0] != label
                and lower <= 100 * scores[vec_id] <= upper
            ]
            for rank, vec_id in enumerate(negative_ids[:negatives], 1):
                triplets.append(
                    (anchor, positive, rank, vec_id, scores[positive], scores[vec_id])
                )
    return triplets


def generate_rows_with_ties(count: int) -> list[tuple]:
    """Generate skewed rows with many tied scores: a third share one vector and most share one label."""
    rng = random.Random(5)
    vectors = [
        [rng.randint(-3, 5) / 256 for _ in range(4)] if vec_id % 3 else [2 / 256] * 4
        for vec_id in range(count)
    ]
    return [
        (vec_id, vector, rng.choice([0] * 20 + list(range(15))))
        for vec_id, vector in enumerate(vectors)
    ]


def test_sample_matches_brute_force(spark, sample, unread_tables):
    rows = [tuple(row.values()) for row in read_table_rows(sample, "embeddings")]
    triplets_df = mine_hard_negatives(
        spark.read.parquet(f"{sample}/embeddings.parquet"), col("vec_id") % 10 == 0
    )
    assert triplets_df.count() > 500
    assert_rows_equal(triplets_df, reference_triplets(rows, 10))
    assert not unread_tables(triplets_df)


@pytest.mark.parametrize(
    "positives, negatives, window", [(5, 3, (50, 95)), (9, 7, (80, 100))]
)
def test_ties_and_overlapping_windows_across_many_shards(
    spark, as_if_large, configure, positives, negatives, window
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "11"})
    rows = generate_rows_with_ties(240)
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, rows).repartition(3)
    triplets_df = mine_hard_negatives(
        embeddings_df,
        col("vec_id") % 2 == 0,
        positives,
        negatives,
        window,
        max_shard_bytes=700,
    )
    assert_rows_equal(
        triplets_df, reference_triplets(rows, 2, positives, negatives, window)
    )


def test_window_includes_negatives_from_lower_score_buckets(spark):
    scores = {1: 100, 2: 80, 3: 60, 4: 96, 5: 95, 6: 76, 7: 50, 8: 49, 9: 29}
    rows = [
        (0, [1 / 256], 0),
        *((vec_id, [score / 256], int(vec_id > 3)) for vec_id, score in scores.items()),
    ]
    triplets_df = mine_hard_negatives(
        table(spark, EMBEDDINGS_SCHEMA, rows), col("vec_id") == 0
    )
    expected = [
        (1, 1, 5),
        (1, 2, 6),
        (1, 3, 7),
        (2, 1, 6),
        (2, 2, 7),
        (2, 3, 8),
        (3, 1, 7),
        (3, 2, 8),
    ]
    assert_rows_equal(
        triplets_df.select("positive_id", "rank", "negative_id"), expected
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    large_magnitude_rows = [
        (100 + i, [1_500_000.004 - 90_000 * i, 1_000_001 / 256], i % 2)
        for i in range(8)
    ]
    high_dim_rows = [(200 + i, [1 - i / 10] * 20_000, i % 2) for i in range(4)]
    empty_or_zero_rows = [(300 + i, [0.0] * 4 * (i // 3), i % 2) for i in range(6)]
    valid_rows = [
        *generate_rows_with_ties(30),
        *large_magnitude_rows,
        (110, [0.5, 0.25], 0),
        *high_dim_rows,
        *empty_or_zero_rows,
    ]
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e300, 1.0],
    ]
    ignored_rows = [(400 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    ignored_rows += [
        (None, [0.01] * 4, 0),
        (500, [0.01] * 4, None),
        *valid_rows[:5],
        (2, [0.01] * 4, 99),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, valid_rows + ignored_rows)
    )
    assert_rows_equal(
        mine_hard_negatives(embeddings_df, col("vec_id") % 2 == 0),
        reference_triplets(valid_rows, 2),
    )


def test_supports_string_ids_and_labels(spark):
    rows = [
        ("a", [1.0], "x"),
        ("b", [1.0], "x"),
        ("d", [0.75], "y"),
        ("c", [0.75], "z"),
    ]
    embeddings_df = table(spark, "name string, vector array<float>, topic string", rows)
    columns = {"id_column": "name", "vector_column": "vector", "label_column": "topic"}
    triplets_df = mine_hard_negatives(embeddings_df, col("name") == "a", **columns)
    assert_rows_equal(
        triplets_df,
        [("a", "b", 1, "c", 65536, 49152), ("a", "b", 2, "d", 65536, 49152)],
    )


def test_empty_table(spark):
    assert (
        mine_hard_negatives(table(spark, EMBEDDINGS_SCHEMA, []), lit(True)).count() == 0
    )
