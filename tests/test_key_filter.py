"""Tests for KeyFilter, which filters rows by key membership without a shuffle."""

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal
from touchline.operators.key_filter import KeyFilter
from touchline.runtime import MAX_BROADCAST_ROWS, MAX_FILTER_BYTES


@pytest.mark.parametrize(
    "most_bytes, strangers_passing", [(128_000_000, 0.003), (250_000, 0.05), (1, 1.0)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, configure, most_bytes, strangers_passing
):
    configure({MAX_FILTER_BYTES: str(most_bytes)})
    df = spark.range(1_000_000)
    is_key = col("id") % 4 == 0
    key_filter = KeyFilter(df.filter(is_key))
    candidates_df = key_filter.admitted(df)
    counts = dict(candidates_df.groupBy(is_key).count().collect())
    assert counts[True] == key_filter.size == 250_000
    assert 0 < counts[False] <= strangers_passing * 750_000
    assert key_filter.refused(df).count() == 750_000 - counts[False]
    assert (
        "Exchange hashpartitioning"
        not in candidates_df._jdf.queryExecution().executedPlan().toString()
    )
    assert spark.read.parquet(*candidates_df.inputFiles()).count() * 64 <= max(
        min(most_bytes, 500_100), 64
    )


@pytest.mark.parametrize("most_rows", ["0", "100"])
def test_handles_nulls_duplicates_and_narrower_key_type(spark, configure, most_rows):
    configure({MAX_BROADCAST_ROWS: most_rows})
    keys_df = spark.createDataFrame([(7,), (7,), (None,), (-1,)], "id int")
    df = spark.createDataFrame([(7,), (7,), (None,), (-1,), (8,), (2**40,)], "id long")
    assert_rows_equal(KeyFilter(keys_df).admitted(df), [(7,), (7,), (-1,)])
    assert_rows_equal(KeyFilter(keys_df).refused(df), [(None,), (8,), (2**40,)])
    assert_rows_equal(KeyFilter(keys_df.limit(0)).refused(df), df)
