"""Tests for filtering rows by run when the run count exceeds the broadcast limit. All rows are synthetic."""

from tests.support import assert_rows_equal, get_physical_plan
from touchline.plans.append import filter_by_runs
from touchline.runtime import MAX_FILTER_BYTES

RUN_SCHEMA = "scrape_id long, league string, season string"
RUNS = [(i or None, "North" if i % 3 else None, "2024-2025") for i in range(1000)]


def select_alternate_run_rows(spark):
    return filter_by_runs(
        spark.createDataFrame(RUNS[::2], RUN_SCHEMA),
        spark.createDataFrame(RUNS * 2, RUN_SCHEMA),
    )[0]


def test_filters_by_many_runs_without_shuffle(spark, as_if_large):
    filtered_df = select_alternate_run_rows(spark)
    assert "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
    assert_rows_equal(filtered_df, RUNS[::2] * 2)


def test_other_runs_are_excluded_when_key_filter_is_saturated(
    spark, as_if_large, configure
):
    configure({MAX_FILTER_BYTES: "64"})
    assert_rows_equal(select_alternate_run_rows(spark), RUNS[::2] * 2)
