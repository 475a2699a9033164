"""Tests for excluding rejected seasons when their count exceeds the broadcast limit. All rows are synthetic."""

from tests.loads import BASE_FIXTURE, PLAYER, validate_staging_rows
from tests.support import assert_rows_equal, get_physical_plan


def test_excludes_many_rejected_seasons_without_shuffle(spark, as_if_large):
    overrides = [
        {"row_id": i, "league": f"League {i}" if i else None} for i in range(100)
    ]
    staged = validate_staging_rows(
        spark,
        [BASE_FIXTURE | row for row in overrides],
        [PLAYER | row for row in overrides],
    )
    rejected = [(row["league"], BASE_FIXTURE["season"]) for row in overrides[::2]]
    filtered = staged.without(
        spark.createDataFrame(rejected * 2, "league string, season string")
    )
    accepted = [(row["league"],) for row in overrides[1::2]]
    for df, expected in (
        (filtered.fixtures, accepted),
        (filtered.players, accepted),
        (filtered.teams, accepted * 2),
    ):
        assert "Exchange hashpartitioning" not in get_physical_plan(df)
        assert_rows_equal(df.select("league"), expected)
