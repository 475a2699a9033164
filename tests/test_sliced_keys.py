"""Test that all player and match keys are assigned with a single shuffle of the rows, using synthetic data."""

import pytest

from tests.support import assert_rows_equal, get_physical_plan
from touchline.loading.building import build_matches, build_players
from touchline.loading.keys import SequentialKeyGenerator, RowIdKeyGenerator
from touchline.operators import ordering
from touchline.sources.schemas import MODEL_SCHEMAS

ROW_SCHEMA = "row_id long, league string, season string, team string, opponent string"
ROW_IDS_BY_LEAGUE = {
    "Large": range(-1500, 1500),
    "Sparse": range(10**4, 10**12, 10**11),
    "Twice": [None, 4000, 4000, 4001],
}
FIXTURE_ROWS = [
    (
        row_id,
        league,
        "2024-2025",
        f"Club {(row_id or 0) % 7}",
        f"Club {(row_id or 0) % 11}",
    )
    for league, row_ids in ROW_IDS_BY_LEAGUE.items()
    for row_id in row_ids
]
TEAM_KEYS = {
    (league, f"Club {club}"): 100 * index + club
    for index, league in enumerate(ROW_IDS_BY_LEAGUE)
    for club in range(11)
}


@pytest.fixture
def teams(spark):
    rows = [
        (league, "2024-2025", name, key) for (league, name), key in TEAM_KEYS.items()
    ]
    return spark.createDataFrame(
        rows, "league string, season string, nomequipe string, idequipe long"
    )


def test_home_and_away_team_keys_are_resolved_in_one_join(spark, teams, as_if_large):
    matches_df = build_matches(
        spark.createDataFrame(FIXTURE_ROWS, ROW_SCHEMA), teams, RowIdKeyGenerator()
    )
    # One shuffle for the input rows and one for the team lookups.
    assert get_physical_plan(matches_df).count("Exchange hashpartitioning") == 2
    expected = [
        (row_id, TEAM_KEYS[league, home], TEAM_KEYS[league, away])
        for row_id, league, _, home, away in FIXTURE_ROWS
    ]
    assert_rows_equal(
        matches_df.select("idmatch_", "idteamhome", "idteam__away"), expected
    )


def test_sequential_keys_avoid_global_sort(spark, teams, as_if_large, written_plans):
    unmatched_rows = [
        (-1501, "Large", "2024-2025", "Nowhere", None),
        (5000, None, "2024-2025", "Club 1", None),
    ]
    input_df = spark.createDataFrame(
        [*reversed(FIXTURE_ROWS), *unmatched_rows], ROW_SCHEMA
    )
    players_df = build_players(
        input_df, teams, SequentialKeyGenerator(dict.fromkeys(MODEL_SCHEMAS, 50))
    )
    expected = [
        (key, row_id, TEAM_KEYS[league, team])
        for key, (row_id, league, _, team, _) in enumerate(FIXTURE_ROWS, 51)
    ]
    assert_rows_equal(players_df.select("idjoueur", "row_id", "id_equipe"), expected)
    # One shuffle for the input rows, one for the team lookups, and two to compute each slice's starting key.
    assert (
        "Window" in written_plans[-1]
        and written_plans[-1].count("Exchange hashpartitioning") == 4
    )


def test_only_large_groups_are_split_and_slice_size_is_bounded(spark):
    sliced_df = ordering.with_slice_id(
        spark.createDataFrame(FIXTURE_ROWS, ROW_SCHEMA), ["league"], "row_id", "slice"
    )
    expected = [
        ("Large", 476),
        ("Large", 1024),
        ("Large", 1024),
        ("Large", 476),
        ("Sparse", 10),
        ("Twice", 4),
    ]
    assert_rows_equal(
        sliced_df.groupBy("league", "slice").count().drop("slice"), expected
    )
