"""Tests that identity resolution is consistent for rare and very common names. All players are synthetic."""

import random
import re

from tests.loads import PLAYER
from tests.support import assert_rows_equal, create_df, get_physical_plan, to_tuples
from touchline.runtime import MAX_BROADCAST_ROWS, MAX_FILTER_BYTES, MAX_WINDOW_ROWS
from touchline.scouting.identities import resolve_player_identities
from touchline.sources.schemas import MODEL_SCHEMAS


def test_single_shuffle_and_join_paths_resolve_same_identities(spark, configure):
    rng = random.Random(5)
    values = {
        "league": ["North", "South", "West", None],
        "season": ["2023-2024", "2024-2025", None],
        "team": ["Alder", "ÁLDER", "Birch", "Cedar", "Elm", "Fir", None],
        "nation": ["aa", "aa", "bb", None],
        "pos": ["GK", "DF", "DF", "DF,MF", None],
        "age": ["24", "24", "25", "31", None],
    }

    def create_player_row(row_id: int) -> dict:
        name = (
            rng.choice(["Player", "Player", "PLAYER", "Playr"])
            + f" {int(80 ** rng.random() ** 2)}" * 3
        )
        return (
            PLAYER
            | {"row_id": row_id, "player": name}
            | {key: rng.choice(values[key]) for key in values}
        )

    players_df = create_df(spark, "player_rows", map(create_player_row, range(1500)))
    model = {table: create_df(spark, table, []) for table in MODEL_SCHEMAS}
    identities_df = resolve_player_identities(players_df, model)
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", get_physical_plan(identities_df)
    ) == ["name"]
    expected = to_tuples(identities_df)
    assert {row[-1] for row in expected} == {
        "name",
        "position",
        "birth_year",
        "league",
        "club",
    }
    configure({MAX_WINDOW_ROWS: "0", MAX_BROADCAST_ROWS: "0", MAX_FILTER_BYTES: "64"})
    assert_rows_equal(resolve_player_identities(players_df, model), expected)
