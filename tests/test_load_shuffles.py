"""Tests for shuffle behaviour when loading staged rows. All rows are synthetic."""

import pytest
from pyspark.sql.functions import col, lit, nullif, timestamp_seconds, when

from tests.loads import BASE_FIXTURE, PLAYER, validate_staging_rows
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    write_data_dir,
)
from touchline.loading.aliases import apply_aliases
from touchline.loading.cleaning import newest_scrape
from touchline.loading.queries import load_players
from touchline.operators.groups import rows_at_max
from touchline.runtime import MAX_FILTER_BYTES
from touchline.sources.schemas import SQUAD
from touchline.sources.store import Store


@pytest.fixture
def scrapes(spark):
    """Return three scrapes of two rows each for many teams, with some null names and timestamps."""
    id_col = col("id")
    return spark.range(3000).select(
        id_col.alias("row_id"),
        nullif((id_col % 5).cast("string"), lit("0")).alias("league"),
        lit("2024-2025").alias("season"),
        nullif((id_col % 500).cast("string"), lit("1")).alias("team"),
        when(id_col % 7 != 0, timestamp_seconds(id_col % 3)).alias("scraped_at"),
    )


def test_selects_latest_scrape_for_many_teams_without_shuffle(scrapes, as_if_large):
    latest_df = newest_scrape(scrapes)
    assert "Exchange hashpartitioning" not in get_physical_plan(latest_df)
    assert_rows_equal(latest_df, rows_at_max(scrapes, SQUAD, "scraped_at"))


def test_older_scrapes_are_excluded_when_key_filter_is_saturated(
    scrapes, as_if_large, configure
):
    configure({MAX_FILTER_BYTES: "64"})
    duplicated_df = scrapes.union(scrapes)
    assert_rows_equal(
        newest_scrape(duplicated_df), rows_at_max(duplicated_df, SQUAD, "scraped_at")
    )


@pytest.mark.parametrize("buckets", [1, 4])
def test_store_repartitions_only_for_multiple_buckets_or_compaction(
    scrapes, written_plans, tmp_path, buckets
):
    store = Store(scrapes.sparkSession, str(tmp_path), buckets)
    for _ in range(2):
        store.commit(append={"lines": store.by_season(scrapes)})
    assert ("Exchange" in written_plans[0]) == (buckets > 1)
    store.compact(most_folders=1)
    assert len(store.read("lines").inputFiles()) == len(store.folders("lines"))
    assert_rows_equal(store.read("lines"), scrapes.union(scrapes))


def test_reports_players_of_unknown_teams_without_shuffle(
    spark, as_if_large, written_plans, tmp_path
):
    players = [
        PLAYER,
        PLAYER | {"row_id": 2, "team": "Nowhere"},
        PLAYER | {"row_id": 3, "team": "Nowhere"},
    ]
    input_dir = write_data_dir(
        tmp_path / "data", fixture_rows=[BASE_FIXTURE], player_rows=players
    )
    output_dir = str(tmp_path / "out")
    assert_rows_equal(
        load_players(spark, input_dir, output_dir).select("row_id"), [(1,)]
    )
    assert_rows_equal(
        Store(spark, output_dir).read("players_of_unknown_teams").select("row_id"),
        [(2,), (3,)],
    )
    assert "Exchange hashpartitioning" not in written_plans[-1]


def test_valid_rows_are_not_shuffled_when_many_rows_are_quarantined(
    spark, as_if_large, written_plans
):
    fixtures = [
        BASE_FIXTURE | {"row_id": i, "opponent": f"Club {i % 70}"} for i in range(100)
    ]
    players = [PLAYER | {"row_id": 100 + i, "team": f"Club {i}"} for i in range(100)]
    staged = validate_staging_rows(spark, fixtures, players)
    duplicates = [(n, "repeated_match") for n in range(70, 100)]
    unmatched = [(n, "unknown_team") for n in range(170, 200)]
    assert_rows_equal(
        staged.quarantine().select("row_id", "reason"), duplicates + unmatched
    )
    assert staged.fixtures.count() == staged.players.count() == 100
    left_join_plans = [plan for plan in written_plans if "LeftOuter" in plan]
    assert len(left_join_plans) == 2
    for plan in left_join_plans:
        valid_branch = plan.split("\n   +- ")[0]
        assert (
            "LeftAnti" in valid_branch
            and "Exchange hashpartitioning" not in valid_branch
        )


def test_rows_without_alias_are_not_shuffled_when_alias_table_is_large(
    spark, as_if_large
):
    aliases = {str(i): str(i + 1) for i in range(50)}
    fixtures = [(str(i), str(i * 7 % 300)) for i in range(300)] * 2 + [
        (None, "1"),
        ("1", None),
    ]
    df = spark.createDataFrame(fixtures, "team string, opponent string")
    resolved_df = apply_aliases(
        df, create_df(spark, "team_aliases", aliases.items()), df.columns
    )
    assert (
        "Exchange hashpartitioning"
        not in get_physical_plan(resolved_df).split("\n   +- ")[0]
    )
    assert get_physical_plan(resolved_df).splitlines()[1] == "+- Union"
    assert_rows_equal(
        resolved_df,
        [tuple(aliases.get(name, name) for name in fixture) for fixture in fixtures],
    )
