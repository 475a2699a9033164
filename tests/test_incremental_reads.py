"""Tests that incremental loads and micro-batches process only their own runs and teams, regardless of other data."""

from tests.loads import BASE_FIXTURE
from tests.support import assert_rows_equal, create_df, write_data_dir
from touchline.plans import append
from touchline.runtime import MAX_BROADCAST_ROWS
from touchline.sources.model import create_model
from touchline.sources.tables import read_table
from touchline.streaming.results import prefilter_by_teams


def test_scrape_id_range_is_pushed_down_to_scan(spark, configure, capsys, tmp_path):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    fixtures = [BASE_FIXTURE | {"row_id": i, "scrape_id": i} for i in range(10)]
    staged_df = read_table(
        spark, write_data_dir(tmp_path, fixture_rows=fixtures), "fixture_rows"
    )
    runs_df = create_df(spark, "fixture_rows", [fixtures[3], fixtures[5]]).select(
        *append.RUN_KEY
    )

    (filtered_df,) = append.filter_by_runs(runs_df, staged_df)
    assert_rows_equal(filtered_df.select("row_id"), [(3,), (5,)])
    filtered_df.explain()
    assert (
        "GreaterThanOrEqual(scrape_id,3),LessThanOrEqual(scrape_id,5)"
        in capsys.readouterr().out
    )
    assert append.filter_by_runs(runs_df.limit(0), staged_df)[0].isEmpty()


def test_stale_backlog_does_not_reload_finished_runs(spark, tmp_path):
    fixtures = [BASE_FIXTURE | {"row_id": i, "scrape_id": i} for i in range(3)]
    store = create_model(spark, str(tmp_path))
    staged_dfs = [create_df(spark, "fixture_rows", fixtures)]
    staged_dfs.append(create_df(spark, "player_rows", []))
    backlog = append.get_pending_runs(store, *staged_dfs)
    for stop_after in (1, None, None):
        append.append_runs(store, *staged_dfs, stop_after=stop_after, backlog=backlog)
    assert_rows_equal(
        store.read(append.FINISHED_RUNS).select("scrape_id", "matches"),
        [(0, 1), (1, 1), (2, 1)],
    )


def test_prefilters_matches_by_team_unless_broadcast_limit_is_exceeded(
    spark, configure
):
    matches = [
        ("North", "Alder", "Birch"),
        ("North", "Cedar", "Alder"),
        ("North", "Birch", "Cedar"),
    ]
    matches.append(("South", "Alder", "Birch"))
    matches_df = spark.createDataFrame(
        matches, "league string, team string, opponent string"
    )
    teams_df = spark.createDataFrame(
        [("North", "Alder")], "league string, nomequipe string"
    )
    assert_rows_equal(prefilter_by_teams(matches_df, teams_df), matches[:2])
    configure({MAX_BROADCAST_ROWS: "0"})
    assert_rows_equal(prefilter_by_teams(matches_df, teams_df), matches)
