"""Test ratings against reference implementations and forecasts against held-out matches."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, max_by, when

from tests.support import (
    assert_rows_equal,
    run_reference_sql,
    create_df,
    write_data_dir,
)
from touchline.loading.cleaning import clean_matches
from touchline.ratings import elo, forecasts, paired_fit, queries, title_race
from touchline.runtime import MAX_COMPONENT_EDGES, MAX_WINDOW_ROWS
from touchline.sources.store import Store
from touchline.sources.tables import read_table


def load_scored_games(data_dir: str) -> list[dict]:
    return run_reference_sql(data_dir, "scored_games").to_pylist()


def reference_elo(games: list[dict]) -> list[tuple]:
    required_cols = ("date_match", "id_competition", "home_team", "away_team")
    valid_games = [
        game
        for game in games
        if None not in map(game.get, required_cols)
        and game["home_team"] != game["away_team"]
    ]
    ratings = defaultdict(lambda: 1500.0)
    game_counts = Counter()
    for _, daily_games in groupby(
        sorted(valid_games, key=lambda game: game["date_match"]),
        lambda game: game["date_match"],
    ):
        prior_ratings = ratings.copy()
        for game in daily_games:
            home, away = (
                (game["id_competition"], game[side])
                for side in ("home_team", "away_team")
            )
            score = (np.sign(game["home_goals"] - game["away_goals"]) + 1) / 2
            delta = 20 * (
                score
                - 1 / (1 + 10 ** ((prior_ratings[away] - prior_ratings[home]) / 400))
            )
            ratings[home] += delta
            ratings[away] -= delta
            game_counts.update([home, away])
    return [
        (*team_key, count, float(ratings[team_key]))
        for team_key, count in game_counts.items()
    ]


def unpivot_home_away(games: list[dict]) -> list[tuple]:
    home_rows = [
        ("home", g["idteamhome"], g["idteam__away"], g["home_goals"], g["away_goals"])
        for g in games
    ]
    return home_rows + [
        ("away", opponent, team, conceded, scored)
        for _, team, opponent, scored, conceded in home_rows
    ]


def reference_colley(games: list[dict]) -> list[tuple]:
    team_games = unpivot_home_away(games)
    index = {team: n for n, team in enumerate({row[1] for row in team_games})}
    matrix = 2 * np.eye(len(index))
    records = np.zeros((len(index), 3), int)
    for _, team, opponent, scored, conceded in team_games:
        matrix[index[team], [index[team], index[opponent]]] += [1, -1]
        records[index[team]] += [1, scored > conceded, scored < conceded]
    ratings = np.linalg.solve(matrix, 1 + (records[:, 1] - records[:, 2]) / 2)
    return [
        (team, *records[n].tolist(), float(ratings[n])) for team, n in index.items()
    ]


def assert_goal_model_is_optimal(fitted_rows: list, games: list[dict]) -> None:
    """Assert that the gradient is near zero, which implies optimality because the objective is strictly concave."""
    team_games = unpivot_home_away(
        [game for game in games if game["home_goals"] >= 0 <= game["away_goals"]]
    )
    teams = {row.idequipe: row for row in fitted_rows}
    assert {team: row.games for team, row in teams.items()} == Counter(
        row[1] for row in team_games
    )
    mean_goals = {
        venue: np.mean([row[3] for row in team_games if row[0] == venue])
        for venue in ("home", "away")
    }
    gradient = {
        (team, param): -10 * math.log(row[param])
        for team, row in teams.items()
        for param in ("attack", "defence")
    }
    for venue, team, opponent, scored, _ in team_games:
        residual = (
            scored - mean_goals[venue] * teams[team].attack / teams[opponent].defence
        )
        gradient[team, "attack"] += residual
        gradient[opponent, "defence"] -= residual
    assert max(map(abs, gradient.values())) < 0.05


def test_elo_ratings_match_sequential_reference(spark, data_dir):
    assert_rows_equal(
        queries.elo_ratings(spark, data_dir), reference_elo(load_scored_games(data_dir))
    )


def test_colley_ratings_match_direct_solution(spark, data_dir):
    assert_rows_equal(
        queries.schedule_adjusted_ratings(spark, data_dir),
        reference_colley(load_scored_games(data_dir)),
    )


def test_goal_model_converges_to_optimum(spark, data_dir):
    assert_goal_model_is_optimal(
        queries.team_goal_model(spark, data_dir).collect(), load_scored_games(data_dir)
    )


def test_ratings_match_reference_for_oversized_component(spark, configure, tmp_path):
    scores = [
        (1, 2, 2, 0, 1),
        (2, 3, 1, 1, 1),
        (3, 1, 0, 3, 2),
        (1, 3, 1, 2, 3),
        (2, 1, 1, 0, 3),
        (8, 9, 1, 0, 1),
    ]
    input_dir = write_data_dir(
        tmp_path,
        equipe=[(team, f"Team {team}", 1, 1) for team in (1, 2, 3, 8, 9)],
        rencontre=[
            (n, dt.date(2024, 8, s[4]), None, None, "Home", s[0], s[1], 1, 1)
            for n, s in enumerate(scores)
        ],
        resultatmatch=[(n, n, s[0], s[2], s[3], None) for n, s in enumerate(scores)],
    )
    configure({MAX_COMPONENT_EDGES: "2"})
    games = load_scored_games(input_dir)
    assert_rows_equal(queries.elo_ratings(spark, input_dir), reference_elo(games))
    assert_rows_equal(
        queries.schedule_adjusted_ratings(spark, input_dir), reference_colley(games)
    )
    assert_goal_model_is_optimal(
        queries.team_goal_model(spark, input_dir).collect(), games
    )


def test_distributed_fit_avoids_reshuffling_edges_and_splits_skewed_node(
    spark, configure, monkeypatch
):
    configure({MAX_COMPONENT_EDGES: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    star_edges_df = spark.range(1, 61).selectExpr(
        "0L AS a", "id AS b", "1D AS weight", "double(id % 3) AS observed"
    )
    plans = []
    hub_slice_counts = []
    original_pulls = paired_fit._pulls

    def spy_pulls(edges_df, nodes_df):
        result_df = original_pulls(edges_df, nodes_df)
        result_df.collect()
        plans.append(result_df._jdf.queryExecution().executedPlan().executedPlan())
        hub_slice_counts.append(
            edges_df.filter("node = 0").select("slice").distinct().count()
        )
        return result_df

    monkeypatch.setattr(paired_fit, "_pulls", spy_pulls)
    strengths = dict(
        paired_fit.fit_strengths(
            star_edges_df, ridge=2, poisson=False, tolerance=1e-6
        ).collect()
    )
    design_matrix = np.hstack([np.ones((60, 1)), -np.eye(60)])
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + 2 * np.eye(61),
        design_matrix.T @ (np.arange(1, 61) % 3),
    )
    assert [strengths[node] for node in range(61)] == pytest.approx(expected, abs=1e-6)
    assert set(hub_slice_counts) == {6}
    for plan in plans:
        leaves = plan.plan().collectLeaves()
        leaf_names = sorted(leaves.apply(n).nodeName() for n in range(leaves.size()))
        assert leaf_names == ["ShuffleQueryStage", "TableCacheQueryStage"]


def test_elo_processes_long_history_in_few_batches(
    spark, configure, tmp_path, monkeypatch
):
    rng = random.Random(3)
    games = [
        (dt.date(2020, 1, 1) + dt.timedelta(n // 2), *rng.sample(range(8), 2))
        for n in range(600)
    ]
    input_dir = write_data_dir(
        tmp_path / "data",
        equipe=[(team, f"Team {team}", 1, 1) for team in range(8)],
        rencontre=[
            (n, day, None, None, "Home", home, away, 1, 1)
            for n, (day, home, away) in enumerate(games)
        ],
        resultatmatch=[
            (n, n, game[1], rng.randrange(4), rng.randrange(3), None)
            for n, game in enumerate(games)
        ],
    )
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    configure({MAX_COMPONENT_EDGES: "130"})
    table_counts_per_batch = []
    original_with_ratings = elo._with_ratings

    def spy_with_ratings(*dfs):
        table_counts_per_batch.append(len(list(tmp_path.glob("working-*"))))
        return original_with_ratings(*dfs)

    monkeypatch.setattr(elo, "_with_ratings", spy_with_ratings)
    assert_rows_equal(
        queries.elo_ratings(spark, input_dir),
        reference_elo(load_scored_games(input_dir)),
    )
    assert (
        len(table_counts_per_batch) == 5 and len(set(table_counts_per_batch[1:])) == 1
    )


def test_elo_distributes_oversized_components_across_tasks(
    spark, configure, tmp_path, monkeypatch
):
    games = [
        (dt.date(2020, 1, 1) + dt.timedelta(n), n % 6, n % 6 + 6) for n in range(120)
    ]
    input_dir = write_data_dir(
        tmp_path,
        equipe=[(team, f"Team {team}", 1, 1) for team in range(12)],
        rencontre=[
            (n, day, None, None, "Home", home, away, 1, 1)
            for n, (day, home, away) in enumerate(games)
        ],
        resultatmatch=[
            (n, n, game[1], n % 5, n % 4, None) for n, game in enumerate(games)
        ],
    )
    configure({MAX_COMPONENT_EDGES: "19"})
    bundle_counts, original_changes = [], elo._changes

    def spy_changes(bundled_df):
        bundle_counts.append(bundled_df.select("bundle").distinct().count())
        return original_changes(bundled_df)

    monkeypatch.setattr(elo, "_changes", spy_changes)
    assert_rows_equal(
        queries.elo_ratings(spark, input_dir),
        reference_elo(load_scored_games(input_dir)),
    )
    assert min(bundle_counts[1:]) > 1


@pytest.mark.parametrize("most_rows", ["3", "1000"])
def test_title_probabilities_approximate_exhaustive_enumeration(
    spark, configure, most_rows
):
    played = [
        ("A", "B", "W"),
        ("B", "C", "W"),
        ("C", "D", "D"),
        ("D", "A", "L"),
        ("C", "E", "W"),
    ]
    unplayed = [("B", "A"), ("C", "B"), ("A", "C"), ("D", "B"), ("D", "C")]

    def count_team_results(games: list[tuple]) -> Counter:
        away_results = [
            (away, dict(zip("WDL", "LDW"))[result]) for _, away, result in games
        ]
        return Counter([(home, result) for home, _, result in games] + away_results)

    current_counts = count_team_results(played)
    expected_points = Counter()
    title_probabilities = Counter()
    outcome_weights = [
        {
            home_result: 1
            + current_counts[home, home_result]
            + current_counts[away, away_result]
            for home_result, away_result in zip("WDL", "LDW")
        }
        for home, away in unplayed
    ]
    for results in product("WDL", repeat=len(unplayed)):
        probability = math.prod(
            weights[result] / sum(weights.values())
            for weights, result in zip(outcome_weights, results)
        )
        final_counts = current_counts + count_team_results(
            [(*game, result) for game, result in zip(unplayed, results)]
        )
        points = {
            team: 3 * final_counts[team, "W"] + final_counts[team, "D"]
            for team in "ABCDE"
        }
        leaders = [team for team in points if points[team] == max(points.values())]
        expected_points.update({team: probability * points[team] for team in points})
        title_probabilities.update(dict.fromkeys(leaders, probability / len(leaders)))

    ignored = [("A", "B", "L"), ("A", "A", "W"), ("E", "A", "X"), ("E", None, "W")]
    base_row = {
        "league": "North",
        "comp": "North",
        "season": "2024-2025",
        "venue": "Home",
    }
    rows = [
        base_row | dict(zip(("team", "opponent", "result"), game), scrape_id=1)
        for game in played + unplayed + ignored
    ]
    rows += [rows[2] | {"scrape_id": 2}, rows[0] | {"round": "Final", "comp": "Cup"}]
    configure({MAX_WINDOW_ROWS: most_rows})
    fixtures_df = create_df(
        spark, "fixture_rows", [row | {"row_id": n} for n, row in enumerate(rows)]
    )
    actual = {
        (row.scrape_id, row.nomequipe): row
        for row in title_race.title_chances(fixtures_df).collect()
    }
    assert [actual.pop((2, team))[4:] for team in "CD"] == [(1, 0, 1.0, 0.5)] * 2
    assert len(actual) == 5 and sum(
        row.p_first for row in actual.values()
    ) == pytest.approx(1, abs=1e-9)
    for (_, team), row in actual.items():
        assert row.points == 3 * current_counts[team, "W"] + current_counts[team, "D"]
        assert row.remaining == sum(team in game for game in unplayed)
        assert row.expected_points == pytest.approx(expected_points[team])
        assert row.p_first == pytest.approx(title_probabilities[team], abs=0.02)


def test_one_misdated_match_does_not_empty_the_training_set(spark, sample):
    matches_df = clean_matches(read_table(spark, sample, "fixture_rows"))
    is_misdated = col("row_id") == matches_df.agg(max_by("row_id", "season")).first()[0]
    match_date = when(is_misdated, lit(dt.date(2002, 8, 14))).otherwise(
        col("match_date")
    )
    metrics = forecasts.predict_match_results(
        matches_df.withColumn("match_date", match_date)
    )[1].first()
    assert metrics.log_loss < 0.97 * metrics.baseline_log_loss


def test_forecasts_beat_baseline_and_are_deterministic(spark, sample, tmp_path):
    matches = [
        row
        for row in run_reference_sql(sample, "clean_fixtures").to_pylist()
        if row["venue"] == "Home"
    ]
    latest_season = max(row["season"] for row in matches)
    train_counts = Counter(
        row["result"] for row in matches if row["season"] != latest_season
    )
    predictions = queries.predict_match_results(spark, sample, str(tmp_path)).collect()
    assert_rows_equal(
        [row[:2] for row in predictions],
        [
            (row["row_id"], row["result"])
            for row in matches
            if row["season"] == latest_season
        ],
    )
    assert all(
        min(row[2:]) > 0 and math.isclose(sum(row[2:]), 1) for row in predictions
    )

    log_loss = np.mean(
        [
            -math.log(row[forecasts.PROBABILITY_COLUMNS[row.result]])
            for row in predictions
        ]
    )
    baseline_loss = np.mean(
        [
            -math.log(train_counts[row.result] / train_counts.total())
            for row in predictions
        ]
    )
    assert log_loss < 0.97 * baseline_loss
    assert Store(spark, str(tmp_path)).read("forecast_score").first() == pytest.approx(
        (len(predictions), log_loss, baseline_loss)
    )
    assert_rows_equal(
        queries.predict_match_results(spark, sample), predictions, tolerance=0
    )


def test_forecasts_are_calibrated(spark, sample):
    buckets = (
        queries.forecast_calibration(spark, sample).filter("matches >= 300").collect()
    )
    assert len(buckets) > 5 and all(
        abs(bucket.mean_chance - bucket.observed_share) < 0.07 for bucket in buckets
    )


@pytest.mark.parametrize("day", [dt.date(2021, 8, 21), dt.date(2022, 2, 28)])
def test_forecasts_do_not_leak_same_day_or_future_outcomes(spark, awkward, day):
    matches_df = clean_matches(read_table(spark, awkward, "fixture_rows"))
    is_on_or_after_cutoff = col("match_date") >= day
    overrides = {"result": "L", "gf": 0, "ga": 9}
    altered_df = matches_df.withColumns(
        {
            name: when(is_on_or_after_cutoff, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )

    def collect_predictions(df) -> list:
        through_cutoff_df = matches_df.filter(col("match_date") <= day)
        return (
            forecasts.predict_match_results(df)[0]
            .join(through_cutoff_df, "row_id", "left_semi")
            .drop("result")
            .collect()
        )

    expected = collect_predictions(matches_df)
    assert expected
    assert_rows_equal(collect_predictions(altered_df), expected)
