"""Expected final points and title probabilities, projected from each scrape's standings and unplayed fixtures.

Expected points are exact. Title probabilities come from Monte Carlo simulation. A game's random samples depend
only on its id, so its two teams can be simulated in different tasks, which allows very large leagues to be sharded.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from touchline.functions.results import RESULT_CODES
from touchline.functions.values import coalesce_zero
from touchline.loading.cleaning import is_home
from touchline.operators.groups import (
    first_per_group,
    join_null_safe,
    rows_at_max,
    explode_variants,
)
from touchline.runtime import MAX_WINDOW_ROWS, materialize, get_size_limit
from touchline.sources.schemas import LEAGUE_SEASON

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RUN_KEYS = ["scrape_id", *LEAGUE_SEASON]
_TEAM_KEYS = [*_RUN_KEYS, "nomequipe"]
_RANDOM_RANGE = 2**31
_NUM_NOISE_OFFSETS = 2**16


def title_chances(fixture_rows: DataFrame, num_simulations: int = 10_000) -> DataFrame:
    """Compute ``points``, ``remaining`` games, ``expected_points`` and ``p_first`` per scrape and team.

    Outcome probabilities for an unplayed game are proportional to the two teams' combined result
    counts, with add-one smoothing. Teams tied for first place share the title equally.
    The standard error of ``p_first`` is at most ``0.5 / sqrt(num_simulations)``.
    """
    games = materialize(_get_league_games(fixture_rows))
    records = materialize(_compute_team_records(games))
    sides = materialize(_get_unplayed_sides(games, records))
    expected_gains = sides.groupBy(*_TEAM_KEYS).agg(F.sum("gain").alias("gain"))
    probabilities = _simulate_title_probabilities(records, sides, num_simulations)
    return (
        records.join(expected_gains, _TEAM_KEYS, "left")
        .join(probabilities, _TEAM_KEYS, "left")
        .withColumns(
            {
                "expected_points": col("points") + coalesce_zero("gain"),
                "p_first": coalesce_zero("p_first"),
            }
        )
        .select(*_TEAM_KEYS, "points", "remaining", "expected_points", "p_first")
    )


def _get_league_games(fixture_rows: DataFrame) -> DataFrame:
    is_valid_result = col("result").isNull() | col("result").isin(*RESULT_CODES)
    league_rows = fixture_rows.filter(is_home() & is_valid_result).filter(
        "comp = league AND team <> opponent"
    )
    game_keys = [*_RUN_KEYS, "team", "opponent", "round"]
    return first_per_group(
        league_rows.select(*game_keys, "row_id", "result"), game_keys, "row_id"
    ).drop("round")


def _compute_team_records(games: DataFrame) -> DataFrame:
    winning_codes = {"team": "W", "opponent": "L"}
    sides = (
        {"nomequipe": col(name), "won": col("result") == code}
        for name, code in winning_codes.items()
    )
    is_draw = col("result") == "D"
    conditions = {
        "wins": col("won"),
        "draws": is_draw,
        "losses": ~col("won") & ~is_draw,
        "remaining": isnull("result"),
    }
    by_team = games.select(*_RUN_KEYS, "result", explode_variants(*sides)).groupBy(
        *_TEAM_KEYS
    )
    records = by_team.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return records.withColumn("points", 3 * col("wins") + col("draws"))


def _get_unplayed_sides(games: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per side of each unplayed game, with its expected points and sampling thresholds.

    A random sample below ``drawn_from`` is a home win, and one at or above ``drawn_to`` is a home loss.
    """
    team_form = records.select(*_TEAM_KEYS, struct("wins", "draws", "losses"))
    unplayed = games.filter(col("result").isNull())
    for name, side in (("team", "home"), ("opponent", "away")):
        unplayed = unplayed.join(
            team_form.toDF(*_RUN_KEYS, name, side), [*_RUN_KEYS, name]
        )
    outcome_counts = (
        "home.wins + away.losses",
        "home.draws + away.draws",
        "home.losses + away.wins",
    )
    weights = [1 + expr(count) for count in outcome_counts]
    p_win, p_draw, p_loss = (weight / sum(weights) for weight in weights)
    sides = explode_variants(
        {"nomequipe": col("team"), "at_home": lit(True), "gain": 3 * p_win + p_draw},
        {
            "nomequipe": col("opponent"),
            "at_home": lit(False),
            "gain": 3 * p_loss + p_draw,
        },
    )
    thresholds = [
        floor(p_win * _RANDOM_RANGE).alias("drawn_from"),
        floor((p_win + p_draw) * _RANDOM_RANGE).alias("drawn_to"),
    ]
    return unplayed.select(
        *_RUN_KEYS, xxhash64("row_id").alias("lot"), *thresholds, sides
    )


def _simulate_title_probabilities(
    records: DataFrame, sides: DataFrame, num_simulations: int
) -> DataFrame:
    """Estimate ``p_first`` for teams that can still catch the leader. Large runs are sharded by team."""
    max_rows = get_size_limit(records.sparkSession, MAX_WINDOW_ROWS)
    num_shards = ceil(F.sum(col("remaining") + 1) / max_rows).alias("shards")
    runs = records.groupBy(*_RUN_KEYS).agg(F.max("points").alias("lead"), num_shards)
    contenders = join_null_safe(records, runs, _RUN_KEYS).filter(
        "points + 3 * remaining >= lead"
    )
    sharded = contenders.withColumn(
        "shard", pmod(xxhash64("nomequipe"), col("shards"))
    ).join(sides, _TEAM_KEYS, "left")
    noise = np.random.default_rng(0).integers(
        _RANDOM_RANGE, size=(3, _NUM_NOISE_OFFSETS + num_simulations), dtype=np.uint32
    )

    def compute_partial_leaders(shard: pa.Table) -> pa.Table:
        max_points, tie_counts = _find_shard_leaders(shard, noise)
        repeated_keys = shard.select(_RUN_KEYS).take(np.zeros(num_simulations, int))
        return pa.table(
            [
                *repeated_keys.columns,
                np.arange(num_simulations),
                max_points,
                tie_counts,
            ],
            [*_RUN_KEYS, "trial", "best", "ties"],
        )

    def compute_shard_probabilities(shard: pa.Table, run_leaders: pa.Table) -> pa.Table:
        by_trial = run_leaders.sort_by("trial")
        max_points, tie_counts = (
            (by_trial["best"].to_numpy(), by_trial["ties"].to_numpy())
            if len(by_trial)
            else _find_shard_leaders(shard, noise)
        )
        probabilities = {
            team: (1 / tie_counts[points == max_points]).sum() / num_simulations
            for team, points in _simulate_final_points(shard, noise)
        }
        repeated_keys = shard.select(_RUN_KEYS).take(np.zeros(len(probabilities), int))
        result_columns = pa.array(probabilities.keys(), pa.string()), pa.array(
            probabilities.values(), pa.float64()
        )
        return pa.table(
            [*repeated_keys.columns, *result_columns], [*_TEAM_KEYS, "p_first"]
        )

    run_schema = "scrape_id long, league string, season string"
    multi_shard_groups = sharded.filter(col("shards") > 1).groupBy(*_RUN_KEYS, "shard")
    partial_leaders = materialize(
        multi_shard_groups.applyInArrow(
            compute_partial_leaders, f"{run_schema}, trial long, best long, ties long"
        )
    )
    leaders = rows_at_max(partial_leaders, [*_RUN_KEYS, "trial"], "best")
    leaders = leaders.groupBy(*_RUN_KEYS, "trial", "best").agg(
        F.sum("ties").alias("ties")
    )
    replicated_leaders = leaders.join(runs, _RUN_KEYS).withColumn(
        "shard", explode(sequence(lit(0), col("shards") - 1))
    )
    cogrouped = sharded.groupBy(*_RUN_KEYS, "shard").cogroup(
        materialize(replicated_leaders).groupBy(*_RUN_KEYS, "shard")
    )
    return cogrouped.applyInArrow(
        compute_shard_probabilities, f"{run_schema}, nomequipe string, p_first double"
    )


def _simulate_final_points(
    shard: pa.Table, noise: np.ndarray
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each team with its final points per simulation. A game's samples XOR three slices of the shared noise."""
    num_simulations = noise.shape[1] - _NUM_NOISE_OFFSETS
    for (team, points), sides in groupby(
        shard.sort_by("nomequipe").to_pylist(), itemgetter("nomequipe", "points")
    ):
        final_points = np.full(num_simulations, points)
        for side in filter(lambda side: side["lot"] is not None, sides):
            noise_a, noise_b, noise_c = (
                noise[
                    row, side["lot"] // _NUM_NOISE_OFFSETS**row % _NUM_NOISE_OFFSETS :
                ][:num_simulations]
                for row in range(3)
            )
            samples = noise_a ^ noise_b ^ noise_c
            home_wins = samples < side["drawn_from"]
            away_wins = samples >= side["drawn_to"]
            won, lost = (
                (home_wins, away_wins) if side["at_home"] else (away_wins, home_wins)
            )
            final_points += 2 * won.view(np.int8) + ~lost
        yield team, final_points


def _find_shard_leaders(
    shard: pa.Table, noise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard's maximum points per simulation and the number of teams tied at that maximum."""
    max_points = tie_counts = -1
    for _, points in _simulate_final_points(shard, noise):
        max_points, tie_counts = np.maximum(max_points, points), np.where(
            points > max_points, 1, tie_counts + (points == max_points)
        )
    return max_points, tie_counts
