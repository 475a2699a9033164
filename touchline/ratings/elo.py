"""Elo ratings of clubs, carried from season to season within a competition.

Games must be processed in date order, but clubs that are not connected by games are independent.
The work is therefore partitioned by connected component rather than by competition, which may be huge.
A component too large for one task is processed in date batches, each of which splits into smaller components.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, signum, split, unix_date

from touchline.analyses.matches import get_games_with_team_names
from touchline.operators.components import split_by_component
from touchline.operators.groups import explode_variants, sum_by_keys
from touchline.runtime import (
    MAX_COMPONENT_EDGES,
    materialize,
    release,
    short_lived_tables,
    get_size_limit,
)
from touchline.sources.model import Model

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INITIAL_RATING = 1500.0
K_FACTOR = 20

# A club has so few opponents over this many dates that even a huge division usually splits into smaller components.
_DATES_PER_BLOCK = 16


def elo_ratings(model: Model) -> DataFrame:
    """Compute each club's game count and final rating. All games on a date use the ratings from before that date."""
    home, away = (
        concat_ws(":", "id_competition", f"{side}_team").alias(side)
        for side in ("home", "away")
    )
    score = (signum(col("home_goals").cast("long") - col("away_goals")) + 1) / 2
    games = get_games_with_team_names(model).dropna(
        subset=["date_match", "id_competition"]
    )
    by_day_and_pair = games.groupBy(unix_date("date_match").alias("day"), home, away)
    pairings = materialize(
        by_day_and_pair.agg(count("*").alias("games"), F.sum(score).alias("score"))
    )

    bundled, oversized = split_by_component(pairings, "home", "away")
    ratings = _changes(
        bundled.withColumns({"home_rating": lit(0.0), "away_rating": lit(0.0)})
    )
    if oversized is not None:
        ratings = ratings.unionByName(
            _update_ratings(ratings.limit(0), oversized, _DATES_PER_BLOCK)
        )
    # Elo updates depend only on rating differences, so ratings start at 0 and are offset here.
    ratings = ratings.withColumn("rating", col("rating") + INITIAL_RATING)
    key_parts = split("club", ":", 2)
    return ratings.select(
        key_parts[0].cast("long").alias("id_competition"),
        key_parts[1].alias("nomequipe"),
        "games",
        "rating",
    )


def _compute_home_rating_delta(games, score, home_rating, away_rating):
    """Return the rating points the home club gains and the away club loses. Accepts NumPy arrays or Spark columns."""
    return K_FACTOR * (score - games / (1 + 10 ** ((away_rating - home_rating) / 400)))


def _changes(bundled: DataFrame) -> DataFrame:
    """Compute each club's game count and rating delta. Rows must hold both clubs' ratings at the start of the batch."""
    return bundled.groupBy("bundle").applyInPandas(
        _compute_ratings_in_task, "club string, games long, rating double"
    )


def _compute_ratings_in_task(pairings: pd.DataFrame) -> pd.DataFrame:
    pairings = pairings.sort_values(["day", "home", "away"])
    codes, clubs = pd.factorize(pd.concat([pairings["home"], pairings["away"]]))
    home, away = np.split(codes, 2)
    day, games, score = (
        pairings[name].to_numpy() for name in ("day", "games", "score")
    )
    initial_ratings = np.empty(len(clubs))
    initial_ratings[home], initial_ratings[away] = (
        pairings["home_rating"],
        pairings["away_rating"],
    )
    ratings = initial_ratings.copy()
    for day_idx in np.split(np.arange(len(day)), np.flatnonzero(np.diff(day)) + 1):
        delta = _compute_home_rating_delta(
            games[day_idx],
            score[day_idx],
            ratings[home[day_idx]],
            ratings[away[day_idx]],
        )
        np.add.at(ratings, home[day_idx], delta)
        np.add.at(ratings, away[day_idx], -delta)
    game_counts = np.bincount(codes, np.tile(games, 2)).astype(np.int64)
    return pd.DataFrame(
        {"club": clubs, "games": game_counts, "rating": ratings - initial_ratings}
    )


def _update_ratings(
    ratings: DataFrame, pairings: DataFrame, least_dates: int
) -> DataFrame:
    """Apply the pairings to the ratings in date batches. Each batch releases the previous ratings table."""
    spark = pairings.sparkSession
    max_edges = get_size_limit(spark, MAX_COMPONENT_EDGES)
    # Sort by day so that each batch's filter can skip the other batches' row groups.
    sorted_pairings = materialize(pairings.orderBy("day", "home", "away"))
    for days in _blocks(
        sorted(sorted_pairings.groupBy("day").count().collect()), max_edges, least_dates
    ):
        batch = sorted_pairings.where(col("day").between(days[0], days[-1]))
        prev_ratings = ratings
        with short_lived_tables(spark) as keep:
            if len(days) == 1:
                deltas = _compute_daily_deltas(_with_ratings(batch, prev_ratings))
            else:
                bundled, oversized = split_by_component(batch, "home", "away")
                deltas = materialize(_changes(_with_ratings(bundled, prev_ratings)))
                ratings = (
                    prev_ratings
                    if oversized is None
                    else _update_ratings(prev_ratings, oversized, least_dates=1)
                )
            ratings = keep(sum_by_keys(["club"], ratings, deltas))
        release(prev_ratings)
    release(sorted_pairings)
    return ratings


def _blocks(
    daily_counts: list[tuple[int, int]], max_edges: int, least_dates: int
) -> Iterator[list[int]]:
    """Yield batches of consecutive days sized to fit one task, splitting only after at least ``least_dates`` days."""
    days, batch_size = [], 0
    for day, num_pairings in daily_counts:
        if len(days) >= least_dates and batch_size + num_pairings > max_edges:
            yield days
            days, batch_size = [], 0
        days.append(day)
        batch_size += num_pairings
    yield days


def _with_ratings(pairings: DataFrame, ratings: DataFrame) -> DataFrame:
    for side in ("home", "away"):
        pairings = pairings.join(
            ratings.select("club", "rating").toDF(side, f"{side}_rating"), side, "left"
        )
    return pairings.fillna(0.0, ["home_rating", "away_rating"])


def _compute_daily_deltas(pairings: DataFrame) -> DataFrame:
    delta = _compute_home_rating_delta(
        *map(col, ("games", "score", "home_rating", "away_rating"))
    )
    sides = (
        {"club": col(side), "rating": delta * sign}
        for side, sign in (("home", 1), ("away", -1))
    )
    return pairings.select("games", explode_variants(*sides))
