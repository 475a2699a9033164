"""Reports on staged metrics that are not loaded into the model: expected goals, minutes and ages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    desc,
    explode_outer,
    median,
    split,
    transform,
    trim,
    when,
)

from touchline.functions.values import to_count, to_number, to_integer, add_as_long
from touchline.loading.cleaning import get_latest_players, newest_scrape
from touchline.operators.groups import top_k_per_group
from touchline.sources.schemas import LEAGUE_SEASON, SQUAD

MIN_REGULAR_MINUTES = 450


def get_regular_players(players_df: DataFrame) -> DataFrame:
    """Return the latest records of players with enough minutes for meaningful rates, with stats cast to integers."""
    typed_df = get_latest_players(players_df).withColumns(
        {name: to_count(name) for name in ("mins", "gls", "ast", "crdy")}
    )
    return typed_df.filter(col("mins") >= MIN_REGULAR_MINUTES)


def per_90(count: Column) -> Column:
    return count * 90.0 / col("mins")


def per_90_leaders(players_df: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the top regular players in each league season, ranked by goals plus assists per 90 minutes."""
    rates_df = get_regular_players(players_df).withColumn(
        "per_90", per_90(add_as_long("gls", "ast"))
    )
    leaders_df = top_k_per_group(
        rates_df, LEAGUE_SEASON, [desc("per_90"), desc("mins"), "row_id"], top_k
    )
    return leaders_df.select(
        *LEAGUE_SEASON, "place", "row_id", "team", "player", "mins", "per_90"
    )


def expected_goals_table(fixtures_df: DataFrame) -> DataFrame:
    """Aggregate goals, expected goals and possession per team, over games with non-null gf, ga, xg and xga."""
    metrics = {
        "gf": to_integer("gf"),
        "ga": to_integer("ga"),
        "xg": to_number("xg"),
        "xga": to_number("xga"),
    }
    games_df = (
        newest_scrape(fixtures_df)
        .withColumns(metrics)
        .dropna(subset=["team", *metrics])
    )
    return games_df.groupBy(*SQUAD).agg(
        F.count("*").alias("games"),
        F.sum("gf").alias("goals_for"),
        F.sum("ga").alias("goals_against"),
        F.sum("xg").alias("xg_for"),
        F.sum("xga").alias("xg_against"),
        when(F.sum("xg") > 0, F.sum("gf") / F.sum("xg")).alias("finishing"),
        avg(to_number("poss")).alias("mean_possession"),
    )


def squad_profile(players_df: DataFrame) -> DataFrame:
    """Aggregate squad size, age, minutes and cards by position. A player counts under each listed position.

    Spark's exact median keeps a count per distinct age, so its state does not grow with the squad.
    """
    positions = transform(split("pos", ","), lambda position: trim(position))
    valid_players_df = (
        get_latest_players(players_df)
        .withColumn("age", to_number("age"))
        .dropna(subset=["age"])
    )
    exploded_df = valid_players_df.withColumn(
        "position", explode_outer(array_distinct(array_remove(positions, "")))
    )
    return exploded_df.groupBy(*SQUAD, "position").agg(
        F.count("*").alias("players"),
        avg("age").alias("mean_age"),
        median("age").alias("median_age"),
        F.sum(to_count("mins")).alias("mins"),
        F.sum(to_count("crdy") + to_count("crdr")).alias("cards"),
    )
