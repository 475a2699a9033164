"""League tables by season, matchweek and venue, plus standings computed directly from staged matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    regexp_extract,
    try_divide,
    when,
)

from touchline.functions.results import (
    opponent_result_label,
    points,
    record,
    result_label,
)
from touchline.functions.values import coalesce_zero, sum_columns
from touchline.operators.groups import join_null_safe, explode_variants, with_rank
from touchline.runtime import materialize
from touchline.sources.model import Model
from touchline.sources.schemas import LEAGUE_SEASON

# These keys identify a league table: the teams from a single load of a single season.
LEAGUE_SEASON_KEYS = ["idcompetition", "idsaison"]


def compute_standings(matches: DataFrame) -> DataFrame:
    """Compute standings per league season from one row per match: home ``team``, ``opponent`` and ``result``."""
    team_results = explode_variants(
        {"nomequipe": col("team"), "resultat": result_label(col("result"))},
        {
            "nomequipe": col("opponent"),
            "resultat": opponent_result_label(col("result")),
        },
    )
    return (
        matches.select(*LEAGUE_SEASON, team_results)
        .groupBy(*LEAGUE_SEASON, "nomequipe")
        .agg(*record(col("resultat")))
    )


def standings_by_season(model: Model) -> DataFrame:
    """Return sorted standings per league season. The model's team table must have league and season columns."""
    team_records = (
        model["resultatmatch"].groupBy("idequipe").agg(*record(col("resultat")))
    )
    standings = (
        model["equipe"]
        .select("idequipe", *LEAGUE_SEASON, "nomequipe")
        .join(team_records, "idequipe")
    )
    return standings.drop("idequipe").orderBy(
        *LEAGUE_SEASON, desc("points"), "nomequipe"
    )


def season_league_tables(model: Model) -> DataFrame:
    """Build a full league table for every stored competition and season. Teams tied on points share a rank."""
    results_by_team = model["resultatmatch"].groupBy("idequipe")
    totals = results_by_team.agg(
        count("*").alias("played"),
        F.sum(coalesce_zero("butsmarques")).alias("goals_for"),
        F.sum(coalesce_zero("butsconcedes")).alias("goals_against"),
        F.sum(points(col("resultat"))).alias("points"),
    )
    ranked = with_rank(
        materialize(totals.join(model["equipe"], "idequipe")),
        LEAGUE_SEASON_KEYS,
        "points",
    )
    seasons = model["saison"].withColumnRenamed("id_saison", "idsaison")
    standings = ranked.join(model["competition"], "idcompetition").join(
        seasons, "idsaison"
    )
    return standings.select(
        "idequipe",
        "nomcompetition",
        "annee",
        "nomequipe",
        "played",
        "goals_for",
        "goals_against",
        (col("goals_for") - col("goals_against")).alias("goal_difference"),
        "points",
        "place",
    )


def standings_by_matchweek(model: Model) -> DataFrame:
    """Compute each team's cumulative points and rank after every matchweek, including weeks it did not play.

    Matchweek numbers have at most three digits, which bounds each calendar array and window partition.
    """
    matchweek = regexp_extract("round", r"^Matchweek ([0-9]{1,3})\z", 1)
    league_matches = model["rencontre"].filter(matchweek != "")
    match_weeks = league_matches.select(
        col("idmatch_").alias("idmatch"), matchweek.cast("int").alias("matchweek")
    )
    by_team_week = (
        model["resultatmatch"]
        .join(match_weeks, "idmatch")
        .groupBy("idequipe", "matchweek")
    )
    totals = by_team_week.agg(
        count("*").alias("played"), F.sum(points(col("resultat"))).alias("points")
    )
    weekly_totals = materialize(
        totals.join(
            model["equipe"].select("idequipe", *LEAGUE_SEASON_KEYS).dropna(), "idequipe"
        )
    )

    calendars = weekly_totals.groupBy(*LEAGUE_SEASON_KEYS).agg(
        collect_set("matchweek").alias("calendar")
    )
    team_calendars = join_null_safe(
        weekly_totals.select("idequipe", *LEAGUE_SEASON_KEYS).distinct(),
        calendars,
        LEAGUE_SEASON_KEYS,
    )
    week_spine = team_calendars.select(
        "idequipe",
        *LEAGUE_SEASON_KEYS,
        explode("calendar").alias("matchweek"),
        lit(True).alias("listed"),
    )
    # The default RANGE frame includes all rows of the same matchweek, so each spine row includes that week's results.
    cumulative_window = Window.partitionBy("idequipe").orderBy("matchweek")
    running_totals = week_spine.unionByName(
        weekly_totals, allowMissingColumns=True
    ).withColumns(
        {
            name: coalesce_zero(F.sum(name).over(cumulative_window))
            for name in ("played", "points")
        }
    )
    ranked = with_rank(
        materialize(running_totals.filter("listed")),
        [*LEAGUE_SEASON_KEYS, "matchweek"],
        "points",
    )
    return ranked.select("idequipe", "matchweek", "played", "points", "place")


def home_away_split(model: Model) -> DataFrame:
    """Return home and away games, points and goals per team name, with the share of points won at home."""
    matches = model["rencontre"].select(
        col("idmatch_").alias("idmatch"), "idteamhome", "idteam__away"
    )
    team_id = col("idequipe")
    team_venue = when(team_id == col("idteamhome"), "home").when(
        team_id == col("idteam__away"), "away"
    )
    measures = {
        "played": lit(1),
        "points": points(col("resultat")),
        "goals": coalesce_zero("butsmarques"),
    }
    aggregations = {
        f"{venue}_{name}": F.sum(when(team_venue == venue, value).otherwise(0))
        for venue in ("home", "away")
        for name, value in measures.items()
    }
    results = (
        model["resultatmatch"].join(matches, "idmatch").filter(team_venue.isNotNull())
    )
    totals_by_key = results.groupBy("idequipe").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    totals_by_name = (
        totals_by_key.join(model["equipe"], "idequipe")
        .groupBy("nomequipe")
        .agg(*sum_columns(*aggregations))
    )
    total_points = col("home_points") + col("away_points")
    return totals_by_name.withColumn(
        "home_point_share", try_divide("home_points", total_points)
    )
