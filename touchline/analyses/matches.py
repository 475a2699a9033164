"""Match-level reports: the match sheet, head-to-head records and goal totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    greatest,
    grouping_id,
    least,
    lit,
    min_by,
    when,
)

from touchline.functions.values import sum_columns, add_as_long
from touchline.sources.model import Model, run_sql, with_season_names

MATCH_SHEET_SQL = """
WITH scores AS (
    SELECT idmatch, idequipe,
           min_by(butsmarques, idresultat) AS home_goals,
           min_by(butsconcedes, idresultat) AS away_goals
    FROM resultatmatch
    GROUP BY idmatch, idequipe
)
SELECT m.idmatch_, c.nomcompetition, s.annee, m.date_match, m.heure, m.round,
       home.nomequipe AS home_team, away.nomequipe AS away_team, home_goals, away_goals
FROM rencontre m
LEFT JOIN scores ON scores.idmatch = m.idmatch_ AND scores.idequipe = m.idteamhome
LEFT JOIN equipe home ON home.idequipe = m.idteamhome
LEFT JOIN equipe away ON away.idequipe = m.idteam__away
LEFT JOIN competition c ON c.idcompetition = m.id_competition
LEFT JOIN saison s ON s.id_saison = m.id_saison
WHERE :team IS NULL OR :team IN (home.nomequipe, away.nomequipe)
"""


def match_sheet(model: Model, team: str | None = None) -> DataFrame:
    """Return matches with names and scores, optionally filtered by team. Unmatched foreign keys yield nulls."""
    return run_sql(model, MATCH_SHEET_SQL, {"team": team})


def get_home_scores(model: Model) -> DataFrame:
    """Return ``home_goals`` and ``away_goals`` with the match join keys ``idmatch_`` and ``idteamhome``.

    Home and away result rows may conflict or be duplicated, so the home team's first row is used.
    """
    by_match_team = model["resultatmatch"].groupBy(
        col("idmatch").alias("idmatch_"), col("idequipe").alias("idteamhome")
    )
    return by_match_team.agg(
        min_by("butsmarques", "idresultat").alias("home_goals"),
        min_by("butsconcedes", "idresultat").alias("away_goals"),
    )


def scored_games(model: Model) -> DataFrame:
    """Return matches that have two distinct teams and a non-null score."""
    valid_matches = model["rencontre"].filter(col("idteamhome") != col("idteam__away"))
    return valid_matches.join(
        get_home_scores(model).dropna(subset=["home_goals", "away_goals"]),
        ["idmatch_", "idteamhome"],
    )


def get_games_with_team_names(model: Model) -> DataFrame:
    """Return scored games with ``home_team`` and ``away_team`` names that are non-null and differ."""
    team_names = model["equipe"].select("idequipe", "nomequipe")
    with_home_team = scored_games(model).join(
        team_names.toDF("idteamhome", "home_team"), "idteamhome"
    )
    with_both_teams = with_home_team.join(
        team_names.toDF("idteam__away", "away_team"), "idteam__away"
    )
    return with_both_teams.filter(col("home_team") != col("away_team"))


def head_to_head(model: Model) -> DataFrame:
    """Compute the all-time record for every pair of clubs that have met, deriving results from goals."""
    a_is_home = col("home_team") < col("away_team")
    goals_a = when(a_is_home, col("home_goals")).otherwise(col("away_goals"))
    goals_b = when(a_is_home, col("away_goals")).otherwise(col("home_goals"))
    pair_keys = [
        least("home_team", "away_team").alias("team_a"),
        greatest("home_team", "away_team").alias("team_b"),
    ]
    by_team_pair = get_games_with_team_names(model).groupBy(*pair_keys)
    return by_team_pair.agg(
        count("*").alias("meetings"),
        count_if(goals_a > goals_b).alias("wins_a"),
        count_if(goals_a == goals_b).alias("draws"),
        count_if(goals_a < goals_b).alias("wins_b"),
        F.sum(goals_a).alias("goals_a"),
        F.sum(goals_b).alias("goals_b"),
        F.max("date_match").alias("last_meeting"),
    )


def goals_rollup(model: Model) -> DataFrame:
    """Compute goals per game and the share of home wins by competition and season, with all subtotals.

    Games are pre-aggregated by competition and season key to keep the name joins and the cube small.
    """
    by_league_season = scored_games(model).groupBy("id_competition", "id_saison")
    totals_by_key = by_league_season.agg(
        count("*").alias("games"),
        F.sum(add_as_long("home_goals", "away_goals")).alias("goals"),
        count_if(col("home_goals") > col("away_goals")).alias("home_wins"),
    )
    cube = with_season_names(totals_by_key, model, "id_competition", "id_saison").cube(
        "league", "season"
    )
    grain_labels = lit(["competition_season", "competition", "season", "all"])
    totals = cube.agg(
        get(grain_labels, grouping_id().cast("int")).alias("grain"),
        *sum_columns("games", "goals", "home_wins"),
    )
    return totals.select(
        "grain",
        col("league").alias("nomcompetition"),
        col("season").alias("annee"),
        "games",
        "goals",
        (col("goals") / col("games")).alias("goals_per_game"),
        (col("home_wins") / col("games")).alias("home_win_share"),
    )
