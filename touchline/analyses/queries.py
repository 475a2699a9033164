"""Entry points that run each analysis or report on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.analyses import careers, form, league_tables, matches, staged
from touchline.analyses.dashboard import Dashboard
from touchline.sources.model import open_model
from touchline.sources.tables import read_table


def top_scorers(
    spark: SparkSession, data_dir: str, team: str | None = None
) -> DataFrame:
    """Return the ten players with the most goals."""
    return Dashboard(open_model(spark, data_dir), team).top_scorers()


def most_decisive_players(
    spark: SparkSession, data_dir: str, team: str | None = None
) -> DataFrame:
    """Return the ten players with the most goals plus assists."""
    return Dashboard(open_model(spark, data_dir), team).most_decisive_players()


def most_disciplined_players(
    spark: SparkSession, data_dir: str, team: str | None = None
) -> DataFrame:
    """Return the ten players with the fewest cards."""
    return Dashboard(open_model(spark, data_dir), team).most_disciplined_players()


def nationalities_by_team(
    spark: SparkSession, data_dir: str, team: str | None = None
) -> DataFrame:
    """Count players by team and nationality."""
    return Dashboard(open_model(spark, data_dir), team).nationalities_by_team()


def team_goals(
    spark: SparkSession, data_dir: str, team: str | None = None
) -> DataFrame:
    """Rank teams by goals scored."""
    return Dashboard(open_model(spark, data_dir), team).team_goals()


def team_goal_averages(
    spark: SparkSession, data_dir: str, team: str | None = None
) -> DataFrame:
    """Return each team's average goals scored and conceded per match."""
    return Dashboard(open_model(spark, data_dir), team).team_goal_averages()


def league_standings(
    spark: SparkSession, data_dir: str, team: str | None = None
) -> DataFrame:
    """Rank teams by points, with their wins, draws and losses."""
    return Dashboard(open_model(spark, data_dir), team).league_standings()


def best_defences(
    spark: SparkSession, data_dir: str, team: str | None = None
) -> DataFrame:
    """Rank teams by fewest goals conceded."""
    return Dashboard(open_model(spark, data_dir), team).best_defences()


def top_scorers_per_team(
    spark: SparkSession, data_dir: str, team: str | None = None
) -> DataFrame:
    """Return each team's top scorer, including ties."""
    return Dashboard(open_model(spark, data_dir), team).top_scorers_per_team()


def matches_played(
    spark: SparkSession, data_dir: str, team: str | None = None
) -> DataFrame:
    """Rank teams by number of matches played."""
    return Dashboard(open_model(spark, data_dir), team).matches_played()


def team_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top ten players for goals, goals plus assists, and discipline."""
    return Dashboard(open_model(spark, data_dir)).team_leaderboards()


def team_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered options for the team filter."""
    return Dashboard(open_model(spark, data_dir)).team_options()


def nationality_shares(
    spark: SparkSession, data_dir: str, team: str | None = None
) -> DataFrame:
    """Return nationality shares for each team's pie chart."""
    return Dashboard(open_model(spark, data_dir), team).nationality_shares()


def goal_average_series(
    spark: SparkSession, data_dir: str, team: str | None = None
) -> DataFrame:
    """Return the series for the goal average bar chart, with two rows per team."""
    return Dashboard(open_model(spark, data_dir), team).goal_average_series()


def match_sheet(
    spark: SparkSession,
    data_dir: str,
    competition: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Return all matches with foreign keys resolved to names, using Spark SQL on the model."""
    return matches.match_sheet(open_model(spark, data_dir, competition, season))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time head-to-head wins, draws and goals for each pair of clubs."""
    return matches.head_to_head(open_model(spark, data_dir))


def goals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring and home win rates by competition, by season, by both and overall."""
    return matches.goals_rollup(open_model(spark, data_dir))


def season_league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final league table for each competition and season."""
    return league_tables.season_league_tables(open_model(spark, data_dir))


def standings_by_matchweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league standings after each matchweek."""
    return league_tables.standings_by_matchweek(open_model(spark, data_dir))


def home_away_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home and away records."""
    return league_tables.home_away_split(open_model(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's recent form and rest days before each match."""
    return form.team_form(open_model(spark, data_dir))


def longest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning, unbeaten and clean-sheet streaks."""
    return form.longest_streaks(open_model(spark, data_dir))


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's career totals for seasons, clubs, goals and appearances."""
    return careers.player_careers(open_model(spark, data_dir))


def player_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player transfers between clubs per season."""
    return careers.player_moves(open_model(spark, data_dir))


def expected_goals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's actual goals with its expected goals (xG)."""
    return staged.expected_goals_table(read_table(spark, data_dir, "fixture_rows"))


def per_90_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league season's top ten regular players by goals plus assists per 90 minutes."""
    return staged.per_90_leaders(read_table(spark, data_dir, "player_rows"))


def squad_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize player counts, ages, minutes and cards by squad and position."""
    return staged.squad_profile(read_table(spark, data_dir, "player_rows"))
