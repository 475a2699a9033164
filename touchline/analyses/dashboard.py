"""The ten analyses of the league dashboard, with its team filter and chart series.

Facts are pre-aggregated by player or team key, so joins are one-to-one and map-side aggregation
reduces skewed keys. Team analyses then group by team name across competitions and seasons. The
remaining columns always act as tiebreakers, so every sort order is deterministic.
"""

from __future__ import annotations

import math
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_distinct, desc, lit, when

from touchline.functions.results import record
from touchline.functions.values import rounded_ratio, sum_columns, add_as_long
from touchline.operators.groups import (
    join_null_safe,
    rows_at_max,
    explode_variants,
    top_k_per_group,
)
from touchline.operators.ordering import number_rows
from touchline.runtime import materialize, materialize_all
from touchline.sources.model import Model

ALL_TEAMS = "All Teams"
PLAYER = ("nomjoueur", "position", "nationalite", "nomequipe")
AVERAGE_COLUMNS = ("moyenne_buts_marques", "moyenne_buts_concedes")
# Spark sizes tasks by compressed input, which does not account for sorting each player once per leaderboard.
_RANKED_PLAYERS_PER_TASK = 200_000


class Chart(NamedTuple):
    title: str
    label: str
    value: str


# Maps each analysis name to its French title and its chart's label and value columns.
CHARTS = {
    "top_scorers": Chart("Top 10 des meilleurs buteurs", "nomjoueur", "total_buts"),
    "most_decisive_players": Chart(
        "Joueurs les plus décisifs", "nomjoueur", "total_decisif"
    ),
    "most_disciplined_players": Chart(
        "Joueurs les plus disciplinés (moins de cartons)", "nomjoueur", "total_cartons"
    ),
    "nationalities_by_team": Chart(
        "Répartition des nationalités par équipe", "nationalite", "nombre_joueurs"
    ),
    "team_goals": Chart("Nombre total de buts par équipe", "nomequipe", "buts_marques"),
    "team_goal_averages": Chart(
        "Moyenne de buts marqués/encaissés par match",
        "nomequipe",
        "moyenne_buts_marques",
    ),
    "league_standings": Chart("Classement des équipes", "nomequipe", "points"),
    "best_defences": Chart(
        "Meilleures défenses (moins de buts concédés)", "nomequipe", "buts_concedes"
    ),
    "top_scorers_per_team": Chart(
        "Meilleurs buteurs par équipe", "nomequipe", "max_buts"
    ),
    "matches_played": Chart(
        "Nombre total de matchs joués par équipe", "nomequipe", "total_matchs"
    ),
}


def analysis_name(name_or_title: str) -> str:
    for name, chart in CHARTS.items():
        if name_or_title in (name, chart.title):
            return name
    raise ValueError(
        f"unknown analysis {name_or_title!r}; choose one of {', '.join(CHARTS)}"
    )


def get_chart_columns(name_or_title: str) -> list[Column]:
    """Return the chart label and value columns for an analysis."""
    chart = CHARTS[analysis_name(name_or_title)]
    return [
        col(chart.label).alias("chart_label"),
        col(chart.value).cast("double").alias("chart_value"),
    ]


class Dashboard:
    """Dashboard analyses over a model, optionally filtered to teams named exactly ``team``.

    The filter is applied before aggregation and limits, so top-N results are specific to that team.
    """

    def __init__(self, model: Model, team: str | None = None, top: int = 10):
        self.model = model
        self.team = None if team == ALL_TEAMS else team
        self.top = top

    def run(self, name_or_title: str) -> DataFrame:
        """Run one of the ten analyses by name or French title."""
        return getattr(self, analysis_name(name_or_title))()

    def share_inputs(self) -> Dashboard:
        """Materialize shared inputs and aggregates. Call before running multiple analyses to avoid recomputation."""
        if self.team is not None:
            self._players, self._results = materialize_all(self._players, self._results)
            self._statistics = materialize(self._statistics)
        self._player_totals, self._team_totals = materialize_all(
            self._player_totals, self._team_totals
        )
        return self

    def top_scorers(self) -> DataFrame:
        """Return the players with the most goals. Squad entries are ranked separately, even if they share a name."""
        return _sort_with_tiebreakers(
            self._player_totals.select(*PLAYER, "total_buts"), desc("total_buts")
        ).limit(self.top)

    def most_decisive_players(self) -> DataFrame:
        """Return the players with the most goals plus assists."""
        return _sort_with_tiebreakers(
            self._player_totals.select(*PLAYER, "total_decisif"), desc("total_decisif")
        ).limit(self.top)

    def most_disciplined_players(self) -> DataFrame:
        """Return the players with the fewest cards, regardless of playing time. A red card counts as one."""
        cards = self._player_totals.select(*PLAYER, "total_cartons", "jaunes", "rouges")
        return _sort_with_tiebreakers(cards, asc("total_cartons")).limit(self.top)

    def nationalities_by_team(self) -> DataFrame:
        """Count players by team and nationality, treating null nationality as its own group."""
        return _sort_with_tiebreakers(
            self._nationalities, asc("nomequipe"), desc("nombre_joueurs")
        )

    def team_goals(self) -> DataFrame:
        """Return goals scored per team, in descending order."""
        return _sort_with_tiebreakers(
            self._team_totals.select("nomequipe", "buts_marques"), desc("buts_marques")
        )

    def team_goal_averages(self) -> DataFrame:
        """Return average goals scored and conceded per match, rounded to two decimal places."""
        return _sort_with_tiebreakers(self._averages, desc("moyenne_buts_marques"))

    def league_standings(self) -> DataFrame:
        """Return wins, draws, losses and points, derived from the stored result labels rather than goals."""
        standings = self._team_totals.select(
            "nomequipe", "victoires", "nuls", "defaites", "points"
        )
        return _sort_with_tiebreakers(standings, desc("points"))

    def best_defences(self) -> DataFrame:
        """Return goals conceded per team, in ascending order."""
        return _sort_with_tiebreakers(
            self._team_totals.select("nomequipe", "buts_concedes"), asc("buts_concedes")
        )

    def top_scorers_per_team(self) -> DataFrame:
        """Return the statistics rows with the most goals per team key (not team name), including ties."""
        player_goals = self._statistics.join(self._players, "idjoueur").select(
            "idequipe", "nomjoueur", "buts", "idstats"
        )
        top_scorers = rows_at_max(player_goals, ["idequipe"], "buts").join(
            self._teams, "idequipe"
        )
        # Sort by the key last so that range partitioning can split a large group of tied rows.
        sorted_scorers = top_scorers.orderBy(
            "nomequipe", desc("buts"), "nomjoueur", "idstats"
        )
        return sorted_scorers.select(
            "nomequipe", "nomjoueur", col("buts").alias("max_buts")
        )

    def matches_played(self) -> DataFrame:
        """Count distinct matches per team, so duplicate results count once."""
        results = self._results.join(self._teams, "idequipe")
        match_counts = results.groupBy("nomequipe").agg(
            count_distinct("idmatch").alias("total_matchs")
        )
        return _sort_with_tiebreakers(match_counts, desc("total_matchs"))

    def nationality_shares(self) -> DataFrame:
        """Return each nationality's share of a team's players, for the per-team pie charts."""
        team_sizes = self._nationalities.groupBy("nomequipe").agg(
            F.sum("nombre_joueurs").alias("size")
        )
        with_team_size = join_null_safe(self._nationalities, team_sizes, ["nomequipe"])
        return with_team_size.withColumn(
            "share", col("nombre_joueurs") / col("size")
        ).drop("size")

    def goal_average_series(self) -> DataFrame:
        """Unpivot each team's two goal averages into series for a grouped bar chart."""
        return self._averages.unpivot(
            "nomequipe", list(AVERAGE_COLUMNS), "series", "chart_value"
        )

    def team_leaderboards(self) -> DataFrame:
        """Compute the three player leaderboards for every team name in one pass."""
        board_variants = explode_variants(
            {"board": lit("scorers"), "total": col("total_buts")},
            {"board": lit("decisive"), "total": col("total_decisif")},
            {"board": lit("disciplined"), "total": col("total_cartons")},
        )
        players = self._player_totals.filter(col("nomequipe").isNotNull())
        num_partitions = math.ceil(self._players.count() / _RANKED_PLAYERS_PER_TASK)
        if num_partitions > 1:
            players = players.repartition(num_partitions, "idequipe", "idjoueur")
        entries = players.select("idjoueur", *PLAYER, board_variants)
        fewest_cards = when(col("board") == "disciplined", col("total"))
        sort_order = [
            fewest_cards,
            desc("total"),
            "nomjoueur",
            "position",
            "nationalite",
            "idjoueur",
        ]
        leaders = top_k_per_group(entries, ["nomequipe", "board"], sort_order, self.top)
        return leaders.select(
            "nomequipe", "board", "place", "idjoueur", "nomjoueur", "total"
        )

    def team_options(self) -> DataFrame:
        """Return the team filter options: ``All Teams`` as option 0, then the sorted distinct team names."""
        team_names = (
            self.model["equipe"]
            .select(col("nomequipe").alias("option_name"))
            .dropna()
            .distinct()
        )
        all_teams_option = (
            team_names.sparkSession.range(1)
            .toDF("option_no")
            .withColumn("option_name", lit(ALL_TEAMS))
        )
        return all_teams_option.unionByName(
            number_rows(team_names.orderBy("option_name"), "option_no")
        )

    @cached_property
    def _teams(self) -> DataFrame:
        teams = self.model["equipe"].select("idequipe", "nomequipe")
        return (
            teams if self.team is None else teams.filter(col("nomequipe") == self.team)
        )

    @cached_property
    def _players(self) -> DataFrame:
        return self._narrow(
            self.model["joueur"].withColumnRenamed("id_equipe", "idequipe"),
            self._teams,
            "idequipe",
        )

    @cached_property
    def _statistics(self) -> DataFrame:
        return self._narrow(self.model["statistiquejoueur"], self._players, "idjoueur")

    @cached_property
    def _results(self) -> DataFrame:
        return self._narrow(self.model["resultatmatch"], self._teams, "idequipe")

    def _narrow(self, df: DataFrame, parent_df: DataFrame, join_key: str) -> DataFrame:
        return (
            df
            if self.team is None
            else join_null_safe(df, parent_df, [join_key], "left_semi")
        )

    @cached_property
    def _player_totals(self) -> DataFrame:
        totals = self._statistics.groupBy("idjoueur").agg(
            F.sum("buts").alias("total_buts"),
            F.sum(add_as_long("buts", "passesdecisives")).alias("total_decisif"),
            F.sum(add_as_long("cartonsjaunes", "cartonsrouges")).alias("total_cartons"),
            F.sum("cartonsjaunes").alias("jaunes"),
            F.sum("cartonsrouges").alias("rouges"),
        )
        return totals.join(self._players, "idjoueur").join(self._teams, "idequipe")

    @cached_property
    def _team_totals(self) -> DataFrame:
        totals_by_key = self._results.groupBy("idequipe").agg(
            F.sum("butsmarques").alias("buts_marques"),
            F.sum("butsconcedes").alias("buts_concedes"),
            count("butsmarques").alias("scored_known"),
            count("butsconcedes").alias("conceded_known"),
            *record(col("resultat")),
        )
        return (
            totals_by_key.join(self._teams, "idequipe")
            .groupBy("nomequipe")
            .agg(*sum_columns(*totals_by_key.columns[1:]))
        )

    @property
    def _averages(self) -> DataFrame:
        return self._team_totals.select(
            "nomequipe",
            rounded_ratio("buts_marques", "scored_known").alias(AVERAGE_COLUMNS[0]),
            rounded_ratio("buts_concedes", "conceded_known").alias(AVERAGE_COLUMNS[1]),
        )

    @cached_property
    def _nationalities(self) -> DataFrame:
        counts_by_key = (
            self._players.groupBy("idequipe", "nationalite")
            .count()
            .join(self._teams, "idequipe")
        )
        return counts_by_key.groupBy("nomequipe", "nationalite").agg(
            F.sum("count").alias("nombre_joueurs")
        )


def _sort_with_tiebreakers(df: DataFrame, *sort_columns: Column) -> DataFrame:
    return df.orderBy(*sort_columns, *df.columns)
