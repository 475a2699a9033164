"""Entry points that run individual load steps on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.analyses.league_tables import compute_standings
from touchline.loading import aliases, building, cleaning
from touchline.loading.keys import FIRST_SEEN_ORDER, RowIdKeyGenerator
from touchline.operators.ordering import apply_to_ordered_groups
from touchline.runtime import broadcast_if_small, materialize
from touchline.sources.schemas import LEAGUE_SEASON, SQUAD
from touchline.sources.staged_files import read_files
from touchline.sources.store import publish
from touchline.sources.tables import (
    read_with_inferred_schema,
    read_deliveries,
    read_table,
)


def _read_files(
    spark: SparkSession, data_dir: str, kind: str, output: str | None
) -> DataFrame:
    accepted, rejected = read_files(read_deliveries(spark, data_dir), kind)
    publish("rejected_records", rejected, output)
    return accepted


def read_fixture_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all match files into one schema. Overlong records go to ``rejected_records`` at ``output``."""
    return _read_files(spark, data_dir, "matches", output)


def read_player_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all player files into one schema. Overlong records go to ``rejected_records`` at ``output``."""
    return _read_files(spark, data_dir, "players", output)


def clean_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current valid fixture rows, with dates and goals parsed."""
    return cleaning.clean_fixtures(
        read_with_inferred_schema(spark, data_dir, "fixture_rows")
    )


def clean_players(
    spark: SparkSession, data_dir: str, placeholder_stats: bool = False
) -> DataFrame:
    """Return the current valid squad rows, with the model's column names and types."""
    return cleaning.clean_players(
        read_with_inferred_schema(spark, data_dir, "player_rows"), placeholder_stats
    )


def _read_valid_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.get_valid_fixtures(
        read_with_inferred_schema(spark, data_dir, "fixture_rows")
    )


def _build_keyed_teams(fixtures: DataFrame) -> DataFrame:
    return materialize(
        RowIdKeyGenerator().assign(
            building.team_names(fixtures), "equipe", LEAGUE_SEASON
        )
    )


def load_competitions_and_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league season that has a valid fixture, with its competition and season keys."""
    teams = _build_keyed_teams(_read_valid_fixtures(spark, data_dir))
    loads = building.build_dimensions(teams, RowIdKeyGenerator(), LEAGUE_SEASON).loads
    return loads.selectExpr(
        "idcompetition",
        "league AS nomcompetition",
        "idsaison AS id_saison",
        "season AS annee",
    )


def load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams of each league season with their keys, numbered in first-seen order."""
    teams = _build_keyed_teams(_read_valid_fixtures(spark, data_dir))
    numbered = apply_to_ordered_groups(
        teams,
        LEAGUE_SEASON,
        lambda df, groups: groups.number(df, FIRST_SEEN_ORDER, "team_no"),
    )
    return numbered.select(*LEAGUE_SEASON, "nomequipe", "team_no", "idequipe")


def load_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return players and their statistics with all keys. Players with no matching team are reported at ``output``."""
    teams = _build_keyed_teams(_read_valid_fixtures(spark, data_dir))
    players = materialize(clean_players(spark, data_dir))
    team_lookup = broadcast_if_small(teams).withColumnRenamed("nomequipe", "team")
    unmatched_squads = materialize(
        players.select(*SQUAD).distinct().join(team_lookup, list(SQUAD), "left_anti")
    )
    keyed_players = building.build_players(players, teams, RowIdKeyGenerator())
    publish(
        "players_of_unknown_teams",
        players.join(broadcast_if_small(unmatched_squads), list(SQUAD), "left_semi"),
        output,
    )
    detail_cols = [*LEAGUE_SEASON, "nomequipe", "nomjoueur", "position", "nationalite"]
    return keyed_players.select(
        "row_id",
        "idjoueur",
        "idstats",
        "id_equipe",
        *detail_cols,
        *cleaning.PLAYER_MEASURES
    )


def _build_keyed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    fixtures = materialize(_read_valid_fixtures(spark, data_dir))
    return building.build_matches(
        materialize(cleaning.deduplicate_home_rows(fixtures)),
        _build_keyed_teams(fixtures),
        RowIdKeyGenerator(),
    )


def load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one keyed row per match, taken from the home team's fixture list."""
    matches = _build_keyed_matches(spark, data_dir).withColumnsRenamed(
        {"team": "home_team", "opponent": "away_team"}
    )
    detail_cols = [
        *LEAGUE_SEASON,
        "date_match",
        "heure",
        "round",
        "venue",
        "home_team",
        "away_team",
    ]
    return matches.select(
        "row_id", "idmatch_", "idteamhome", "idteam__away", *detail_cols
    )


def load_match_results(
    spark: SparkSession, data_dir: str, with_keys: bool = False
) -> DataFrame:
    """Return the home and away results of every match. ``with_keys`` adds the result, match and team keys."""
    matches = _build_keyed_matches(spark, data_dir)
    results = building.build_match_results(
        matches, RowIdKeyGenerator().home_result_key(matches["idmatch_"])
    )
    key_cols = ["idresultat", "idmatch", "idequipe"] if with_keys else []
    return results.select(
        "row_id",
        "side",
        *LEAGUE_SEASON,
        "nomequipe",
        "butsmarques",
        "butsconcedes",
        "resultat",
        *key_cols
    )


def standings_with_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings of each league season after mapping team aliases to canonical names."""
    matches = cleaning.clean_matches(read_table(spark, data_dir, "fixture_rows"))
    return compute_standings(
        aliases.canonicalize_matches(
            matches, read_table(spark, data_dir, "team_aliases")
        )
    )


def alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the team names that the alias table links, directly or transitively."""
    return aliases.alias_groups(read_table(spark, data_dir, "team_aliases"))
