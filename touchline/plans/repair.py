"""Deduplicate seasons and clubs that are stored more than once and inflate a model's totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from touchline.operators.groups import join_null_safe, sum_by_keys
from touchline.plans.load import import_model
from touchline.quality.duplicates import same_clubs
from touchline.runtime import materialize, materialize_all
from touchline.sources.model import (
    SEASON_TABLES,
    Model,
    count_rows,
    to_storage_format,
    propagate_tags,
    with_season_names,
)
from touchline.sources.named_tables import commit_model
from touchline.sources.schemas import LEAGUE_SEASON
from touchline.sources.store import Store

_LOAD_KEYS = ["load_competition", "load_season"]


def remove_repeated_loads(model: Model, target: Store) -> DataFrame:
    """Write ``model`` to ``target``, keeping only the latest load per competition name and season label.

    The latest load is the one with the highest keys. Retained rows keep their keys and values, including
    rows that belong to no load. Returns every load with its original row counts and a ``kept`` flag.
    """
    load_ids = (
        model["equipe"].select("idcompetition", "idsaison").toDF(*_LOAD_KEYS).distinct()
    )
    named_loads = with_season_names(load_ids, model, *_LOAD_KEYS).dropna()
    latest = named_loads.groupBy(*LEAGUE_SEASON).agg(
        F.max(struct(*_LOAD_KEYS)).alias("latest")
    )
    flagged = join_null_safe(named_loads, latest, LEAGUE_SEASON).withColumn(
        "kept", struct(*_LOAD_KEYS) == col("latest")
    )
    loads = materialize(flagged.drop("latest"))

    def tag_with_load(
        df: DataFrame, competition_id_col: str, season_id_col: str
    ) -> DataFrame:
        keyed = df.withColumns(
            dict(zip(_LOAD_KEYS, (col(competition_id_col), col(season_id_col))))
        )
        return with_season_names(keyed, model, *_LOAD_KEYS).join(
            loads.select(*_LOAD_KEYS, "kept"), _LOAD_KEYS, "left"
        )

    propagated = propagate_tags(
        model, [*_LOAD_KEYS, *LEAGUE_SEASON, "kept"], tag_with_load
    )
    tagged_tables = dict(
        zip(
            SEASON_TABLES,
            materialize_all(*(propagated[table] for table in SEASON_TABLES)),
        )
    )
    repaired = {
        table: df.filter(~col("kept").eqNullSafe(False))
        for table, df in tagged_tables.items()
    }
    commit_model(target, replace=to_storage_format(target, {**model, **repaired}))

    column_mapping = dict(
        zip(
            [*_LOAD_KEYS, *LEAGUE_SEASON],
            ["idcompetition", "idsaison", "nomcompetition", "annee"],
        )
    )
    report = loads.join(count_rows(tagged_tables, _LOAD_KEYS), _LOAD_KEYS)
    return report.select(
        *column_mapping, "kept", *SEASON_TABLES.values()
    ).withColumnsRenamed(column_mapping)


def merge_duplicate_teams(model: Model, aliases: DataFrame, target: Store) -> DataFrame:
    """Write ``model`` to ``target``, merging each club's duplicate teams into its first team.

    For a player listed under several merged teams, the first team's record is kept. Matches duplicated by
    the merge are deduplicated. Deletes cascade to statistics and results; all other rows keep their keys.
    Returns each remaining team with its number of source ``teams`` and the row counts written for it.
    """
    team_mapping = materialize(same_clubs(model, aliases))

    def remap_team_keys(table: str, *columns: str) -> DataFrame:
        df = model[table].withColumns(
            {"original": col(columns[0]), "merged": lit(False)}
        )
        for column in columns:
            updates = {
                column: coalesce("target", column),
                "merged": col("merged") | col("target").isNotNull(),
            }
            df = (
                df.join(team_mapping.toDF(column, "target"), column, "left")
                .withColumns(updates)
                .drop("target")
            )
        return df

    def find_duplicates(
        df: DataFrame, key_cols: list[str], order_col: str
    ) -> DataFrame:
        min_per_key = (
            df.filter("merged").groupBy(*key_cols).agg(F.min(order_col).alias("first"))
        )
        return join_null_safe(df.filter("merged"), min_per_key, key_cols).filter(
            col(order_col) != col("first")
        )

    players = remap_team_keys("joueur", "id_equipe")
    matches = remap_team_keys("rencontre", "idteamhome", "idteam__away")
    duplicate_player_ids, duplicate_match_ids = materialize_all(
        find_duplicates(
            players.dropna(subset="nomjoueur"), ["id_equipe", "nomjoueur"], "original"
        ).select("idjoueur"),
        find_duplicates(
            matches, ["idteamhome", "idteam__away", "date_match", "round"], "idmatch_"
        ).select("idmatch_"),
    )
    results = remap_team_keys("resultatmatch", "idequipe")
    repaired = {
        "equipe": model["equipe"].join(
            team_mapping.filter("idequipe <> target"), "idequipe", "left_anti"
        ),
        "joueur": players.join(duplicate_player_ids, "idjoueur", "left_anti"),
        "statistiquejoueur": model["statistiquejoueur"].join(
            duplicate_player_ids, "idjoueur", "left_anti"
        ),
        "rencontre": matches.join(duplicate_match_ids, "idmatch_", "left_anti"),
        "resultatmatch": results.join(
            duplicate_match_ids.toDF("idmatch"), "idmatch", "left_anti"
        ),
    }
    import_model(target, {**model, **repaired})
    return _count_rows_by_team(target, team_mapping)


def _count_rows_by_team(store: Store, team_mapping: DataFrame) -> DataFrame:
    def to_unit_counts(df: DataFrame, team_col: str, count_col: str) -> DataFrame:
        return df.select(col(team_col).alias("idequipe"), lit(1).alias(count_col))

    teams = store.read("equipe")
    players = store.read("joueur")
    totals = sum_by_keys(
        ["idequipe"],
        to_unit_counts(teams, "idequipe", "teams"),
        to_unit_counts(team_mapping.filter("idequipe <> target"), "target", "teams"),
        to_unit_counts(players, "id_equipe", "players"),
        to_unit_counts(
            players.join(store.read("statistiquejoueur"), "idjoueur"),
            "id_equipe",
            "statistics",
        ),
        to_unit_counts(store.read("rencontre"), "idteamhome", "home_matches"),
        to_unit_counts(store.read("resultatmatch"), "idequipe", "results"),
    )
    return teams.select("idequipe", "nomequipe").join(totals, "idequipe")
