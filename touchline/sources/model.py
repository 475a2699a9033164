"""Read, filter and run SQL queries on the seven-table model."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from touchline.operators.groups import sum_by_keys
from touchline.runtime import materialize
from touchline.sources.schemas import LEAGUE_SEASON, MODEL_SCHEMAS, PRIMARY_KEYS, TEXT
from touchline.sources.store import Store
from touchline.sources.tables import read_table

# A model is any mapping from the seven table names to DataFrames.
Model = Mapping[str, DataFrame]

# Tables whose rows belong to one league season, mapped to their row count labels. In a store
# they also have ``league`` and ``season`` columns, so filtering by season needs no joins.
SEASON_TABLES = {
    "equipe": "teams",
    "joueur": "players",
    "statistiquejoueur": "statistics",
    "rencontre": "matches",
    "resultatmatch": "results",
}

# Upsert keys. Each identifies a single row, except that both results of a match are replaced together.
REVISION_KEYS = {
    table: [*LEAGUE_SEASON, PRIMARY_KEYS[table]] for table in SEASON_TABLES
}
REVISION_KEYS["resultatmatch"] = [*LEAGUE_SEASON, "idmatch"]


class LazyModel(Mapping[str, DataFrame]):
    """A model that opens each table on first access, to avoid listing the files of unused tables."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in MODEL_SCHEMAS:
            raise KeyError(table)
        return self._open_table(table)

    def __iter__(self) -> Iterator[str]:
        return iter(MODEL_SCHEMAS)

    def __len__(self) -> int:
        return len(MODEL_SCHEMAS)


def open_model(
    spark: SparkSession,
    location: str,
    competition: str | None = None,
    season: str | None = None,
) -> Model:
    """Open the model at ``location`` with its declared columns, optionally filtered by competition and season.

    The location is either a store written by a load or a folder of plain Parquet tables.
    """
    store = Store(spark, location)
    filters = {
        "league": competition,
        "nomcompetition": competition,
        "season": season,
        "annee": season,
    }
    active_filters = {
        column: value for column, value in filters.items() if value is not None
    }
    if "equipe" in store:
        model = read_stored_model(
            store, store.parts_of(competition, season) if active_filters else None
        )
    else:
        parquet_model = LazyModel(lambda table: read_table(spark, location, table))
        model = with_seasons(parquet_model) if active_filters else parquet_model

    def filter_table(table: str) -> DataFrame:
        df = model[table]
        for column, value in active_filters.items():
            if column in df.columns:
                df = df.filter(col(column) == value)
        return df.select(*MODEL_SCHEMAS[table].names)

    return LazyModel(filter_table)


def get_storage_schema(table: str) -> StructType:
    """Return a table's schema in a store, including ``league`` and ``season`` for season tables."""
    season_columns = LEAGUE_SEASON if table in SEASON_TABLES else ()
    return StructType(
        [*MODEL_SCHEMAS[table], *(StructField(name, TEXT) for name in season_columns)]
    )


def create_model(spark: SparkSession, location: str) -> Store:
    """Open the store at ``location``, creating any of the seven tables that do not exist."""
    store = Store(spark, location)
    store.create({table: get_storage_schema(table) for table in MODEL_SCHEMAS})
    return store


def read_stored_model(store: Store, parts: Collection[str] | None = None) -> Model:
    """Read the model from a store, with ``league`` and ``season`` columns on the season tables."""
    return LazyModel(
        lambda table: store.read(table, parts if table in SEASON_TABLES else None)
    )


def to_storage_format(store: Store, model: Model) -> dict[str, DataFrame]:
    """Project each table to its storage schema and add the partition column to season tables."""
    projected = {
        table: df.select(*get_storage_schema(table).names)
        for table, df in model.items()
    }
    return {
        table: store.by_season(df) if table in SEASON_TABLES else df
        for table, df in projected.items()
    }


def with_season_names(
    df: DataFrame, model: Model, competition_key: str, season_key: str
) -> DataFrame:
    """Look up ``league`` and ``season`` by two foreign key columns. Unmatched keys give nulls."""
    leagues_df = (
        model["competition"]
        .select(*MODEL_SCHEMAS["competition"].names)
        .toDF(competition_key, "league")
    )
    seasons_df = (
        model["saison"]
        .select(*MODEL_SCHEMAS["saison"].names)
        .toDF(season_key, "season")
    )
    return df.join(leagues_df, competition_key, "left").join(
        seasons_df, season_key, "left"
    )


def with_seasons(model: Model, write_teams: bool = False) -> Model:
    """Mark each row of a plain model with the league and season that its keys lead to."""
    return propagate_tags(
        model,
        LEAGUE_SEASON,
        lambda df, *keys: with_season_names(df, model, *keys),
        write_teams,
    )


def propagate_tags(
    model: Model,
    tags: Sequence[str],
    add_tags: Callable[[DataFrame, str, str], DataFrame],
    write_teams: bool = False,
) -> Model:
    """Tag teams and matches by their competition and season keys, and propagate the tag columns to child tables.

    Players and results inherit their team's tags, and statistics inherit their player's. Orphaned rows
    are kept with null tags. Four tables depend on the tagged teams, so a job that reads them all should
    set ``write_teams`` to materialize the teams once. This also forces sort-merge joins: the parents in
    such a job are full tables, which should not be broadcast however well they compress.
    """

    def tag_table(table: str) -> DataFrame:
        match table:
            case "equipe":
                teams_df = add_tags(model[table], "idcompetition", "idsaison")
                return materialize(teams_df) if write_teams else teams_df
            case "rencontre":
                return add_tags(model[table], "id_competition", "id_saison")
            case "joueur":
                parent_df = tagged_model["equipe"].select(
                    col("idequipe").alias("id_equipe"), *tags
                )
            case "resultatmatch":
                parent_df = tagged_model["equipe"].select("idequipe", *tags)
            case "statistiquejoueur":
                parent_df = tagged_model["joueur"].select("idjoueur", *tags)
            case _:
                return model[table]
        return model[table].join(
            parent_df.hint("merge") if write_teams else parent_df,
            parent_df.columns[0],
            "left",
        )

    tagged_model = LazyModel(tag_table)
    return tagged_model


def count_rows(model: Model, keys: Sequence[str], *extra_dfs: DataFrame) -> DataFrame:
    """Count teams, players, statistics, matches and results per key, along with the sums of ``extra_dfs``."""
    count_dfs = [
        model[table].select(*keys, lit(1).alias(label))
        for table, label in SEASON_TABLES.items()
    ]
    return sum_by_keys(keys, *count_dfs, *extra_dfs)


def run_sql(
    model: Model, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run an SQL query over the model's tables. Values bind to ``:name`` markers, which prevents SQL injection.

    The tables are scoped to this query and leave no temporary views in the session.
    """
    tables = {
        table: model[table]
        for table in model
        if table in statement.lower() or table == "equipe"
    }
    ctes = ", ".join(f"{table} AS (SELECT * FROM {{{table}}})" for table in tables)
    query = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return tables["equipe"].sparkSession.sql(
        f"WITH {ctes} ({query}\n)", args=dict(parameters or {}), **tables
    )
