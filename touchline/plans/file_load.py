"""Load CSV files, either delivered by a supplier or staged by a scrape, into a stored model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchline.extraction.visits import LINK_KEY_COLUMNS
from touchline.functions.values import coalesce_zero
from touchline.loading.building import ValidatedRows
from touchline.loading.cleaning import (
    PLACEHOLDER_STATS,
    PLAYER_MEASURES,
    PARSED_DATE,
    accepted,
    is_home,
)
from touchline.loading.date_layouts import ParsedDates, parse_match_dates
from touchline.operators.groups import join_null_safe, sum_by_keys
from touchline.operators.ordering import assign_sparse_ids
from touchline.plans.load import OnFault, load_model
from touchline.plans.scrape import read_staging
from touchline.quality.profiles import missing_columns, null_profile
from touchline.runtime import run_concurrently, materialize, short_lived_tables
from touchline.sources.csv_folder import read_csv_folder
from touchline.sources.csv_output import CsvStore
from touchline.sources.model import create_model
from touchline.sources.schemas import HEADERS_BY_KIND, LEAGUE_SEASON, Headers
from touchline.sources.staged_files import (
    WHOLE_FILE_ID,
    map_to_staged_columns,
    deduplicate_files,
    parse_records,
    rejected_records,
)
from touchline.sources.store import Store

DATE_LAYOUTS = "date_layouts"
MATCH_SOURCES = "match_sources"

_MATCH_NATURAL_KEY = [*LEAGUE_SEASON, "home_team", "away_team", "date_match", "round"]


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    model_path: str,
    on_fault: OnFault = "quarantine",
    league: str | None = None,
    season: str | None = None,
    headers: Headers = HEADERS_BY_KIND,
    as_scraped: bool = False,
    date_layouts: Sequence[str] | None = None,
) -> Store:
    """Load the CSV files in ``folder`` into the model at ``model_path``.

    The folder contains either scrape output, whose rows include their league and season, or
    ``<league>/<season>/*.csv``. An explicit ``league`` or ``season`` replaces that directory level.
    ``headers`` maps staged columns to their CSV headers; for ``as_scraped`` see ``read_staging``.
    Dates are parsed as yyyy-MM-dd, unless ``date_layouts`` lists candidate formats to infer from per file.
    """
    staging = CsvStore(spark, folder)
    if any(kind in staging for kind in HEADERS_BY_KIND):
        if (league, season) != (None, None):
            raise ValueError(
                f"{folder} holds a scrape, whose lines name their own league and season"
            )
        return load_staging(
            staging, model_path, on_fault, headers, as_scraped, date_layouts
        )
    with short_lived_tables(spark):
        deliveries = read_csv_folder(spark, folder, league, season)
        return load_deliveries(deliveries, model_path, on_fault, headers, date_layouts)


def load_staging(
    staging: CsvStore,
    model_path: str,
    on_fault: OnFault = "quarantine",
    headers: Headers = HEADERS_BY_KIND,
    as_scraped: bool = False,
    date_layouts: Sequence[str] | None = None,
) -> Store:
    """Load a scrape's two staging tables into the model at ``model_path``, along with their ``null_profile``.

    With ``date_layouts``, one date format is inferred for all teams of a league page and reported in ``date_layouts``.
    """
    spark = staging.spark
    staging_dfs = {
        kind: read_staging(staging, kind, headers, as_scraped)
        for kind in HEADERS_BY_KIND
    }

    def add_missing_columns(kind: str, defaults: dict[str, str]) -> DataFrame:
        missing = [
            name
            for name in HEADERS_BY_KIND[kind]
            if name not in staging_dfs[kind].columns
        ]
        return staging_dfs[kind].withColumns(
            {name: lit(defaults.get(name)).cast("string") for name in missing}
        )

    def assign_row_ids(kind: str) -> DataFrame:
        numbered = assign_sparse_ids(
            add_missing_columns(kind, PLACEHOLDER_STATS),
            LINK_KEY_COLUMNS,
            "row_idx",
            "row_id",
        )
        return numbered.select(
            "row_id", "page_id", *LEAGUE_SEASON, *HEADERS_BY_KIND[kind]
        )

    profile = null_profile(
        {
            kind: add_missing_columns(kind, {}).select(*columns)
            for kind, columns in HEADERS_BY_KIND.items()
        }
    )
    store = create_model(spark, model_path)
    with short_lived_tables(spark):
        fixtures, players = run_concurrently(
            spark, assign_row_ids, ["matches", "players"]
        )
        reports = {"null_profile": profile}
        if date_layouts is not None:
            fixtures, reports[DATE_LAYOUTS] = parse_match_dates(
                fixtures, ["page_id", *LEAGUE_SEASON], date_layouts
            )
        load_model(
            store, ValidatedRows.of(fixtures, players), on_fault, reports=reports
        )
    return store


def load_deliveries(
    deliveries: DataFrame,
    model_path: str,
    on_fault: OnFault = "quarantine",
    headers: Headers = HEADERS_BY_KIND,
    date_layouts: Sequence[str] | None = None,
) -> Store:
    """Deduplicate a table of delivered files and load them into the model at ``model_path``.

    In addition to the model and its quarantine, this writes ``null_profile``, ``missing_columns``,
    ``rejected_records`` and ``files``, which maps a season's ``file_id`` to its file name.

    With ``date_layouts``, each match file is parsed with the format that fits most of its dates. This also
    writes ``date_layouts`` (the format inferred per file) and ``match_sources`` (the source record of
    each match), so the affected matches can be traced if a file's format is inferred incorrectly.
    """
    spark = deliveries.sparkSession
    store = create_model(spark, model_path)
    with short_lived_tables(spark):
        files = deduplicate_files(deliveries)
        records = materialize(parse_records(files, headers))
        numbered = assign_sparse_ids(records, ["file_id"], "record_no", "row_id")
        fixtures, players = (
            map_to_staged_columns(numbered, kind, PLACEHOLDER_STATS, "row_id")
            for kind in HEADERS_BY_KIND
        )
        raw_dfs = {
            kind: map_to_staged_columns(records, kind).select(*columns)
            for kind, columns in HEADERS_BY_KIND.items()
        }
        reports = {
            "files": deliveries.drop("content").dropDuplicates(["file_id"]),
            "null_profile": null_profile(raw_dfs),
            "missing_columns": missing_columns(files, headers),
            "rejected_records": rejected_records(records),
        }
        if date_layouts is None:
            staged = ValidatedRows.of(fixtures, players)
        else:
            fixtures, reports[DATE_LAYOUTS] = parse_file_dates(
                fixtures, deliveries, date_layouts
            )
            staged = ValidatedRows.of(fixtures, players)
            reports[MATCH_SOURCES] = _match_sources(staged)
        load_model(store, staged, on_fault, reports=reports)
    return store


def parse_file_dates(
    fixtures: DataFrame, deliveries: DataFrame, date_layouts: Sequence[str]
) -> ParsedDates:
    """Parse dates with one inferred format per delivered match file. Chunks of a large file are evaluated together."""
    match_files = deliveries.filter(col("kind") == "matches")
    file_key = ["file_id", *LEAGUE_SEASON]
    if WHOLE_FILE_ID not in match_files.columns:
        return parse_match_dates(fixtures, file_key, date_layouts, match_files)
    chunks = materialize(match_files.select(*file_key, WHOLE_FILE_ID))
    parsed, layouts = parse_match_dates(
        fixtures.join(chunks, file_key),
        [WHOLE_FILE_ID, *LEAGUE_SEASON],
        date_layouts,
        chunks,
    )
    return ParsedDates(
        parsed.drop(WHOLE_FILE_ID), layouts.withColumnRenamed(WHOLE_FILE_ID, "file_id")
    )


def _match_sources(staged: ValidatedRows) -> DataFrame:
    home_rows = accepted(staged.fixtures).filter(is_home())
    renamed = home_rows.withColumnsRenamed(
        {"team": "home_team", "opponent": "away_team", PARSED_DATE: "date_match"}
    )
    return renamed.select(*_MATCH_NATURAL_KEY, "file_id", "record_no", "date_layout")


def read_matches_with_source(store: Store) -> DataFrame:
    """Return every stored match with its team names, its source file and that file's date format."""
    team_names = store.read("equipe").select("idequipe", "nomequipe")
    with_home_team = store.read("rencontre").join(
        team_names.toDF("idteamhome", "home_team"), "idteamhome"
    )
    matches = with_home_team.join(
        team_names.toDF("idteam__away", "away_team"), "idteam__away"
    ).select(*_MATCH_NATURAL_KEY)
    return join_null_safe(
        matches, store.read(MATCH_SOURCES), _MATCH_NATURAL_KEY, "left"
    ).drop("record_no")


def read_stored_players(store: Store) -> DataFrame:
    """Return every stored player with their statistics, their team and that team's result count."""
    result_counts = store.read("resultatmatch").groupBy("idequipe").count()
    teams = (
        store.read("equipe")
        .join(result_counts, "idequipe", "left")
        .withColumnRenamed("idequipe", "id_equipe")
    )
    players = (
        store.read("joueur")
        .join(store.read("statistiquejoueur"), "idjoueur")
        .drop(*LEAGUE_SEASON)
    )
    team_cols = [
        *LEAGUE_SEASON,
        "nomequipe",
        coalesce_zero("count").alias("team_results"),
    ]
    return players.join(teams, "id_equipe").select(
        *team_cols, "nomjoueur", "position", "nationalite", *PLAYER_MEASURES
    )


def summarize_teams(store: Store) -> DataFrame:
    """Return the match count, player count and summed player statistics for each stored team."""
    stat_cols = ["buts", "nbmatchesplayed", "cartonsjaunes"]
    players = store.read("joueur").select(
        "idjoueur", col("id_equipe").alias("idequipe")
    )
    totals = sum_by_keys(
        ["idequipe"],
        store.read("resultatmatch").select("idequipe", lit(1).alias("matches")),
        players.select("idequipe", lit(1).alias("players")),
        store.read("statistiquejoueur")
        .join(players, "idjoueur")
        .select("idequipe", *stat_cols),
    )
    teams = store.read("equipe").join(totals, "idequipe", "left")
    return teams.select(
        *LEAGUE_SEASON,
        "nomequipe",
        *(coalesce_zero(name).alias(name) for name in totals.columns[1:]),
    )
