"""End-to-end job entry points that run on the tables in a data directory.

Each job writes to ``output`` (by default a new directory under ``spark.checkpoint.dir``) and returns
the written rows or a summary report. The input data directory is never modified.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from touchline.analyses.dashboard import ALL_TEAMS, Dashboard
from touchline.extraction import visits
from touchline.loading.building import ValidatedRows
from touchline.loading.cleaning import clean_matches
from touchline.plans import (
    append,
    chain,
    export,
    file_load,
    integrity_repair,
    load,
    repair,
    scrape,
    upsert,
)
from touchline.quality.profiles import profile_published_columns
from touchline.runtime import materialize, release, new_scratch_path, short_lived_tables
from touchline.sources.csv_output import CsvStore
from touchline.sources.model import SEASON_TABLES, create_model, open_model
from touchline.sources.named_tables import publish_model
from touchline.sources.schemas import LEAGUE_SEASON
from touchline.sources.store import Store, publish
from touchline.sources.tables import (
    read_with_inferred_schema,
    read_deliveries,
    read_pages,
    read_table,
)


def _read_team_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.parse_team_pages(read_pages(spark, data_dir))


def _read_staged_rows(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_with_inferred_schema(spark, data_dir, name)
        for name in ("fixture_rows", "player_rows")
    ]


def _validate_staged_rows(spark: SparkSession, data_dir: str) -> ValidatedRows:
    return load.validate_latest_scrapes(*_read_staged_rows(spark, data_dir))


def _create_model_store(spark: SparkSession, output: str | None) -> Store:
    return create_model(spark, output or new_scratch_path(spark, "model"))


def scrape_players_to_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the squads of all linked teams as CSV and return one row per table cell."""
    squads = materialize(_read_team_visits(spark, data_dir).drop("fixtures"))
    scrape.write_staging(
        squads,
        CsvStore(spark, output or new_scratch_path(spark, "staging")),
        ["players"],
    )
    return visits.explode_player_cells(squads).drop("index", "repeat")


def scrape_fixtures_to_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the league fixtures of all linked teams as CSV and return them."""
    fixture_lists = materialize(_read_team_visits(spark, data_dir).drop("squad"))
    scrape.write_staging(
        fixture_lists,
        CsvStore(spark, output or new_scratch_path(spark, "staging")),
        ["matches"],
    )
    return visits.explode_fixtures(fixture_lists).drop(
        *visits.LINK_KEY_COLUMNS, "row_idx"
    )


def extraction_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the extraction status of each followed team link. Page errors and overall totals are also written."""
    reports = Store(spark, output or new_scratch_path(spark, "reports"))
    scrape.write_report(_read_team_visits(spark, data_dir), reports)
    return reports.read("extraction_report").drop("season", "url", "error")


def pages_to_standings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline (scrape, stage, load, export) and return the standings."""
    return chain.run_standings_pipeline(
        read_pages(spark, data_dir), output or new_scratch_path(spark, "chain")
    )


def load_staged_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered CSV files into a model and return a summary per team."""
    deliveries = read_deliveries(spark, data_dir)
    return file_load.summarize_teams(
        file_load.load_deliveries(
            deliveries, output or new_scratch_path(spark, "model")
        )
    )


def load_scraped_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the scraped pages as CSV, load a model from those files only, and return its players."""
    output = output or new_scratch_path(spark, "scrape")
    scrape.scrape_to_staging(read_pages(spark, data_dir), f"{output}/staging")
    return file_load.read_stored_players(
        file_load.load_staging(CsvStore(spark, f"{output}/staging"), f"{output}/model")
    )


def load_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the invalid rows of the latest scrapes and return their IDs and rejection reasons."""
    with short_lived_tables(spark):
        quarantined = publish(
            load.QUARANTINE, _validate_staged_rows(spark, data_dir).quarantine(), output
        )
    return quarantined.select("source_table", "row_id", *LEAGUE_SEASON, "reason")


def load_league_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    on_fault: load.OnFault = "quarantine",
    placeholder_stats: bool = False,
) -> DataFrame:
    """Load all staged league seasons into a model and return row counts per league season."""
    store = _create_model_store(spark, output)
    with short_lived_tables(spark):
        load.load_model(
            store, _validate_staged_rows(spark, data_dir), on_fault, placeholder_stats
        )
    return load.count_rows_by_season(store)


def load_with_aliases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the staged seasons, resolving team aliases to avoid duplicate clubs, and return row counts."""
    store = _create_model_store(spark, output)
    aliases = read_table(spark, data_dir, "team_aliases")
    with short_lived_tables(spark):
        load.load_model(
            store,
            load.validate_latest_scrapes(*_read_staged_rows(spark, data_dir), aliases),
        )
    return load.count_rows_by_season(store)


def load_all_or_nothing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load only the league seasons with no invalid rows and return the load status of every season."""
    with short_lived_tables(spark) as keep:
        return keep(
            load.load_all_or_nothing(
                _create_model_store(spark, output),
                _validate_staged_rows(spark, data_dir),
            )
        )


def reload_seasons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the stored model, overwrite the staged seasons in the copy, and return a summary of the result."""
    store = _create_model_store(spark, output)
    load.import_model(store, open_model(spark, data_dir))
    with short_lived_tables(spark) as keep:
        return keep(load.reload_seasons(store, _validate_staged_rows(spark, data_dir)))


def publish_model_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish a copy of the stored model to the catalog and return its column profiles before and after a reload."""
    store = _create_model_store(spark, output)
    namespace = namespace or f"model_{uuid.uuid4().hex}"
    load.import_model(store, open_model(spark, data_dir))
    publish_model(spark, store.location, namespace)
    with short_lived_tables(spark) as keep:
        baseline = materialize(
            profile_published_columns(spark, namespace).select(
                lit("stored").alias("stage"), "*"
            )
        )
        load.reload_seasons(store, _validate_staged_rows(spark, data_dir))
        return keep(
            baseline.union(
                profile_published_columns(spark, namespace, SEASON_TABLES).select(
                    lit("reloaded"), "*"
                )
            )
        )


def resume_append_loads(
    spark: SparkSession, data_dir: str, output: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Append each new scrape as a separate load, in batches that resume from the run log, and return the log."""
    staged = _read_staged_rows(spark, data_dir)
    store = _create_model_store(spark, output)
    backlog = materialize(append.get_pending_runs(store, *staged))
    pending_count = backlog.count()
    for batches_left in range(num_batches, 0, -1):
        store = create_model(spark, store.location)
        batch_size = pending_count // batches_left
        with short_lived_tables(spark):
            append.append_runs(
                store,
                *staged,
                stop_after=batch_size if batches_left > 1 else None,
                backlog=backlog,
            )
        pending_count -= batch_size
    release(backlog)
    return store.read(append.FINISHED_RUNS)


def upsert_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the staged matches into a copy of the stored teams and matches, and return the action per match."""
    store = _create_model_store(spark, output)
    model = open_model(spark, data_dir)
    load.import_model(store, {table: model[table] for table in upsert.MATCH_TABLES})
    with short_lived_tables(spark) as keep:
        return keep(
            upsert.upsert_matches(
                store,
                clean_matches(
                    read_with_inferred_schema(spark, data_dir, "fixture_rows")
                ),
            )
        )


def upsert_player_stats(
    spark: SparkSession, data_dir: str, output: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Upsert all scrapes into the player totals table, batched by scrape ID, and return the table."""
    store = Store(spark, output or new_scratch_path(spark, "player-totals"))
    player_rows = read_table(spark, data_dir, "player_rows")
    for batch_id in range(num_batches):
        upsert.upsert_player_stats(
            store,
            player_rows.filter(
                pmod(xxhash64("scrape_id"), lit(num_batches)) == batch_id
            ),
        )
    return store.read(upsert.PLAYER_TOTALS)


def remove_repeated_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored model without its superseded loads and return every load with its ``kept`` flag."""
    return repair.remove_repeated_loads(
        open_model(spark, data_dir), _create_model_store(spark, output)
    )


def merge_duplicate_teams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored model with each club's name variants merged into one team, and return row counts per team."""
    model = open_model(spark, data_dir)
    aliases = read_table(spark, data_dir, "team_aliases")
    with short_lived_tables(spark) as keep:
        return keep(
            repair.merge_duplicate_teams(
                model, aliases, _create_model_store(spark, output)
            )
        )


def repair_model_integrity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored model without orphaned rows or invalid result labels, and return the rows removed or changed."""
    with short_lived_tables(spark) as keep:
        return keep(
            integrity_repair.repair_integrity(
                open_model(spark, data_dir), _create_model_store(spark, output)
            )
        )


def dashboard_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ten analyses for all teams as CSV and return their chart series."""
    return team_dashboard(spark, data_dir, output, ALL_TEAMS)


def team_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    team: str = "St Orrin's",
) -> DataFrame:
    """Export the ten analyses for one team as CSV and return their chart series."""
    exports = CsvStore(spark, output or new_scratch_path(spark, "exports"))
    return export.export_dashboard(
        Dashboard(open_model(spark, data_dir), team), exports
    )
