"""Load staged rows into a stored model, overwriting whole league seasons."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from touchline.loading.aliases import apply_aliases
from touchline.loading.building import ValidatedRows, build_model
from touchline.loading.cleaning import REJECT_REASONS, newest_scrape
from touchline.loading.date_layouts import parse_match_dates
from touchline.loading.keys import SequentialKeyGenerator, RowIdKeyGenerator
from touchline.operators.groups import union_by_name
from touchline.plans.changes import TableChange, commit_changes, plan_partition_writes
from touchline.quality.integrity import require_integrity
from touchline.runtime import materialize, materialize_all, short_lived_tables
from touchline.sources.model import (
    REVISION_KEYS,
    SEASON_TABLES,
    Model,
    count_rows,
    to_storage_format,
    read_stored_model,
    with_seasons,
)
from touchline.sources.named_tables import commit_model
from touchline.sources.schemas import LEAGUE_SEASON
from touchline.sources.store import Store, Tables

QUARANTINE = "quarantine"
OnFault = Literal["quarantine", "skip_season", "fail"]

# Other reports are overwritten by season. The quarantine also receives appends, so it needs a row-level key.
_REPORT_KEYS = {QUARANTINE: (*LEAGUE_SEASON, "source_table", "row_id")}


class InvalidRowsError(ValueError):
    """Raised when a strict load finds invalid source rows. Nothing is written."""


def validate_latest_scrapes(
    fixture_rows: DataFrame,
    player_rows: DataFrame,
    aliases: DataFrame | None = None,
    date_layouts: Sequence[str] | None = None,
) -> ValidatedRows:
    """Validate each team's latest scrape, discarding older ones.

    ``aliases`` are applied first, so a club scraped under two spellings is deduplicated to one page.
    Dates are parsed as yyyy-MM-dd, unless ``date_layouts`` lists candidate formats to infer from per scrape.
    """
    if date_layouts is not None:
        fixture_rows = parse_match_dates(fixture_rows, ["scrape_id"], date_layouts).rows
    if aliases is not None:
        fixture_rows, player_rows = materialize_all(
            apply_aliases(fixture_rows, aliases, ["team", "opponent"]),
            apply_aliases(player_rows, aliases, ["team"]),
        )
    return ValidatedRows.of(newest_scrape(fixture_rows), newest_scrape(player_rows))


def load_model(
    store: Store,
    staged: ValidatedRows,
    on_fault: OnFault = "quarantine",
    placeholder_stats: bool = False,
    reports: Tables | None = None,
) -> None:
    """Write the staged league seasons in a single commit, overwriting their existing rows.

    Rows that cannot be loaded go to the ``quarantine`` table with a reason. In addition,
    ``on_fault`` controls whether an invalid row is only quarantined, skips its season, or fails the load.
    ``reports`` are additional tables to commit with the model. Like the quarantine, reports with
    league and season columns retain their rows for other seasons.

    If the load replaces every stored season, keys are reset, so a rerun produces identical tables.
    """
    store.size_for(staged.fixtures, staged.players)
    reports = {QUARANTINE: staged.quarantine(), **(reports or {})}
    error_counts = count_invalid_rows(reports[QUARANTINE])
    if on_fault == "skip_season":
        reports["rejected_seasons"] = materialize(error_counts)
        staged = staged.without(reports["rejected_seasons"])
    elif on_fault == "fail":
        if error := error_counts.first():
            raise InvalidRowsError(
                f"{error.league} {error.season}: {error.rows} rows with {error.reason}"
            )
    elif on_fault != "quarantine":
        raise ValueError(f"unknown way to handle faults: {on_fault!r}")

    stored_seasons = union_by_name(
        store.read(table).select(*LEAGUE_SEASON) for table in SEASON_TABLES
    ).distinct()
    if stored_seasons.join(staged.loads(), list(LEAGUE_SEASON), "left_anti").isEmpty():
        model = to_storage_format(
            store,
            build_model(
                staged, RowIdKeyGenerator(), placeholder_stats=placeholder_stats
            ),
        )
        tables = {
            **model,
            **_merge_stored_reports(
                store, reports, _get_incoming_seasons(staged, reports)
            ),
        }
        commit_model(
            store,
            replace=tables,
            verify=lambda written: require_integrity(read_stored_model(written)),
        )
    else:
        _replace_seasons(store, staged, placeholder_stats, reports)


def count_invalid_rows(quarantine: DataFrame) -> DataFrame:
    """Count the invalid ``rows`` per league season and reason."""
    invalid_rows = quarantine.filter(col("reason").isin(*REJECT_REASONS))
    return invalid_rows.groupBy(*LEAGUE_SEASON, "reason").agg(count("*").alias("rows"))


def import_model(store: Store, model: Model) -> None:
    """Copy plain model tables into a store, row for row, so that they can be updated by season."""
    store.size_for(*model.values())
    with short_lived_tables(store.spark):
        enriched = with_seasons(model, write_teams=True)
        commit_model(
            store,
            replace=to_storage_format(
                store, {table: enriched[table] for table in model}
            ),
        )


def reload_seasons(store: Store, staged: ValidatedRows) -> DataFrame:
    """Replace or add the staged league seasons, keep all other rows, and return the row counts per season.

    Write volume is proportional to those seasons, regardless of the store's size. Existing keys are never reused.
    """
    teams_before = store.read("equipe").select(
        *LEAGUE_SEASON, lit(1).alias("teams_before")
    )
    _replace_seasons(store, staged, False, {QUARANTINE: staged.quarantine()})
    teams_loaded = staged.teams.select(*LEAGUE_SEASON, lit(1).alias("teams_loaded"))
    counts = count_rows(
        read_stored_model(store), LEAGUE_SEASON, teams_before, teams_loaded
    )
    origin = (
        when(col("teams_loaded") == 0, "kept")
        .when(col("teams_before") > 0, "replaced")
        .otherwise("added")
    )
    seasons = counts.filter(col("teams") > 0).dropna(subset=list(LEAGUE_SEASON))
    season_cols = [col("league").alias("nomcompetition"), col("season").alias("annee")]
    return seasons.select(*season_cols, origin.alias("origin"), *SEASON_TABLES.values())


def _replace_seasons(
    store: Store, staged: ValidatedRows, placeholder_stats: bool, reports: Tables
) -> None:
    stored_model = read_stored_model(store)
    key_generator = SequentialKeyGenerator.for_store(store)
    new_model = build_model(staged, key_generator, stored_model, placeholder_stats)
    dimensions = {
        table: stored_model[table].unionByName(new_model[table])
        for table in new_model
        if table not in SEASON_TABLES
    }
    require_integrity({**new_model, **dimensions})

    loaded_seasons, incoming_seasons = materialize_all(
        staged.loads(), _get_incoming_seasons(staged, reports)
    )
    inserts = to_storage_format(store, new_model)
    changes = {
        table: TableChange(REVISION_KEYS[table], inserts.pop(table), loaded_seasons)
        for table in SEASON_TABLES
    }
    for name, report in reports.items():
        if _has_season_columns(report):
            changes[name] = TableChange(
                _REPORT_KEYS.get(name, LEAGUE_SEASON), report, incoming_seasons
            )
    summaries = {
        name: report for name, report in reports.items() if name not in changes
    }
    parts = store.season_parts(incoming_seasons)
    stored_rows = union_by_name(
        store.read(table, parts).select(*LEAGUE_SEASON)
        for table in ("joueur", "resultatmatch")
    )
    changed_rows = union_by_name(
        [
            stored_rows.join(loaded_seasons, list(LEAGUE_SEASON), "left_semi"),
            staged.fixtures,
            staged.players,
        ]
    )
    commit_changes(
        store,
        changes,
        plan_partition_writes(store, parts, stored_rows, changed_rows),
        inserts,
        summaries,
        key_generator.note(store),
    )


def _has_season_columns(report: DataFrame) -> bool:
    return set(LEAGUE_SEASON) <= set(report.columns)


def _get_incoming_seasons(staged: ValidatedRows, reports: Tables) -> DataFrame:
    """Return every league season in the staged rows or reports, including those with only invalid rows."""
    report_seasons = [
        report.select(*LEAGUE_SEASON)
        for report in reports.values()
        if _has_season_columns(report)
    ]
    return union_by_name([staged.loads(), *report_seasons]).distinct()


def _merge_stored_reports(
    store: Store, reports: Tables, incoming_seasons: DataFrame
) -> Tables:
    """Merge each per-season report with its stored rows for seasons outside ``incoming_seasons``."""

    def merge_report(name: str, report: DataFrame) -> DataFrame:
        if name in store:
            report = union_by_name(
                [
                    report,
                    store.read(name).join(
                        incoming_seasons, list(LEAGUE_SEASON), "left_anti"
                    ),
                ]
            )
        return store.by_season(report)

    return {
        name: merge_report(name, report) if _has_season_columns(report) else report
        for name, report in reports.items()
    }


def count_rows_by_season(store: Store) -> DataFrame:
    """Return the row counts of the five season tables and the total goals for each stored league season."""
    goals = store.read("resultatmatch").select(
        *LEAGUE_SEASON, col("butsmarques").alias("goals")
    )
    return count_rows(read_stored_model(store), LEAGUE_SEASON, goals)


def load_all_or_nothing(store: Store, staged: ValidatedRows) -> DataFrame:
    """Load only the seasons with no invalid rows, and return the load status of every staged season.

    The store's ``rejected_seasons`` table records why each of the others was rejected.
    """
    load_model(store, staged, on_fault="skip_season")
    incoming_dfs = [
        df.select(*LEAGUE_SEASON, lit(1).alias("offered"))
        for df in (staged.fixtures, staged.players)
    ]
    errors = store.read("rejected_seasons").select(
        *LEAGUE_SEASON, col("rows").alias("errors")
    )
    counts = count_rows(
        read_stored_model(store), LEAGUE_SEASON, errors, *incoming_dfs
    ).filter(col("offered") > 0)
    status = when(col("errors") == 0, "loaded").otherwise("rejected")
    return counts.select(
        *LEAGUE_SEASON, status.alias("status"), "errors", "teams", "players", "matches"
    )
