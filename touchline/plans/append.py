"""Append each scrape as a separate load, so the model retains point-in-time history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.loading.building import ValidatedRows, build_model
from touchline.loading.cleaning import newest_scrape
from touchline.loading.keys import SequentialKeyGenerator
from touchline.operators.groups import filter_by_keys
from touchline.operators.ordering import number_rows
from touchline.plans.load import QUARANTINE
from touchline.runtime import materialize
from touchline.sources.model import count_rows, to_storage_format
from touchline.sources.named_tables import commit_model
from touchline.sources.schemas import LEAGUE_SEASON
from touchline.sources.store import Store

RUN_KEY = ["scrape_id", *LEAGUE_SEASON]
FINISHED_RUNS = "finished_runs"


def get_pending_runs(
    store: Store, fixture_rows: DataFrame, player_rows: DataFrame
) -> DataFrame:
    """Return the staged runs that the store has not recorded as finished."""
    return _exclude_finished_runs(
        store,
        fixture_rows.select(*RUN_KEY).union(player_rows.select(*RUN_KEY)).distinct(),
    )


def _exclude_finished_runs(store: Store, runs: DataFrame) -> DataFrame:
    return (
        runs.join(store.read(FINISHED_RUNS), RUN_KEY, "left_anti")
        if FINISHED_RUNS in store
        else runs
    )


def filter_by_runs(runs: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Filter each staged table to the given runs. The range predicate on ``scrape_id`` enables row group skipping."""
    scrape_id = col("scrape_id")
    in_range = (
        scrape_id.between(*runs.agg(F.min(scrape_id), F.max(scrape_id)).first())
        | scrape_id.isNull()
    )
    return [filter_by_keys(df.filter(in_range), runs.select(*RUN_KEY)) for df in tables]


def append_runs(
    store: Store,
    fixture_rows: DataFrame,
    player_rows: DataFrame,
    stop_after: int | None = None,
    backlog: DataFrame | None = None,
) -> None:
    """Append the pending runs in order, with new sequential keys. Call again to resume.

    ``stop_after`` limits the number of runs, so a backlog can be processed in batches. Pass an earlier
    result of ``get_pending_runs`` as ``backlog`` to avoid rescanning the staged rows for runs.
    Each run is atomic: its rows and its ``finished_runs`` entry are written in the same commit, so
    even if the job fails, a run is either fully stored and recorded, or not stored at all.
    """
    pending = (
        get_pending_runs(store, fixture_rows, player_rows)
        if backlog is None
        else _exclude_finished_runs(store, backlog)
    )
    runs = materialize(pending)
    if stop_after is not None:
        runs = materialize(
            number_rows(runs.orderBy(*RUN_KEY), "turn")
            .filter(col("turn") <= stop_after)
            .drop("turn")
        )
    if FINISHED_RUNS in store and runs.isEmpty():
        return

    batch_dfs = [
        newest_scrape(df, RUN_KEY)
        for df in filter_by_runs(runs, fixture_rows, player_rows)
    ]
    staged = ValidatedRows.of(*batch_dfs, RUN_KEY)
    store.size_for(fixture_rows, player_rows)
    key_generator = SequentialKeyGenerator.for_store(store)
    model = build_model(staged, key_generator)
    teams_by_run = model["equipe"].groupBy(*RUN_KEY)
    team_id_ranges = teams_by_run.agg(
        F.min("idequipe").alias("first_team_id"),
        F.max("idequipe").alias("last_team_id"),
    )
    finished_runs = (
        count_rows(model, RUN_KEY, runs)
        .select(*RUN_KEY, "teams", "players", "matches")
        .join(team_id_ranges, RUN_KEY, "left")
    )
    audit_tables = {
        QUARANTINE: store.by_season(staged.quarantine()),
        FINISHED_RUNS: finished_runs,
    }
    commit_model(
        store,
        append={**to_storage_format(store, model), **audit_tables},
        progress=key_generator.note(store),
    )
