"""Row-level upserts of new scrapes into stored tables, preserving existing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from touchline.analyses.matches import get_home_scores
from touchline.loading.building import (
    build_dimensions,
    build_match_results,
    build_matches,
    team_names,
)
from touchline.loading.cleaning import (
    MATCH_KEY,
    PLAYER_MEASURES,
    validate_players,
    cast_players,
)
from touchline.loading.keys import SequentialKeyGenerator
from touchline.operators.groups import (
    first_per_group,
    join_null_safe,
    newest_first,
    union_by_name,
)
from touchline.operators.key_filter import CompositeKeyFilter
from touchline.operators.ordering import number_rows
from touchline.plans.changes import TableChange, commit_changes, plan_partition_writes
from touchline.runtime import materialize, release
from touchline.sources.model import (
    REVISION_KEYS,
    Model,
    to_storage_format,
    read_stored_model,
)
from touchline.sources.schemas import LEAGUE_SEASON, SQUAD
from touchline.sources.store import Store

MATCH_TABLES = ("competition", "saison", "equipe", "rencontre", "resultatmatch")
PLAYER_TOTALS = "player_totals"

_SEASON_COLUMNS = list(LEAGUE_SEASON)
_SEASON_KEYS = ["idcompetition", "idsaison"]


def upsert_matches(store: Store, matches: DataFrame) -> DataFrame:
    """Upsert cleaned ``matches`` into the model, inserting new matches and updating changed scores.

    Existing matches keep their keys. Each inserted or updated match ends up with exactly two mirrored
    result rows, and missing competitions, seasons and teams are added. Write volume is proportional
    to those changes. Returns every match with the ``action`` taken and its resulting score.
    """
    model = read_stored_model(store)
    matches = materialize(matches)
    stored_matches = _with_scores(model["rencontre"], model)
    candidates = _with_scores(
        store.read("rencontre", store.season_parts(matches)), model
    )
    joined = _join_stored_matches(matches, _to_staged_format(candidates, model))
    is_unchanged = col("gf").eqNullSafe(col("home_goals")) & col("ga").eqNullSafe(
        col("away_goals")
    )
    action = (
        when(col("stored_id").isNull(), "insert")
        .when(is_unchanged, "same")
        .otherwise("update")
    )
    classified = materialize(joined.withColumn("action", action))

    changes = classified.filter(col("action") != "same")
    if not changes.isEmpty():
        _apply_changes(store, changes)

    merged = classified.selectExpr(
        "stored_id", "row_id", "action", "gf AS home_goals", "ga AS away_goals"
    )
    target_only = stored_matches.join(
        classified.hint("merge"), "stored_id", "left_anti"
    ).withColumn("action", lit("keep"))
    return union_by_name(
        [merged, target_only.select("stored_id", "action", "home_goals", "away_goals")]
    )


def _join_stored_matches(matches: DataFrame, stored_matches: DataFrame) -> DataFrame:
    """Left join each match to the first stored match with the same key. Rows a key filter identifies as new skip the shuffle."""
    join_keys = [*_SEASON_COLUMNS, *MATCH_KEY]
    deduped = materialize(first_per_group(stored_matches, join_keys, "stored_id"))
    key_filter = CompositeKeyFilter(deduped.select(*join_keys))
    return union_by_name(
        [
            key_filter.refused(matches),
            join_null_safe(
                key_filter.admitted(matches), deduped.hint("merge"), join_keys, "left"
            ),
        ]
    )


def _with_scores(stored_matches: DataFrame, model: Model) -> DataFrame:
    joined = stored_matches.join(
        get_home_scores(model).hint("merge"), ["idmatch_", "idteamhome"], "left"
    )
    return joined.withColumnRenamed("idmatch_", "stored_id")


def _to_staged_format(matches: DataFrame, model: Model) -> DataFrame:
    """Add team names to stored matches and rename the date column to match the staging schema."""
    names = model["equipe"].select("idequipe", "nomequipe").hint("merge")
    with_home_team = matches.withColumnRenamed("date_match", "match_date").join(
        names.toDF("idteamhome", "team"), "idteamhome"
    )
    with_teams = with_home_team.join(
        names.toDF("idteam__away", "opponent"), "idteam__away"
    )
    return with_teams.select(
        "stored_id",
        *_SEASON_COLUMNS,
        *MATCH_KEY,
        "idteamhome",
        "idteam__away",
        "home_goals",
        "away_goals",
    )


def _apply_changes(store: Store, changes: DataFrame) -> None:
    model = read_stored_model(store)
    key_generator = SequentialKeyGenerator.for_store(store)
    inserts = changes.filter(col("action") == "insert").drop(
        "idteamhome", "idteam__away"
    )
    updates = changes.filter(col("action") == "update")

    teams, new_rows = _resolve_team_keys(inserts, model, key_generator)
    new_rows["rencontre"] = build_matches(inserts, teams, key_generator)
    upserts = union_by_name(
        [new_rows["rencontre"], updates.withColumnRenamed("stored_id", "idmatch_")]
    )
    scores = upserts.select(
        "row_id",
        *_SEASON_COLUMNS,
        "idmatch_",
        "idteamhome",
        "idteam__away",
        "gf",
        "ga",
        "result",
    )
    home_result_id = col("turn") * 2 - 1 + key_generator.highest["resultatmatch"]
    new_rows["resultatmatch"] = build_match_results(
        number_rows(scores.orderBy("row_id"), "turn"), home_result_id
    )

    updated_ids = updates.select(col("stored_id").alias("idmatch"))
    stale_results = model["resultatmatch"].join(updated_ids, "idmatch", "left_semi")
    stale_keys = {
        "resultatmatch": materialize(
            stale_results.select(*REVISION_KEYS["resultatmatch"]).distinct()
        )
    }
    partitions = store.season_parts(
        changes.select(*_SEASON_COLUMNS).union(
            stale_keys["resultatmatch"].select(*_SEASON_COLUMNS)
        )
    )
    partitions = plan_partition_writes(
        store, partitions, store.read("rencontre", partitions), changes
    )
    new_rows = to_storage_format(store, new_rows)
    season_tables = [table for table in new_rows if table in REVISION_KEYS]
    table_changes = {
        table: TableChange(
            REVISION_KEYS[table], new_rows.pop(table), stale_keys.get(table)
        )
        for table in season_tables
    }
    commit_changes(
        store,
        table_changes,
        partitions,
        append=new_rows,
        progress=key_generator.note(store),
    )


def _resolve_team_keys(
    inserts: DataFrame, model: Model, key_generator: SequentialKeyGenerator
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the teams of the new matches with their surrogate keys, and the dimension rows to insert.

    A season that already exists reuses the keys of its first load.
    """
    names = materialize(team_names(inserts))
    dimensions = build_dimensions(names, key_generator, LEAGUE_SEASON, model)
    stored_loads = (
        model["equipe"]
        .groupBy(*_SEASON_COLUMNS)
        .agg(F.min(struct(*_SEASON_KEYS)).alias("first_load"))
    )
    loads = dimensions.loads.join(stored_loads, _SEASON_COLUMNS, "left")
    season_ids = loads.select(
        *_SEASON_COLUMNS,
        *(coalesce(f"first_load.{key}", key).alias(key) for key in _SEASON_KEYS),
    )
    existing_teams = (
        model["equipe"]
        .groupBy(*_SEASON_KEYS, "nomequipe")
        .agg(F.min("idequipe").alias("idequipe"))
    )
    incoming_teams = materialize(
        join_null_safe(names, season_ids, _SEASON_COLUMNS).join(
            existing_teams, [*_SEASON_KEYS, "nomequipe"], "left"
        )
    )
    new_teams = key_generator.assign(
        incoming_teams.filter(col("idequipe").isNull()).drop("idequipe"),
        "equipe",
        _SEASON_COLUMNS,
    )
    teams = incoming_teams.filter(col("idequipe").isNotNull()).unionByName(new_teams)
    return teams, {
        "competition": dimensions.competition,
        "saison": dimensions.saison,
        "equipe": new_teams,
    }


def upsert_player_stats(store: Store, player_rows: DataFrame) -> None:
    """Upsert a batch of player rows into ``player_totals``, keyed by league, season, team and player name.

    For each key, the first row of the latest scrape is kept, whether it is incoming or already stored, so
    batches can arrive late, out of order or more than once. Players missing from a later scrape are retained.
    Only the players in the batch are written.
    """
    key_cols = [*SQUAD, "player"]
    players = cast_players(
        validate_players(player_rows), [*key_cols, "row_id", "scraped_at"]
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        return first_per_group(df, key_cols, newest_first("scraped_at"), "row_id")

    batch = materialize(
        get_latest_records(
            players.select(*key_cols, "row_id", "scraped_at", *PLAYER_MEASURES)
        )
    )
    store.size_for(player_rows)
    stored = store.read_like(
        PLAYER_TOTALS, batch, store.season_parts(batch), on=key_cols
    )
    merged = store.by_season(get_latest_records(batch.unionByName(stored)))
    store.commit(append={PLAYER_TOTALS: merged}, keys={PLAYER_TOTALS: key_cols})
    release(batch)
    store.compact()
