"""Build the seven model tables from validated rows, for all leagues and seasons at once.

A *load* is the set of rows that share one team table, usually a league season. ``load_keys``
lists the columns that identify it. Team tables grow with the input but compress so well that
Spark would underestimate their size, so they are joined with a sort-merge hint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from touchline.functions.results import opponent_result_label, result_label
from touchline.loading.cleaning import (
    MATCH_KEY,
    PARSED_DATE,
    accepted,
    is_home,
    validate_fixtures,
    validate_players,
    cast_fixtures,
    cast_players,
)
from touchline.loading.keys import KeyGenerator
from touchline.operators.groups import (
    join_null_safe,
    find_duplicate_candidates,
    filter_by_keys,
    explode_variants,
    union_by_name,
)
from touchline.operators.key_filter import CompositeKeyFilter
from touchline.operators.ordering import with_slice_id
from touchline.runtime import (
    run_concurrently,
    fits_broadcast,
    materialize,
    materialize_all,
    release,
)
from touchline.sources.model import Model
from touchline.sources.schemas import LEAGUE_SEASON, MODEL_SCHEMAS

_STAGED_NAMES = {"competition": "league", "saison": "season"}


@dataclass(frozen=True)
class ValidatedRows:
    """Staged rows with their rejection ``reason`` (null if valid), and the teams they reference."""

    fixtures: DataFrame
    players: DataFrame
    teams: DataFrame
    load: Sequence[str]

    @classmethod
    def of(
        cls,
        fixture_rows: DataFrame,
        player_rows: DataFrame,
        load_keys: Sequence[str] = LEAGUE_SEASON,
    ) -> ValidatedRows:
        """Run row-level validation, followed by cross-row checks.

        The cross-row checks find duplicate matches and players whose team appears in no fixture.
        Only these violations are joined back, so downstream reads do not shuffle the rows to flag them.
        """
        fixtures, players = materialize_all(
            validate_fixtures(fixture_rows), validate_players(player_rows)
        )
        key_overrides = (
            {"match_date": PARSED_DATE} if PARSED_DATE in fixtures.columns else {}
        )
        match_keys = [
            *load_keys,
            *(key_overrides.get(name, name) for name in MATCH_KEY),
            "venue",
        ]
        squad_keys = [*load_keys, "team"]
        home_rows = find_duplicate_candidates(
            accepted(fixtures).filter(is_home()), match_keys
        )
        match_counts = home_rows.groupBy(*match_keys).agg(
            F.min("row_id").alias("first_id"), count("*").alias("lines")
        )
        teams, duplicates = materialize_all(
            team_names(accepted(fixtures), load_keys),
            match_counts.filter(col("lines") > 1),
        )
        squads = (
            accepted(players)
            .select(*squad_keys, lit("unknown_team").alias("finding"))
            .distinct()
        )
        unmatched_squads = materialize(
            squads.join(
                teams.withColumnRenamed("nomequipe", "team"), squad_keys, "left_anti"
            )
        )
        fixtures = _flag_rejected_rows(
            fixtures,
            duplicates,
            match_keys,
            when(col("row_id") != col("first_id"), "repeated_match"),
        )
        return cls(
            fixtures,
            _flag_rejected_rows(players, unmatched_squads, squad_keys, col("finding")),
            teams,
            load_keys,
        )

    def loads(self) -> DataFrame:
        """Return the loads that have at least one valid fixture row."""
        return self.teams.select(*self.load).distinct()

    def quarantine(self) -> DataFrame:
        """Return the rejected rows with their ``source_table``, ``reason`` and original values."""
        sources = {"fixture_rows": self.fixtures, "player_rows": self.players}
        combined = union_by_name(
            df.select(lit(name).alias("source_table"), "*")
            for name, df in sources.items()
        )
        return combined.filter(col("reason").isNotNull())

    def without(self, loads: DataFrame) -> ValidatedRows:
        """Exclude the given loads. Downstream reads do not shuffle the rows, however many loads are excluded."""
        dfs = (self.fixtures, self.players, self.teams)
        all_loads = union_by_name(df.select(*self.load) for df in dfs).distinct()
        remaining_loads = materialize(
            join_null_safe(materialize(all_loads), loads, self.load, "left_anti")
        )
        return ValidatedRows(
            *(filter_by_keys(df, remaining_loads) for df in dfs), self.load
        )


def _flag_rejected_rows(
    df: DataFrame, violations: DataFrame, join_keys: Sequence[str], reason: Column
) -> DataFrame:
    """Set ``reason`` on the rows of a materialized table that match a violation, preserving any existing reason.

    A load reads the result several times. A small violations table is broadcast to each scan. A large one
    is joined once, against candidate rows only, and the materialized result replaces ``df``, which is released.
    """

    def join_violations(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = join_null_safe(left, right, join_keys, "left")
        return joined.withColumn("reason", coalesce("reason", reason)).select(
            *df.columns
        )

    if fits_broadcast(violations):
        return join_violations(df, broadcast(violations))
    key_filter = CompositeKeyFilter(violations.select(*join_keys))
    flagged = materialize(
        key_filter.refused(df).union(
            join_violations(key_filter.admitted(df), violations.hint("merge"))
        )
    )
    release(df)
    return flagged


class Dimensions(NamedTuple):
    """The ``idcompetition`` and ``idsaison`` of each load, and the newly created dimension rows."""

    loads: DataFrame
    competition: DataFrame
    saison: DataFrame


def team_names(
    fixtures: DataFrame, load_keys: Sequence[str] = LEAGUE_SEASON
) -> DataFrame:
    """Return each load's distinct team names with their first row as team (``role`` 0), or otherwise as opponent."""
    team_roles = explode_variants(
        {"nomequipe": col("team"), "role": lit(0)},
        {"nomequipe": col("opponent"), "role": lit(1)},
    )
    first_row_id = coalesce(
        F.min(when(col("role") == 0, col("row_id"))), F.min("row_id")
    )
    team_refs = fixtures.select(*load_keys, "row_id", team_roles)
    return team_refs.groupBy(*load_keys, "nomequipe").agg(
        F.min("role").alias("role"), first_row_id.alias("row_id")
    )


def build_dimensions(
    teams: DataFrame,
    key_gen: KeyGenerator,
    load_keys: Sequence[str],
    stored: Model | None = None,
) -> Dimensions:
    """Build one competition per league and one season per label, reusing ``stored`` rows with the same name.

    If loads are finer-grained than a league season, each load gets its own dimension rows.
    """

    def build_dimension(table: str) -> tuple[DataFrame, DataFrame]:
        source_column, (key, label) = _STAGED_NAMES[table], MODEL_SCHEMAS[table].names
        natural_key = (
            [source_column] if tuple(load_keys) == LEAGUE_SEASON else list(load_keys)
        )
        to_insert = teams.groupBy(*natural_key).agg(F.min("row_id").alias("row_id"))
        existing = []
        if stored is not None:
            existing = [
                stored[table]
                .groupBy(col(label).alias(source_column))
                .agg(F.min(key).alias(key))
            ]
            to_insert = to_insert.join(existing[0], source_column, "left_anti")
        new_rows = key_gen.assign(to_insert, table, natural_key)
        return union_by_name(
            [new_rows.select(*natural_key, key), *existing]
        ), new_rows.select(key, col(source_column).alias(label))

    (league_keys, competition), (season_keys, saison) = run_concurrently(
        teams.sparkSession, build_dimension, _STAGED_NAMES
    )
    loads = teams.select(*load_keys).distinct()
    for lookup in (league_keys, season_keys):
        loads = join_null_safe(
            loads, lookup, [name for name in load_keys if name in lookup.columns]
        )
    return Dimensions(
        loads.withColumnRenamed("id_saison", "idsaison"), competition, saison
    )


def _with_surrogate_keys(
    df: DataFrame,
    teams: DataFrame,
    foreign_keys: Mapping[str, tuple[str, str]],
    key_gen: KeyGenerator,
    table: str,
    load_keys: Sequence[str],
) -> DataFrame:
    """Add a surrogate key and foreign keys to each row, dropping rows that reference an unknown team.

    ``foreign_keys`` maps each output column to a team name column in ``df`` and a key column in ``teams``.

    Each slice of a load gets a lookup map of the teams it references, so the rows are shuffled once for
    all their keys and no league or team becomes a hot key. The input is scanned three times.
    """
    sliced = with_slice_id(df, load_keys, "row_id", "_slice")
    slice_keys = [*load_keys, "_slice"]
    name_columns, key_columns = (
        list(dict.fromkeys(columns)) for columns in zip(*foreign_keys.values())
    )
    team_refs = sliced.select(
        *slice_keys, posexplode(array(*name_columns)).alias("side", "nomequipe")
    )
    team_counts = team_refs.groupBy(*slice_keys, "nomequipe").agg(
        count_if(col("side") == 0).alias("lines")
    )
    matched_teams = team_counts.join(teams.hint("merge"), [*load_keys, "nomequipe"])
    team_map = map_from_entries(collect_list(struct("nomequipe", struct(*key_columns))))
    slices = materialize(
        matched_teams.groupBy(*slice_keys).agg(
            F.sum("lines").alias("lines"), team_map.alias("_teams")
        )
    )

    team_lookups = {name: try_element_at("_teams", col(name)) for name in name_columns}
    # The lookup maps are small relative to the rows. A shuffle hash join avoids a sort, leaving memory for the writer.
    joined = sliced.join(slices.drop("lines").hint("shuffle_hash"), slice_keys)
    for lookup in team_lookups.values():
        joined = joined.filter(lookup.isNotNull())
    resolved = joined.withColumns(
        {
            foreign_key: team_lookups[name][key]
            for foreign_key, (name, key) in foreign_keys.items()
        }
    )
    return key_gen.assign_by_slice(
        resolved.drop("_teams"), table, slice_keys, slices
    ).drop("_slice")


def build_players(
    players: DataFrame,
    teams: DataFrame,
    key_gen: KeyGenerator,
    load_keys: Sequence[str] = LEAGUE_SEASON,
) -> DataFrame:
    """Build the ``joueur`` and ``statistiquejoueur`` columns for the typed players of known teams."""
    keyed = _with_surrogate_keys(
        players,
        teams,
        {"id_equipe": ("team", "idequipe")},
        key_gen,
        "joueur",
        load_keys,
    )
    return keyed.withColumnRenamed("team", "nomequipe").withColumn(
        "idstats", key_gen.statistics_key(col("idjoueur"))
    )


def build_matches(
    home_rows: DataFrame,
    teams: DataFrame,
    key_gen: KeyGenerator,
    load_keys: Sequence[str] = LEAGUE_SEASON,
) -> DataFrame:
    """Build the ``rencontre`` columns from typed home rows, retaining the team names, score and result."""
    home_keys = {
        "idteamhome": "idequipe",
        "id_competition": "idcompetition",
        "id_saison": "idsaison",
    }
    foreign_keys = {
        foreign_key: ("team", key)
        for foreign_key, key in home_keys.items()
        if key in teams.columns
    }
    keyed = _with_surrogate_keys(
        home_rows,
        teams,
        foreign_keys | {"idteam__away": ("opponent", "idequipe")},
        key_gen,
        "rencontre",
        load_keys,
    )
    return keyed.withColumnsRenamed({"match_date": "date_match", "kick_off": "heure"})


def build_match_results(matches: DataFrame, home_key: Column) -> DataFrame:
    """Explode each match into a home and an away result. Both derive from the home row, so they are always consistent."""
    home = {
        "side": lit("home"),
        "idresultat": home_key,
        "idequipe": col("idteamhome"),
        "butsmarques": col("gf"),
        "butsconcedes": col("ga"),
        "resultat": result_label(col("result")),
    }
    away = {
        "side": lit("away"),
        "idresultat": home_key + 1,
        "idequipe": col("idteam__away"),
        "butsmarques": col("ga"),
        "butsconcedes": col("gf"),
        "resultat": opponent_result_label(col("result")),
    }
    if "team" in matches.columns:
        home["nomequipe"], away["nomequipe"] = col("team"), col("opponent")
    return matches.select(
        "*", col("idmatch_").alias("idmatch"), explode_variants(home, away)
    )


def build_model(
    staged: ValidatedRows,
    key_gen: KeyGenerator,
    stored: Model | None = None,
    placeholder_stats: bool = False,
) -> Model:
    """Build the new rows for all seven tables. Player and match keys are computed lazily, when the tables are written."""
    load_keys = staged.load
    dimensions = build_dimensions(staged.teams, key_gen, load_keys, stored)
    teams = materialize(
        key_gen.assign(staged.teams, "equipe", load_keys).join(
            dimensions.loads, list(load_keys)
        )
    )
    home_rows = cast_fixtures(staged.fixtures.filter(is_home()), load_keys)
    player_rows = cast_players(
        staged.players, ["row_id", *load_keys, "team"], placeholder_stats
    )
    matches = build_matches(home_rows, teams, key_gen, load_keys)
    players = build_players(player_rows, teams, key_gen, load_keys)
    return {
        "competition": dimensions.competition,
        "saison": dimensions.saison,
        "equipe": teams,
        "joueur": players,
        "statistiquejoueur": players,
        "rencontre": matches,
        "resultatmatch": build_match_results(
            matches, key_gen.home_result_key(col("idmatch_"))
        ),
    }
