"""Streaming jobs over staged fixture and squad rows: standings, new results, home/away pairs and top scorers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from touchline.analyses.league_tables import compute_standings
from touchline.functions.results import RESULT_CODES, codes_agree
from touchline.functions.values import floor_div, is_numeric, to_count, to_date
from touchline.loading.cleaning import (
    MATCH_KEY,
    home_and_away_team,
    is_home,
    is_incomplete_fixture,
)
from touchline.operators.groups import (
    first_per_group,
    join_null_safe,
    newest_first,
    rows_at_max,
)
from touchline.operators.key_filter import CompositeKeyFilter
from touchline.runtime import fits_broadcast, materialize
from touchline.sources.schemas import LEAGUE_SEASON, SQUAD
from touchline.sources.store import REMOVED, Store
from touchline.streaming.plumbing import CommitFn, merge_into_store

_MATCH_KEY = [*LEAGUE_SEASON, *MATCH_KEY]
_GAME_KEY = [*LEAGUE_SEASON, "match_date", "home_team", "away_team"]
# Bucket width as a multiple of the join tolerance (span). At 8, one in four away rows needs a second bucket.
_SPANS_PER_BUCKET = 8


def _get_played_matches(fixture_rows: DataFrame) -> DataFrame:
    played = fixture_rows.filter(is_home() & col("result").isin(*RESULT_CODES))
    valid = played.withColumn("match_date", to_date("match_date")).dropna(
        subset=["team", "opponent", "match_date"]
    )
    return valid.select(*_MATCH_KEY, "row_id", "result", "scraped_at")


def _explode_by_team(matches: DataFrame) -> DataFrame:
    return matches.withColumn("nomequipe", explode(array("team", "opponent")))


def prefilter_by_teams(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each match once per participant in the materialized ``teams`` table, using a broadcast semi join.

    If ``teams`` is too large to broadcast, return all matches: filtering would incur the shuffle it is meant to avoid.
    """
    if not fits_broadcast(teams):
        return matches
    return join_null_safe(
        _explode_by_team(matches), broadcast(teams), teams.columns, "left_semi"
    ).drop("nomequipe")


def keep_standings(fixture_rows: DataFrame, location: str) -> DataStreamWriter:
    """Incrementally update ``standings`` from the latest scrape of each match, regardless of arrival order.

    The ``matches`` table holds the latest row per match, so a correction replaces the old result.
    Each batch reads only its league seasons, deduplicates the affected teams' matches, and upserts the changes.
    """

    def merge_batch(store: Store, batch: DataFrame, commit: CommitFn) -> None:
        teams = materialize(
            _explode_by_team(batch).select(*LEAGUE_SEASON, "nomequipe").distinct()
        )
        stored = store.read_like(
            "matches", batch, store.season_parts(teams), on=LEAGUE_SEASON
        )
        combined = batch.unionByName(prefilter_by_teams(stored, teams))
        matches = first_per_group(
            combined, _MATCH_KEY, newest_first("scraped_at"), "row_id"
        )
        tables = {
            "matches": join_null_safe(matches, batch, ["row_id"], "left_semi"),
            "standings": join_null_safe(
                compute_standings(matches), teams, teams.columns, "left_semi"
            ),
        }
        keys = {"matches": _MATCH_KEY, "standings": teams.columns}
        commit(
            append={name: store.by_season(df) for name, df in tables.items()}, keys=keys
        )

    return merge_into_store(_get_played_matches(fixture_rows), location, merge_batch)


def publish_new_results(fixture_rows: DataFrame, location: str) -> DataStreamWriter:
    """Append each played match to ``new_results`` exactly once, in the first batch that contains it.

    The output table also serves as the deduplication state.
    """

    def merge_batch(store: Store, batch: DataFrame, commit: CommitFn) -> None:
        published = store.read_like("new_results", batch, store.season_parts(batch))
        new_results = first_per_group(
            join_null_safe(batch, published, _MATCH_KEY, "left_anti"),
            _MATCH_KEY,
            "row_id",
        )
        commit(append={"new_results": store.by_season(new_results)})

    return merge_into_store(
        _get_played_matches(fixture_rows).drop("scraped_at"), location, merge_batch
    )


def pair_mirrored_lines(
    fixture_rows: DataFrame, location: str, within_seconds: int = 600
) -> DataStreamWriter:
    """Append each match's home/away row pairs scraped at most ``within_seconds`` apart to ``mirror_pairs``.

    A counterpart can arrive arbitrarily late, so all rows are retained in the ``lines`` table. Each batch reads
    only its own seasons and scrape time range, and filters out most rows of other matches before the shuffle.
    """
    span = within_seconds * 1_000_000
    complete = fixture_rows.filter(
        col("venue").isin("Home", "Away") & ~is_incomplete_fixture()
    )
    scraped_micros = unix_micros("scraped_at").alias("at")
    lines = complete.select(
        *LEAGUE_SEASON,
        "match_date",
        *home_and_away_team(),
        "venue",
        "row_id",
        "result",
        scraped_micros,
    )

    def merge_batch(store: Store, batch: DataFrame, commit: CommitFn) -> None:
        candidates = batch.withColumn("is_new", lit(True))
        if "lines" in store:
            stored_candidates = _find_join_candidates(
                store.read("lines", store.season_parts(batch)), batch, span
            )
            candidates = candidates.unionByName(
                stored_candidates.withColumn("is_new", lit(False))
            )
        pairs = _mirror_pairs(candidates, span)
        commit(
            append={
                "lines": store.by_season(batch),
                "mirror_pairs": store.by_season(pairs),
            }
        )

    return merge_into_store(lines, location, merge_batch)


def _time_bucket(span: int, shift: int = 0) -> Column:
    return floor_div(col("at") + shift, _SPANS_PER_BUCKET * span)


def _explode_candidate_buckets(span: int) -> Column:
    """Explode each row into the one or two time buckets that could contain its counterparts."""
    return explode(
        array_distinct(array(_time_bucket(span, -span), _time_bucket(span, span)))
    )


def _find_join_candidates(stored: DataFrame, batch: DataFrame, span: int) -> DataFrame:
    """Prefilter stored rows map-side to those that could join with the batch. May include false positives."""
    earliest, latest = batch.agg(F.min("at") - span, F.max("at") + span).first()
    join_keys = batch.select(
        *_GAME_KEY,
        (~is_home()).alias("at_home"),
        _explode_candidate_buckets(span).alias("slot"),
    )
    in_range = stored.filter(col("at").between(earliest, latest))
    probe_rows = in_range.withColumns(
        {"at_home": is_home(), "slot": _time_bucket(span)}
    )
    return CompositeKeyFilter(join_keys).admitted(probe_rows).select(*stored.columns)


def _mirror_pairs(lines: DataFrame, span: int) -> DataFrame:
    """Pair each match's home and away rows at most ``span`` microseconds apart, where at least one row is new.

    Joins on the match key and a time bucket, replicating away rows to each candidate bucket. This keeps a
    frequently scraped match from becoming a hot key and avoids comparing rows that are far apart in time.
    """
    join_keys = [*_GAME_KEY, "slot"]

    def select_side(venue: str, bucket: Column) -> DataFrame:
        prefixed_cols = [
            col(name).alias(f"{venue.lower()}_{name}")
            for name in ("row_id", "result", "at", "is_new")
        ]
        return (
            lines.filter(col("venue") == venue)
            .withColumn("slot", bucket)
            .select(*join_keys, *prefixed_cols)
        )

    # Hint a sort-merge join to prevent a broadcast, since Spark estimates size from compressed bytes.
    joined = select_side("Home", _time_bucket(span)).join(
        select_side("Away", _explode_candidate_buckets(span)).hint("merge"), join_keys
    )
    in_range = joined.filter(F.abs(col("home_at") - col("away_at")) <= span)
    pairs = in_range.filter(col("home_is_new") | col("away_is_new"))
    results_agree = codes_agree(col("home_result"), col("away_result"))
    return pairs.select(
        "home_row_id",
        "away_row_id",
        *LEAGUE_SEASON,
        results_agree.alias("results_agree"),
    )


def keep_team_top_scorers(player_rows: DataFrame, location: str) -> DataStreamWriter:
    """Maintain ``best_scorers``: the players with the most goals in each team's latest squad snapshot.

    Only rows ranked first by scrape time and then goals can affect future results, so ``leading_lines``
    retains just those. A newer snapshot with no valid rows leaves a null placeholder that acts as a
    tombstone for the older scorers.
    """
    is_valid = col("player").isNotNull() & is_numeric("age")
    scorer_cols = {
        "row_id": col("row_id"),
        "player": col("player"),
        "max_buts": to_count("gls"),
    }
    scorers = player_rows.filter(col("team").isNotNull()).select(
        *SQUAD,
        "scraped_at",
        *(when(is_valid, value).alias(name) for name, value in scorer_cols.items()),
    )

    def merge_batch(store: Store, batch: DataFrame, commit: CommitFn) -> None:
        combined = batch.unionByName(
            store.read_like("leading_lines", batch, store.season_parts(batch), on=SQUAD)
        )
        with_sort_key = combined.withColumn(
            "standing", struct("scraped_at", "max_buts")
        )
        top_rows = store.by_season(
            materialize(rows_at_max(with_sort_key, SQUAD, "standing").drop("standing"))
        )
        top_scorers = top_rows.withColumn(REMOVED, col("row_id").isNull()).drop(
            "scraped_at"
        )
        tables = {"leading_lines": top_rows, "best_scorers": top_scorers}
        commit(append=tables, keys=dict.fromkeys(tables, SQUAD))

    return merge_into_store(scorers, location, merge_batch)
