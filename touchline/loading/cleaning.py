"""Validate staged string rows and cast them to the types that the model requires.

Validation adds a rejection ``reason`` to every row (null if valid) without changing any values. Clean and
quarantined rows are both filtered from that result, so the split neither loses nor double-counts a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from touchline.functions.results import RESULT_CODES
from touchline.functions.values import is_numeric, to_count, to_date
from touchline.operators.groups import first_per_group, filter_latest_version
from touchline.sources.schemas import LEAGUE_SEASON, SQUAD
from touchline.sources.tables import require_columns

# Natural key of a match within one load, taken from the home team's row.
MATCH_KEY = ("team", "opponent", "match_date", "round")
FIXTURE_COLUMNS = (
    "team",
    "opponent",
    "match_date",
    "kick_off",
    "round",
    "venue",
    "result",
    "gf",
    "ga",
)
# Optional column holding the parsed ``match_date`` for rows whose dates are not in yyyy-MM-dd format.
PARSED_DATE = "read_date"

# Mappings from model columns to their staged source columns.
PLAYER_TEXT_COLUMNS = {
    "nomjoueur": "player",
    "nationalite": "nation",
    "position": "pos",
}
PLAYER_MEASURES = {
    "buts": "gls",
    "passesdecisives": "ast",
    "nbmatchesplayed": "mp",
    "cartonsjaunes": "crdy",
    "cartonsrouges": "crdr",
}
REQUIRED_PLAYER_COLUMNS = ("team", "player", "nation", "pos", "age", "crdy", "crdr")

# Defaults for player columns missing from the source: no goals, no assists, one appearance.
PLACEHOLDER_STATS = {"gls": "0", "ast": "0", "mp": "1"}

# Reasons that indicate bad source data. The others are expected: unplayed matches and header rows.
REJECT_REASONS = (
    "bad_date",
    "bad_score",
    "bad_result",
    "repeated_match",
    "unknown_team",
)


def newest_scrape(df: DataFrame, load_keys: Sequence[str] = LEAGUE_SEASON) -> DataFrame:
    """Return the rows from each team's latest scrape. Every scrape is a full snapshot of the season."""
    return filter_latest_version(df, [*load_keys, "team"], "scraped_at")


def get_latest_players(player_rows: DataFrame) -> DataFrame:
    """Return the latest squad rows with a non-null team and player, without casting them."""
    return newest_scrape(player_rows).filter(
        col("team").isNotNull() & col("player").isNotNull()
    )


def is_home() -> Column:
    return col("venue").eqNullSafe("Home")


def home_and_away_team() -> list[Column]:
    """Derive ``home_team`` and ``away_team`` from a home or away row, regardless of which club listed the match."""
    return [
        when(is_home(), col("team")).otherwise(col("opponent")).alias("home_team"),
        when(is_home(), col("opponent")).otherwise(col("team")).alias("away_team"),
    ]


def is_incomplete_fixture() -> Column:
    return expr(
        "match_date IS NULL OR result IS NULL OR team IS NULL OR opponent IS NULL"
    )


def validate_fixtures(df: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first row-level check that each fixture fails."""
    require_columns(df, ["row_id", *LEAGUE_SEASON, *FIXTURE_COLUMNS])

    def is_malformed_number(column: str) -> Column:
        return col(column).isNotNull() & ~is_numeric(column)

    date = col(PARSED_DATE) if PARSED_DATE in df.columns else to_date("match_date")
    return df.withColumn(
        "reason",
        when(col("match_date").isNotNull() & date.isNull(), "bad_date")
        .when(is_malformed_number("gf") | is_malformed_number("ga"), "bad_score")
        .when(is_incomplete_fixture(), "incomplete")
        .when(is_home() & ~col("result").isin(*RESULT_CODES), "bad_result"),
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(col("reason").isNull())


def cast_fixtures(df: DataFrame, load_keys: Sequence[str] = LEAGUE_SEASON) -> DataFrame:
    """Keep the fixtures that passed validation and cast their dates and goal counts. Missing scores default to 0."""
    date = (
        col(PARSED_DATE)
        if PARSED_DATE in df.columns
        else col("match_date").try_cast("date")
    )
    casts = {"match_date": date, "gf": to_count("gf"), "ga": to_count("ga")}
    return (
        accepted(df).withColumns(casts).select("row_id", *load_keys, *FIXTURE_COLUMNS)
    )


def get_valid_fixtures(fixture_rows: DataFrame) -> DataFrame:
    """Return typed rows from the latest scrapes that pass row-level validation. Matches are not deduplicated."""
    return cast_fixtures(newest_scrape(validate_fixtures(fixture_rows)))


def deduplicate_home_rows(fixtures: DataFrame) -> DataFrame:
    """Deduplicate typed fixtures, keeping the first home row for each match.

    Both clubs list a match, so keeping home rows counts it once. Matches listed only by the away
    team or played at a neutral venue are dropped; ``mirror_reconciliation`` reports those.
    """
    return first_per_group(
        fixtures.filter(is_home()), [*LEAGUE_SEASON, *MATCH_KEY], "row_id"
    )


def clean_matches(fixture_rows: DataFrame) -> DataFrame:
    """Return one typed row per played match, from each team's latest scrape."""
    return deduplicate_home_rows(get_valid_fixtures(fixture_rows))


def clean_fixtures(fixture_rows: DataFrame) -> DataFrame:
    """Return each team's latest valid, typed fixtures at any venue. Only home rows are deduplicated, keeping the first."""
    fixtures = get_valid_fixtures(fixture_rows).withColumn(
        "own_line", when(~is_home(), col("row_id"))
    )
    return first_per_group(
        fixtures, [*LEAGUE_SEASON, *MATCH_KEY, "own_line"], "row_id"
    ).drop("own_line")


def validate_players(df: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column. Requiring a numeric age also rejects header rows that were scraped as data."""
    require_columns(df, ["row_id", *LEAGUE_SEASON, *REQUIRED_PLAYER_COLUMNS])
    is_incomplete = col("player").isNull() | col("team").isNull()
    return df.withColumn(
        "reason", when(~is_numeric("age"), "bad_age").when(is_incomplete, "incomplete")
    )


def cast_players(
    df: DataFrame, passthrough_columns: Sequence[str], placeholder_stats: bool = False
) -> DataFrame:
    """Keep the players that passed validation and map them to the model's columns. Unparseable stats default to 0.

    ``placeholder_stats`` replaces the scraped goals, assists and appearances with defaults.
    """
    defaults = {
        name: value
        for name, value in PLACEHOLDER_STATS.items()
        if placeholder_stats or name not in df.columns
    }
    valid_rows = accepted(df).withColumns(
        {name: lit(value) for name, value in defaults.items()}
    )
    return valid_rows.select(
        *passthrough_columns,
        *(col(source).alias(target) for target, source in PLAYER_TEXT_COLUMNS.items()),
        *(to_count(source).alias(target) for target, source in PLAYER_MEASURES.items()),
    )


def clean_players(player_rows: DataFrame, placeholder_stats: bool = False) -> DataFrame:
    """Return each team's latest valid, typed squad rows. Same-name players and repeated rows are not deduplicated."""
    return cast_players(
        newest_scrape(validate_players(player_rows)),
        ["row_id", *SQUAD],
        placeholder_stats,
    )
