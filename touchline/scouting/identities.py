"""Player entity resolution across teams, seasons and misspellings, keeping same-name players distinct.

1. Normalize names, and map each spelling to a more frequent one at edit distance 1 within the same club.
2. Fill in a missing nation, position or birth year if it has a single distinct value for that name and club.
3. Treat each name and nation as one person unless the records conflict. Only then split the
   group: by position, then by birth year, then by league, then by club.

Only distinct spellings are compared pairwise. Entries are grouped by exact match, however common a name is.
Steps 2 and 3 operate within a single name, so they run as window functions after one shuffle. Skewed
names that are too large for one task go through the same steps using aggregations and joins.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    dense_rank,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    length,
    lit,
    min_by,
    nullif,
    regexp_extract,
    shiftleft,
    struct,
    when,
)

from touchline.functions.text import normalize_name
from touchline.loading.cleaning import PLAYER_TEXT_COLUMNS
from touchline.operators.groups import (
    first_per_group,
    join_null_safe,
    explode_variants,
    union_by_name,
)
from touchline.operators.key_filter import CompositeKeyFilter
from touchline.operators.ordering import OrderedGroups, apply_to_ordered_groups
from touchline.operators.similarity import one_edit_pairs
from touchline.runtime import materialize
from touchline.scouting.gaps import main_position
from touchline.sources.model import Model, with_season_names

# Allows for two clubs in a season after a transfer, plus a third from an alternate club spelling.
_MAX_CLUBS_PER_SEASON = 3
# Shorter names one edit apart are often different people, so nation and birth year must confirm the typo.
_MIN_DISTINCTIVE_NAME_LENGTH = 8

# Entries that match on these columns are resolved together, regardless of season.
_MENTION_COLUMNS = ["player", "league", "team", "nation", "position", "born"]
# Match levels from coarsest to finest, each with the columns it compares in addition to position.
_MATCH_LEVELS = {
    "position": [],
    "birth_year": ["born"],
    "league": ["born", "league"],
    "club": ["born", "club"],
}
_IDENTITY_ATTRIBUTES = ("nation", "position", "born")
# Target partition size. Each task sorts its entries once per match level.
_ENTRIES_PER_TASK = 200_000


def resolve_player_identities(player_rows: DataFrame, model: Model) -> DataFrame:
    """Assign a ``person_id`` and canonical name to every staged row and stored squad entry with a player name.

    ``matched_on`` is the match level needed to distinguish the person from others with the same name.
    """
    # Club names are not unique across leagues, so the club key includes the league.
    normalized_keys = {
        "name": normalize_name(col("player")),
        "club": struct("league", normalize_name(col("team")).alias("team")),
    }
    entries_df = materialize(
        _build_entries(player_rows, model).withColumns(normalized_keys)
    )
    num_partitions = max(
        entries_df.sparkSession.sparkContext.defaultParallelism,
        entries_df.count() // _ENTRIES_PER_TASK,
    )
    output_columns = [
        name
        for name in entries_df.columns
        if name not in ("position", "born", *normalized_keys)
    ]

    def resolve(df: DataFrame, name_groups: OrderedGroups) -> DataFrame:
        fits_single_task = name_groups.block_rows is None
        resolved_df = (
            _resolve_in_windows(df.repartition(num_partitions, "name"))
            if fits_single_task
            else _resolve_with_joins(df)
        )
        return resolved_df.select(
            *output_columns, "person_id", "person_name", "matched_on"
        )

    return apply_to_ordered_groups(
        _canonicalize_spellings(entries_df), ["name"], resolve
    )


def _resolve_in_windows(entries_df: DataFrame) -> DataFrame:
    """Resolve each entry at the coarsest match level that forms a plausible career, using window functions."""
    name_club_window = Window.partitionBy("name", "club")
    filled_columns = {
        name: coalesce(
            name, _value_if_unique(name, lambda agg: agg.over(name_club_window))
        )
        for name in _IDENTITY_ATTRIBUTES
    }
    df = entries_df.withColumns(
        {**filled_columns, "given_nation": col("nation"), "person": lit(None)}
    )
    career_window = Window.partitionBy("name", "group")
    has_league = col("league").isNotNull()
    season_window = Window.partitionBy("name", "group", "season")
    by_league = asc_nulls_last("league")
    club_rank, league_rank = (
        dense_rank().over(season_window.orderBy(*order))
        for order in ([by_league, "club"], [by_league])
    )
    for level in ("name", *_MATCH_LEVELS):
        slack, match_columns = (
            (1, [])
            if level == "name"
            else (0, ["position", *_match_level_columns(level)])
        )
        exceeds_limits = _exceeds_season_limits(
            club_rank, when(has_league, league_rank).otherwise(0), slack
        )
        df = df.withColumn("group", struct("nation", *match_columns)).withColumn(
            "crowded", exceeds_limits
        )
        career_aggs = {
            "crowded": F.max("crowded"),
            "person_id": F.min(_entry_key()),
            **_birth_year_and_role_aggregates(),
        }
        df = df.withColumns(
            {name: agg.over(career_window) for name, agg in career_aggs.items()}
        )
        person = struct("person_id", lit(level).alias("matched_on"))
        df = df.withColumn(
            "person",
            coalesce(
                "person", when(_is_plausible_career(slack) | (level == "club"), person)
            ),
        )
    df = (
        df.drop("person_id")
        .select("*", "person.*")
        .withColumn("nation", col("given_nation"))
    )
    spelling_counts_df = df.withColumn(
        "lines", count("*").over(Window.partitionBy("name", "person_id", "player"))
    )
    return spelling_counts_df.withColumn(
        "person_name",
        _most_common_spelling().over(Window.partitionBy("name", "person_id")),
    )


def _resolve_with_joins(entries_df: DataFrame) -> DataFrame:
    """Resolve identities with aggregations and joins, so that no task receives all rows of a skewed name."""
    mentions_df = entries_df.groupBy(*_MENTION_COLUMNS, "name", "club").agg(
        count("*").alias("lines"),
        F.min(_entry_key()).alias("mention_id"),
        collect_set("season").alias("seasons"),
    )
    mentions_df = materialize(mentions_df)
    identities_df = _disambiguate_namesakes(
        _fill_missing_attributes(mentions_df.drop("player", "team"))
    )
    matched_df = materialize(
        mentions_df.join(identities_df, "mention_id").select(
            *_MENTION_COLUMNS, "lines", "person_id", "matched_on"
        )
    )

    spelling_counts_df = matched_df.groupBy("person_id", "player").agg(
        F.sum("lines").alias("lines")
    )
    canonical_names_df = spelling_counts_df.groupBy("person_id").agg(
        _most_common_spelling().alias("person_name")
    )
    named_df = join_null_safe(matched_df, canonical_names_df, ["person_id"])
    resolved_df = named_df.select(
        *_MENTION_COLUMNS, "person_id", "person_name", "matched_on"
    )
    return join_null_safe(entries_df, resolved_df, _MENTION_COLUMNS)


def _most_common_spelling() -> Column:
    return min_by("player", struct(-col("lines"), "player"))


def _entry_key() -> Column:
    """Build a key whose lowest bit encodes the source table, so a group's minimum key can serve as its ID."""
    return shiftleft("entry_id", 1) + (col("source_table") == "joueur").cast("long")


def _build_entries(player_rows: DataFrame, model: Model) -> DataFrame:
    def extract_leading_int(col_name: str, pattern: str) -> Column:
        return nullif(regexp_extract(col_name, pattern, 1), lit("")).cast("int")

    # An age may be written as years and days, such as 25-123.
    birth_year = extract_leading_int("season", "^([0-9]{4})") - extract_leading_int(
        "age", "^ *([0-9]{2})(?![0-9])"
    )
    is_header_row = (col("player") == "Player") & ~coalesce(
        col("age").rlike("[0-9]"), lit(False)
    )
    staged_df = player_rows.filter(~is_header_row).withColumn("born", birth_year)
    teams_df = with_season_names(model["equipe"], model, "idcompetition", "idsaison")
    squads_df = model["joueur"].join(
        teams_df.withColumnRenamed("idequipe", "id_equipe").hint("merge"),
        "id_equipe",
        "left",
    )
    stored_df = squads_df.withColumnsRenamed(
        {"idjoueur": "row_id", "nomequipe": "team", **PLAYER_TEXT_COLUMNS}
    )
    sources = {"player_rows": staged_df, "joueur": stored_df}
    entries_df = union_by_name(
        df.withColumn("source_table", lit(name)) for name, df in sources.items()
    )
    named_df = entries_df.filter(col("player").isNotNull()).withColumn(
        "position", main_position(col("pos"))
    )
    return named_df.select(
        "source_table", col("row_id").alias("entry_id"), "season", *_MENTION_COLUMNS
    )


def _canonicalize_spellings(entries_df: DataFrame) -> DataFrame:
    """Merge spellings one edit apart within a club, provided nation and birth year do not conflict."""
    spellings_df = materialize(
        entries_df.groupBy("club", "name").agg(
            count("*").alias("lines"),
            _value_if_unique("nation").alias("nation"),
            _value_if_unique("born").alias("born"),
        )
    )
    pairs_df = materialize(one_edit_pairs(spellings_df, ["club"], "name"))
    candidate_filter = CompositeKeyFilter(
        pairs_df.select("club", explode(array("a", "b")).alias("name"))
    )
    attributes_df = candidate_filter.admitted(spellings_df).select(
        "club", "name", struct("lines", "name", "nation", "born")
    )
    for side, struct_name in (("a", "one"), ("b", "other")):
        pairs_df = pairs_df.join(
            attributes_df.toDF("club", side, struct_name), ["club", side]
        )
    attributes_match = expr(
        "one.nation = other.nation AND abs(one.born - other.born) <= 1"
    )
    compatible_df = pairs_df.filter(
        coalesce(
            attributes_match,
            least(length("a"), length("b")) >= _MIN_DISTINCTIVE_NAME_LENGTH,
        )
    )
    less_frequent = least("one", "other")
    more_frequent = greatest("one", "other")
    corrections_df = compatible_df.groupBy(
        "club", less_frequent["name"].alias("name")
    ).agg(F.max(more_frequent)["name"].alias("corrected"))
    corrections_df = materialize(corrections_df)
    typo_filter = CompositeKeyFilter(corrections_df.select("club", "name"))
    joined_df = typo_filter.admitted(entries_df).join(
        corrections_df, ["club", "name"], "left"
    )
    corrected_df = joined_df.withColumn("name", coalesce("corrected", "name")).drop(
        "corrected"
    )
    return typo_filter.refused(entries_df).unionByName(materialize(corrected_df))


def _value_if_unique(
    col_name: str, apply_window: Callable[[Column], Column] = lambda agg: agg
) -> Column:
    min_value = apply_window(F.min(col_name))
    max_value = apply_window(F.max(col_name))
    return when(min_value == max_value, min_value)


def _fill_missing_attributes(mentions_df: DataFrame) -> DataFrame:
    unique_values = struct(
        *(_value_if_unique(name).alias(name) for name in _IDENTITY_ATTRIBUTES)
    )
    fill_values_df = mentions_df.groupBy("name", "club").agg(
        unique_values.alias("spell")
    )
    joined_df = join_null_safe(mentions_df, fill_values_df, ["name", "club"])
    return materialize(
        joined_df.withColumns(
            {name: coalesce(name, f"spell.{name}") for name in _IDENTITY_ATTRIBUTES}
        ).drop("spell")
    )


def _match_level_columns(level: str) -> list[Column]:
    """Return the birth year, league and club columns, set to null where this match level ignores them."""
    is_compared = {
        name: lit(name in _MATCH_LEVELS[level]) for name in ("born", "league", "club")
    }
    # A mention without a birth year can only be matched within its own club.
    is_compared["club"] |= is_compared["born"] & col("born").isNull()
    return [when(is_compared[name], col(name)).alias(name) for name in is_compared]


def _disambiguate_namesakes(mentions_df: DataFrame) -> DataFrame:
    """Return each mention's ``person_id`` and ``matched_on`` at the coarsest level that forms a plausible career.

    Each level refines the previous one, so all finer levels are evaluated at once, and only for ambiguous names.
    """
    # A birthday between two scrapes can shift a birth year by one, and a transfer abroad can add a
    # league to a season. This tolerance no longer applies once a name is known to be ambiguous.
    careers_df = _summarize_careers(mentions_df, ["name", "nation"], slack=1)
    joined_df = materialize(
        join_null_safe(mentions_df, careers_df, ["name", "nation"]).drop(
            "name", "nation"
        )
    )
    unambiguous_df = joined_df.filter("possible").withColumn("matched_on", lit("name"))

    def build_grouping(level_index: int, level: str) -> dict[str, Column]:
        group_key = struct(
            lit(level_index).alias("level"),
            "person_id",
            "position",
            *_match_level_columns(level),
        )
        return {"matched_on": lit(level), "group": group_key}

    groupings = explode_variants(
        *(
            build_grouping(level_index, level)
            for level_index, level in enumerate(_MATCH_LEVELS)
        )
    )
    candidates_df = (
        joined_df.filter(~col("possible"))
        .select("*", groupings)
        .drop("person_id", "possible")
    )
    evaluated_df = join_null_safe(
        candidates_df, _summarize_careers(candidates_df, ["group"], slack=0), ["group"]
    )
    valid_df = evaluated_df.filter(col("possible") | (col("matched_on") == "club"))
    output_columns = ["mention_id", "person_id", "matched_on"]
    disambiguated_df = first_per_group(
        valid_df.select(*output_columns, "group.level"), ["mention_id"], "level"
    )
    return union_by_name(
        df.select(*output_columns) for df in (unambiguous_df, disambiguated_df)
    )


def _summarize_careers(
    mentions_df: DataFrame, group_keys: list[str], slack: int
) -> DataFrame:
    """Return each group's minimum mention ID as ``person_id``, and flag plausible careers as ``possible``."""
    exploded_df = mentions_df.select("*", explode_outer("seasons").alias("season"))
    leagues_df = exploded_df.groupBy(*group_keys, "season", "league").agg(
        count_distinct("club").alias("clubs"),
        F.min("mention_id").alias("person_id"),
        *(agg.alias(name) for name, agg in _birth_year_and_role_aggregates().items()),
    )
    min_max_aggs = [F.min(name).alias(name) for name in ("person_id", "earliest")]
    min_max_aggs += [
        F.max(name).alias(name) for name in ("latest", "in_goal", "outfield")
    ]
    exceeds_limits = _exceeds_season_limits(
        F.sum("clubs"), count("league"), slack
    ).alias("crowded")
    seasons_df = leagues_df.groupBy(*group_keys, "season").agg(
        exceeds_limits, *min_max_aggs
    )
    careers_df = seasons_df.groupBy(*group_keys).agg(
        F.max("crowded").alias("crowded"), *min_max_aggs
    )
    return careers_df.select(
        *group_keys, "person_id", _is_plausible_career(slack).alias("possible")
    )


def _birth_year_and_role_aggregates() -> dict[str, Column]:
    is_goalkeeper = col("position") == "GK"
    return {
        "earliest": F.min("born"),
        "latest": F.max("born"),
        "in_goal": F.max(is_goalkeeper),
        "outfield": F.max(~is_goalkeeper),
    }


def _exceeds_season_limits(
    club_count: Column, league_count: Column, slack: int
) -> Column:
    return col("season").isNotNull() & (
        (club_count > _MAX_CLUBS_PER_SEASON) | (league_count > 1 + slack)
    )


def _is_plausible_career(slack: int) -> Column:
    """Check that a group is within the season limits and has no birth year or goalkeeper/outfield conflict."""
    has_conflict = (
        col("crowded")
        | (col("latest") - col("earliest") > slack)
        | (col("in_goal") & col("outfield"))
    )
    return ~has_conflict.eqNullSafe(True)
