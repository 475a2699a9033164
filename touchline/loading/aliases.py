"""Resolve club name aliases before a load, and group the names that refer to the same club."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, unix_date

from touchline.loading.cleaning import MATCH_KEY
from touchline.operators.components import connected_components
from touchline.operators.groups import first_per_group, join_null_safe, union_by_name
from touchline.operators.key_filter import KeyFilter
from touchline.runtime import fits_broadcast, materialize
from touchline.sources.schemas import LEAGUE_SEASON


def get_latest_aliases(aliases: DataFrame) -> DataFrame:
    """Return the latest mapping for each spelling. Null dates rank as oldest; ties go to the target that sorts first."""
    complete = aliases.dropna(subset=["spelling", "stands_for"])
    latest_first = [col("noted_on").isNull(), -unix_date("noted_on")]
    return first_per_group(complete, ["spelling"], *latest_first, "stands_for").select(
        "spelling", "stands_for"
    )


def apply_aliases(
    df: DataFrame, aliases: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace the aliases in ``columns`` once. Mappings are not applied transitively, since they may contain cycles.

    If the alias table is too large to broadcast, only the rows that may match an alias are shuffled for the join.
    """
    latest_aliases = materialize(get_latest_aliases(aliases))
    if fits_broadcast(latest_aliases) or not columns:
        return _replace_names(df, broadcast(latest_aliases), columns)
    candidates = []
    for column in columns:
        alias_filter = KeyFilter(latest_aliases.select(col("spelling").alias(column)))
        candidates.append(alias_filter.admitted(df))
        df = alias_filter.refused(df)
    return df.unionByName(
        _replace_names(union_by_name(candidates), latest_aliases.hint("merge"), columns)
    )


def _replace_names(
    df: DataFrame, latest_aliases: DataFrame, columns: Sequence[str]
) -> DataFrame:
    for column in columns:
        joined = join_null_safe(
            df, latest_aliases.toDF(column, "stands_for"), [column], "left"
        )
        df = joined.withColumn(column, coalesce("stands_for", column)).drop(
            "stands_for"
        )
    return df


def canonicalize_matches(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Apply canonical club names to cleaned matches, then deduplicate those scraped under multiple spellings."""
    renamed = apply_aliases(matches, aliases, ["team", "opponent"])
    return first_per_group(renamed, [*LEAGUE_SEASON, *MATCH_KEY], "row_id")


def alias_groups(aliases: DataFrame) -> DataFrame:
    """Return each name in the alias graph with the minimum name and the size of its connected component."""
    members = connected_components(aliases.select("spelling", "stands_for"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    joined = join_null_safe(members, groups, ["component"])
    return joined.select(col("node").alias("team_name"), "group_name", "group_size")
