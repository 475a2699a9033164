"""Skew-tolerant operators for selecting and ranking rows within groups.

A window function sends a whole group to one task. These operators aggregate first, so a skewed group is
reduced map-side, then join the small result back so adaptive query execution (AQE) can split the hot key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    inline,
    min_by,
    struct,
    unix_micros,
    xxhash64,
)

from touchline.functions.values import coalesce_zero
from touchline.operators.key_filter import CompositeKeyFilter, KeyFilter
from touchline.runtime import fits_broadcast, broadcast_if_small, materialize


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(*variants: Mapping[str, Column]) -> Column:
    """Return a generator expression that explodes each input row into one row per variant, in a single scan."""
    return inline(
        array(
            *(
                struct(*(value.alias(name) for name, value in row.items()))
                for row in variants
            )
        )
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe key equality, keeping the left side's key columns.

    Also used to join an aggregate back to its input rows. A plain join would run in the final
    aggregation stage, where AQE cannot split a hot key.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose keys are in the intermediate table ``keys_df``, filtering map-side. Null keys match."""
    if fits_broadcast(keys_df):
        return join_null_safe(df, broadcast(keys_df), keys_df.columns, "left_semi")
    return _filter_by_large_key_set(df, keys_df, df.select(*keys_df.columns).distinct())


def _filter_by_large_key_set(
    df: DataFrame, keys_df: DataFrame, input_keys: DataFrame
) -> DataFrame:
    """Apply an approximate filter for ``keys_df``, then anti-join its false positives among ``input_keys``."""
    key_filter = CompositeKeyFilter(keys_df)
    keys = keys_df.columns
    false_positives = materialize(
        join_null_safe(
            key_filter.admitted(input_keys),
            broadcast_if_small(keys_df),
            keys,
            "left_anti",
        )
    )
    return join_null_safe(
        key_filter.admitted(df), broadcast_if_small(false_positives), keys, "left_anti"
    )


def rows_at_max(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return all rows with the maximum non-null ``value_col`` in their group."""
    non_null_df = df.filter(col(value_col).isNotNull())
    max_values = non_null_df.groupBy(*keys).agg(F.max(value_col).alias(value_col))
    return join_null_safe(non_null_df, max_values, [*keys, value_col], "left_semi")


def filter_latest_version(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Like ``rows_at_max``, for data with many rows per version. Only the distinct versions are shuffled.

    If there are too many versions to broadcast, an approximate filter is built from the latest ones. Its
    false positives are found among the distinct versions and removed by anti-join, so the result is exact.
    """
    non_null_df = df.filter(col(version_col).isNotNull())
    version_keys = [*keys, version_col]
    versions = materialize(non_null_df.select(*version_keys).distinct())
    latest_versions = versions.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    if fits_broadcast(versions):
        return join_null_safe(non_null_df, latest_versions, version_keys, "left_semi")
    return _filter_by_large_key_set(non_null_df, materialize(latest_versions), versions)


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate keys, possibly with a few false positives. Only key hashes are shuffled."""
    key_hash = xxhash64(*keys).alias("_digest")
    duplicate_hashes = materialize(
        df.groupBy(key_hash).count().filter(col("count") > 1).select("_digest")
    )
    return (
        KeyFilter(duplicate_hashes).admitted(df.select("*", key_hash)).drop("_digest")
    )


def drop_superseded(
    df: DataFrame, revisions: DataFrame, keys: Sequence[str], revision_col: str
) -> DataFrame:
    """Drop rows whose keys have a higher ``revision_col`` in ``revisions``. A null revision counts as 0.

    When ``revisions`` is small, Spark broadcasts its keys and ``df`` is not shuffled.
    """
    latest_revisions = revisions.groupBy(
        *(col(key).alias(f"_right_{key}") for key in keys)
    ).agg(F.max(revision_col).alias("_newest"))
    key_conditions = [col(key).eqNullSafe(col(f"_right_{key}")) for key in keys]
    return df.join(
        latest_revisions,
        [*key_conditions, coalesce_zero(revision_col) < col("_newest")],
        "left_anti",
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group, sorted ascending by ``order_by``."""
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    first_rows = df.groupBy(*keys).agg(
        min_by(non_key_struct, struct(*order_by)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def newest_first(timestamp_col: str) -> Column:
    """Return an ascending sort key that puts the latest timestamp first."""
    return -unix_micros(timestamp_col)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``place``.

    Spark also applies the row-number limit before the shuffle, so a group's task receives at most
    ``k`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def with_rank(df: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Add the rank as ``place``: 1 plus the number of rows in the group with a higher integer score.

    The window runs over a group's distinct scores, which have low cardinality regardless of group size.
    """
    higher_scores = (
        Window.partitionBy(*keys)
        .orderBy(desc(score_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    score_counts = df.groupBy(*keys, score_col).count()
    ranks = score_counts.select(
        *keys,
        score_col,
        (coalesce_zero(F.sum("count").over(higher_scores)) + 1).alias("place"),
    )
    return join_null_safe(df, ranks, [*keys, score_col])


def sum_by_keys(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum the non-key columns of several DataFrames per key, defaulting to 0 for missing values.

    Uses one union and one aggregation instead of a chain of outer joins.
    """
    unioned = union_by_name(dfs)
    sums = [
        coalesce_zero(F.sum(name)).alias(name)
        for name in unioned.columns
        if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*sums)
