"""Skew-safe row numbering and sliding windows that never process a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    when,
)

from touchline.functions.values import floor_div, coalesce_zero
from touchline.operators.groups import join_null_safe
from touchline.runtime import (
    MAX_WINDOW_ROWS,
    broadcast_if_small,
    materialize,
    reliable_checkpoint,
    get_size_limit,
)

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index in this many low bits, with the partition ID above them.
_ROW_BITS = 33
# Cap sparse IDs well below the bigint maximum, leaving headroom to derive keys from them and increment those keys.
_MAX_SPARSE_NUMBERS = 2**58
# A slice contains at most 2 ** _SLICE_BITS distinct line numbers.
_SLICE_BITS = 10


def number_rows(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers to a sorted DataFrame, preserving its partitioning and order.

    Rows are numbered within each partition and offset by the row count of the preceding partitions. Only
    one count per partition is collected. The checkpoint freezes the sort's sampled range boundaries.
    """
    checkpointed = reliable_checkpoint(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    offset = _partition_offset(checkpointed, output_col, count("*"))
    return checkpointed.withColumn(
        output_col, offset + col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def assign_range_starts(
    sorted_df: DataFrame, size_col: str, output_col: str
) -> DataFrame:
    """Like ``number_rows``, but reserve a range of ``size_col`` numbers per row and add the start of that range."""
    checkpointed = reliable_checkpoint(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    preceding = (
        Window.partitionBy(shiftright(output_col, _ROW_BITS))
        .orderBy(output_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return checkpointed.withColumn(
        output_col,
        _partition_offset(checkpointed, output_col, F.sum(size_col))
        + coalesce_zero(F.sum(size_col).over(preceding)),
    )


def _partition_offset(checkpointed: DataFrame, id_col: str, size_agg: Column) -> Column:
    partition_id = shiftright(id_col, _ROW_BITS).cast("int")
    sizes = dict(checkpointed.groupBy(partition_id).agg(size_agg).collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    return get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )


def with_slice_id(
    df: DataFrame, keys: Sequence[str], line_col: str, output_col: str
) -> DataFrame:
    """Add a slice ID that splits each group into bounded slices and increases with the integer ``line_col``.

    A small group forms one slice, however sparse its line numbers. Null line numbers go in the group's first slice.
    """
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
    large_groups = materialize(group_sizes.filter(col("_size") > 2**_SLICE_BITS))
    slice_id = coalesce(
        when(col("_size").isNotNull(), shiftright(line_col, _SLICE_BITS)), lit(-(2**63))
    )
    return (
        join_null_safe(df, broadcast_if_small(large_groups), keys, "left")
        .withColumn(output_col, slice_id)
        .drop("_size")
    )


def assign_sparse_ids(
    df: DataFrame, keys: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Assign unique 1-based IDs, with gaps, ordered by the integer ``keys`` and then by ``position_col``.

    The values are encoded as one mixed-radix number, which avoids sorting or shuffling rows. If the
    key ranges are too wide to encode, the distinct keys are numbered consecutively first.
    """
    sort_cols = [*keys, position_col]
    bounds = df.agg(
        *(array_compact(array(F.min(column), F.max(column))) for column in sort_cols)
    ).first()
    spans = [
        range(min_max[0], min_max[1] + 1) if min_max else range(1) for min_max in bounds
    ]
    if math.prod(
        span.stop - span.start for span in spans
    ) > _MAX_SPARSE_NUMBERS and list(keys) != [output_col]:
        group_ids = number_rows(df.select(*keys).distinct().orderBy(*keys), output_col)
        return assign_sparse_ids(
            join_null_safe(df, group_ids, keys), [output_col], position_col, output_col
        )
    sparse_id = lit(0).cast("long")
    for column, span in zip(sort_cols, spans):
        sparse_id = sparse_id * len(span) + (col(column) - span.start)
    return df.withColumn(output_col, sparse_id + 1)


@dataclass(frozen=True)
class OrderedGroups:
    """Order-dependent operations on rows grouped by ``keys``.

    Without ``block_rows``, these use standard windows. With it, rows are numbered by a distributed
    sort, and windows run over blocks of that many rows. Both modes give the same results.
    """

    keys: tuple[str, ...]
    block_rows: int | None = None

    def split_by(self, *keys: str) -> OrderedGroups:
        return replace(self, keys=(*self.keys, *keys))

    def number(self, df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        group_window = Window.partitionBy(*self.keys)
        if self.block_rows is None:
            return df.withColumn(
                output_col,
                row_number().over(group_window.orderBy(*order_by)).cast("long"),
            )
        numbered = number_rows(df.orderBy(*self.keys, *order_by), output_col)
        blocks = numbered.withColumn(
            "_block", floor_div(col(output_col), self.block_rows)
        )
        block_starts = blocks.groupBy(*self.keys, "_block").agg(
            F.min(output_col).alias("_start")
        )
        group_starts = block_starts.withColumn(
            "_start", F.min("_start").over(group_window)
        )
        joined = join_null_safe(blocks, group_starts, [*self.keys, "_block"])
        return joined.withColumn(output_col, col(output_col) - col("_start") + 1).drop(
            "_block", "_start"
        )

    def slide(
        self,
        df: DataFrame,
        order_by: SortOrder,
        max_offset: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add the window columns from ``build_columns``, which may look at most ``max_offset`` rows back or ahead.

        Rows near a block boundary are replicated into neighbouring blocks, and the copies are dropped afterwards.
        """
        if self.block_rows is None:
            return df.withColumns(
                dict(build_columns(Window.partitionBy(*self.keys).orderBy(*order_by)))
            )
        first_block, own_block, last_block = (
            floor_div(col("_position") + offset, self.block_rows)
            for offset in (-max_offset, 0, max_offset)
        )
        replicated = self.number(df, order_by, "_position").withColumn(
            "_block", explode(sequence(first_block, last_block))
        )
        window = Window.partitionBy(*self.keys, "_block").orderBy("_position")
        return (
            replicated.withColumns(dict(build_columns(window)))
            .filter(col("_block") == own_block)
            .drop("_block", "_position")
        )


def apply_to_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, OrderedGroups], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` with standard windows for groups that fit in one task, and in blocks for hot keys.

    ``sized_by`` is a cheaper DataFrame to compute group sizes from. Its groups must be at least as large.
    """
    max_rows = get_size_limit(df.sparkSession, MAX_WINDOW_ROWS)
    group_sizes = (df if sized_by is None else sized_by).groupBy(*keys).count()
    hot_keys = group_sizes.filter(col("count") > max_rows)
    if hot_keys.isEmpty():
        return transform(df, OrderedGroups(tuple(keys)))
    hot_keys = materialize(hot_keys)
    small_groups = transform(
        join_null_safe(df, hot_keys, keys, "left_anti"), OrderedGroups(tuple(keys))
    )
    return small_groups.unionByName(
        transform(
            join_null_safe(df, hot_keys, keys, "left_semi"),
            OrderedGroups(tuple(keys), max_rows),
        )
    )
