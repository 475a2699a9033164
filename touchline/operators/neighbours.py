"""Exact k-nearest-neighbour search for low-dimensional data, using only sorts and equi-joins.

Points are sorted along a Z-order curve. A point's neighbours on the curve give a search radius that
must contain its true nearest neighbours. Nested curve segments form a tree of bounding boxes, and
the search descends only into boxes within that radius. Each point is therefore compared only with
nearby points, regardless of the size or density of its group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
)

from touchline.operators.groups import top_k_per_group
from touchline.operators.ordering import number_rows
from touchline.runtime import (
    MAX_BROADCAST_ROWS,
    materialize,
    get_size_limit,
    repartition_if_small,
)

# Each bounding box holds 2 ** _FAN_OUT_BITS points or child boxes.
_FAN_OUT_BITS = 4
# Search radii are computed in window partitions of 2 ** _WINDOW_BITS consecutive points.
_WINDOW_BITS = 12


def nearest_neighbours(
    points: DataFrame, id_col: str, group_col: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours within its group, as ``place``, ``neighbour`` and ``distance``."""
    location_cols = [group_col, *axes]
    locations = materialize(points.select(col(id_col).alias("id"), *location_cols))
    # Duplicate points are interchangeable, so k + 1 per location suffice for any query, including their own.
    representatives = top_k_per_group(
        locations, location_cols, ["id"], k + 1
    ).withColumnRenamed("place", "copy")
    curve = number_rows(
        representatives.withColumn("z", _z_order(axes))
        .orderBy(group_col, "z", *axes, "id")
        .drop("z"),
        "position",
    )

    candidates = _find_candidates_in_radius(
        materialize(_search_radii(curve, group_col, axes, k)), curve, group_col, axes
    )
    with_distance = candidates.withColumn(
        "distance", _euclidean_norm([col(axis) - col(f"to_{axis}") for axis in axes])
    )
    nearest = top_k_per_group(
        with_distance.filter(col("distance") <= col("radius")),
        location_cols,
        ["distance", "neighbour"],
        k + 1,
    )
    neighbour_lists = nearest.groupBy(*location_cols).agg(
        array_sort(collect_list(struct("distance", "neighbour"))).alias("nearest")
    )

    excluding_self = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbour"] != col("id")), 1, k
    )
    exploded = locations.join(materialize(neighbour_lists), location_cols).select(
        "id", posexplode(excluding_self).alias("index", "near")
    )
    rank = (col("index") + 1).alias("place")
    return exploded.select(
        col("id").alias(id_col), rank, "near.neighbour", "near.distance"
    )


def _euclidean_norm(deltas: Sequence[Column]) -> Column:
    return sqrt(sum(delta * delta for delta in deltas))


def _z_order(axes: Sequence[str]) -> Column:
    """Interleave the coordinate bits into a Z-order value. The arctangent maps any coordinate into a fixed range."""
    bits_per_axis = 60 // len(axes)
    cells_sql = ", ".join(
        f"CAST((atan({axis}) / pi() + 0.5) * {2**bits_per_axis - 1} AS BIGINT)"
        for axis in axes
    )
    spread_bits_sql = " | ".join(
        f"shiftleft(cell & {1 << bit}L, {bit * (len(axes) - 1)})"
        for bit in range(bits_per_axis)
    )
    return expr(
        f"aggregate(array({cells_sql}), 0L, (z, cell) -> shiftleft(z, 1) | {spread_bits_sql})"
    )


def _search_radii(
    curve: DataFrame, group_col: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each distinct location with a ``radius`` covering ``k`` other points, or infinity if its group is too small.

    Points near a window partition boundary are replicated to the adjacent one, so no point misses its neighbours.
    """
    first_segment, own_segment, last_segment = (
        shiftright(col("position") + offset, _WINDOW_BITS)
        for offset in (-2 * k, 0, 2 * k)
    )
    window = (
        Window.partitionBy(group_col, "stretch")
        .orderBy("position")
        .rowsBetween(-2 * k, 2 * k)
    )
    replicated = curve.withColumn(
        "stretch", explode(sequence(first_segment, last_segment))
    )
    nearby = replicated.withColumn(
        "nearby", collect_list(struct(*axes)).over(window)
    ).filter(col("stretch") == own_segment)
    distances = transform(
        "nearby",
        lambda other: _euclidean_norm([col(axis) - other[axis] for axis in axes]),
    )
    radius = coalesce(get(sort_array(distances), k), lit(math.inf))
    return nearby.filter(col("copy") == 1).select(
        group_col, *axes, radius.alias("radius")
    )


def _find_candidates_in_radius(
    queries: DataFrame, curve: DataFrame, group_col: str, axes: Sequence[str]
) -> DataFrame:
    """Pair each query with the points of every leaf bounding box that intersects its search radius."""
    num_points, num_groups = curve.agg(count("*"), count_distinct(group_col)).first()

    def join_children(
        frontier: DataFrame, children: DataFrame, max_rows: int
    ) -> DataFrame:
        with_parent = children.withColumn("box", shiftright("position", _FAN_OUT_BITS))
        can_broadcast = max_rows <= get_size_limit(
            curve.sparkSession, MAX_BROADCAST_ROWS
        )
        return frontier.join(
            with_parent.hint("broadcast" if can_broadcast else "merge"),
            [group_col, "box"],
        )

    bounds = [
        agg_fn(axis).alias(f"{prefix}_{axis}")
        for axis in axes
        for prefix, agg_fn in (("low", F.min), ("high", F.max))
    ]
    axis_distances = [
        expr(f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0D)")
        for axis in axes
    ]
    frontier = repartition_if_small(queries).withColumn("box", lit(0).cast("long"))
    for shift in reversed(range(_FAN_OUT_BITS, num_points.bit_length(), _FAN_OUT_BITS)):
        boxes = curve.groupBy(
            group_col, shiftright("position", shift).alias("position")
        ).agg(*bounds)
        in_radius = join_children(
            frontier, boxes, (num_points >> shift) + num_groups
        ).filter(_euclidean_norm(axis_distances) <= col("radius"))
        frontier = in_radius.select(*queries.columns, col("position").alias("box"))
    target_aliases = {"id": "neighbour", **{axis: f"to_{axis}" for axis in axes}}
    targets = curve.drop("copy").withColumnsRenamed(target_aliases)
    return join_children(frontier, targets, num_points)
