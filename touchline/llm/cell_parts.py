"""Partition overlapping cells into parts of bounded size, and pair the parts that must be searched against each other.

Each node has a random partitioning key (``lot``), a list of ``cells``, and a tight ``ball`` ID (``NO_NEIGHBOUR`` if none).
A *layout* gives the number of ``parts`` per ``cell`` and ``ball``, so a ball never shares a part with other nodes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from touchline.llm.proximity_graph import NO_NEIGHBOUR
from touchline.llm.vectors import num_partitions_for
from touchline.operators.groups import join_null_safe

_GROUP_KEYS = ["cell", "ball"]


def partition_cells(nodes: DataFrame, most_rows: int) -> DataFrame:
    """Build a layout with up to roughly ``most_rows`` nodes per part."""
    return _count_group_sizes(nodes).select(
        *_GROUP_KEYS, num_partitions_for(col("count"), most_rows).alias("parts")
    )


def split_oversized_parts(
    nodes: DataFrame, layout: DataFrame, most_rows: int
) -> DataFrame:
    """Split the parts of a layout that exceed ``most_rows`` after nodes were assigned to additional cells."""
    current_parts = coalesce("parts", lit(1))
    new_parts = current_parts * num_partitions_for(
        col("count") / current_parts, most_rows
    )
    return (
        _count_group_sizes(nodes)
        .join(layout, _GROUP_KEYS, "left")
        .select(*_GROUP_KEYS, new_parts.alias("parts"))
    )


def assign_parts(nodes: DataFrame, layout: DataFrame) -> DataFrame:
    """Explode each node to one row per ``cell`` and assign its ``part`` within that cell."""
    members = join_null_safe(
        nodes.withColumn("cell", explode("cells")), layout, _GROUP_KEYS
    )
    return members.withColumn("part", pmod("lot", col("parts")))


def replicate_to_blocks(nodes: DataFrame, layout: DataFrame) -> DataFrame:
    """Replicate each node to every (``searched``, ``searching``) pair of parts in a cell that includes its own part.

    Parts are numbered across the whole cell. Parts of the same ball are not paired, since their links are known.
    """
    cell_window = Window.partitionBy("cell")
    bounds = {
        "stop": F.sum("parts").over(cell_window.orderBy("ball")),
        "all_parts": F.sum("parts").over(cell_window),
    }
    start = col("stop") - col("parts")
    members = assign_parts(nodes, layout.withColumns(bounds)).withColumn(
        "part", start + col("part")
    )
    skip_end = when(col("ball") == NO_NEIGHBOUR, start).otherwise(col("stop"))
    paired_parts = concat(
        _range_array(lit(0), start), _range_array(skip_end, col("all_parts"))
    )
    replicated = members.select(
        *nodes.columns, "cell", "part", explode(paired_parts).alias("other")
    )
    return replicated.withColumns(
        {"searched": least("part", "other"), "searching": greatest("part", "other")}
    )


def _count_group_sizes(nodes: DataFrame) -> DataFrame:
    return (
        nodes.select(explode("cells").alias("cell"), "ball")
        .groupBy(*_GROUP_KEYS)
        .count()
    )


def _range_array(start: Column, stop: Column) -> Column:
    return array_remove(sequence(start, stop), stop)
