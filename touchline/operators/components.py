"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration every node gets a pseudorandom hash and merges into the neighbour with the lowest
one. That removes a constant fraction of the nodes, so long chains take O(log n) iterations. Before
the shuffle each task contracts its local edges, which resolves most of a graph whose related edges
are co-located and reduces a high-degree node to one row per task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from touchline.operators.groups import join_null_safe
from touchline.runtime import MAX_COMPONENT_EDGES, materialize, get_size_limit

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BATCHES_IN_MEMORY = 20
# A task holds an entire bundle in memory, so the target size is far below the single-component limit.
_EDGES_PER_BUNDLE = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, identified by one of its nodes.

    Edges are undirected, and those with a null endpoint are ignored.
    """
    remaining = edges.toDF("a", "b").dropna()
    node_type = remaining.schema["a"].dataType.simpleString()
    mappings = []
    while not mappings or not remaining.isEmpty():
        seed = lit(len(mappings))
        hashed = remaining.select(
            "a",
            "b",
            xxhash64("a", seed).alias("a_lot"),
            xxhash64("b", seed).alias("b_lot"),
        )
        star_edges = materialize(
            hashed.mapInArrow(_contract_local_edges, f"a {node_type}, b {node_type}")
        )
        mapping = materialize(
            star_edges.groupBy("a")
            .agg(min_by("b", xxhash64("b", seed)))
            .toDF("node", "component")
        )
        mappings.append(mapping)
        relabelled = star_edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        contracted = relabelled.select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        remaining = materialize(contracted.filter(col("a") != col("b")).distinct())

    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        resolved = previous_mapping.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = materialize(
            resolved.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def split_by_component(
    edges: DataFrame, src_col: str, dst_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Partition a graph by connected component into independent units of work.

    Returns the edges of all components that fit in one task, hashed evenly into ``bundle`` buckets,
    and the edges of the larger components, or None if there are none.
    """
    spark = edges.sparkSession
    max_edges = get_size_limit(spark, MAX_COMPONENT_EDGES)
    labels = connected_components(edges.select(src_col, dst_col)).toDF(
        src_col, "component"
    )
    degrees = edges.groupBy(src_col).count().join(labels, src_col)
    sizes = materialize(degrees.groupBy("component").agg(F.sum("count").alias("size")))
    total_edges, largest_size = (
        value or 0 for value in sizes.agg(F.sum("size"), F.max("size")).first()
    )
    num_bundles = max(
        spark.sparkContext.defaultParallelism,
        total_edges // min(max_edges, _EDGES_PER_BUNDLE) + 1,
    )
    with_size = edges.join(join_null_safe(labels, sizes, ["component"]), src_col)
    small_df = with_size.filter(col("size") <= max_edges).withColumn(
        "bundle", pmod(xxhash64("component"), lit(num_bundles))
    )
    large_df = (
        with_size.filter(col("size") > max_edges).select(*edges.columns)
        if largest_size > max_edges
        else None
    )
    return small_df.select(*edges.columns, "bundle"), large_df


def label_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each zero-indexed node with the lowest node in its component, given edges ``src[i]``-``dst[i]``."""
    parent = np.arange(num_nodes)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk's edges with one edge from every node to the lowest-hash node in its local component."""
    for chunk in batched(batches, _MAX_BATCHES_IN_MEMORY):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate(
            [edges["a_lot"].to_numpy(), edges["b_lot"].to_numpy()]
        )
        hash_order = np.argsort(hashes)
        labels = label_local_components(
            *np.split(np.argsort(hash_order)[codes], 2), len(hashes)
        )
        nodes = endpoints.dictionary.take(hash_order)
        yield pa.record_batch({"a": nodes, "b": nodes.take(labels)})
