"""Estimate the recall of a near-duplicate search, at a cost independent of how rare the links are.

A fixed number of probes is compared with all nodes in one scan. If true links are rare, the sample may
contain none, so synthetic neighbours just within the threshold are also injected for the search to recover.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, when, xxhash64

from touchline.llm.proximity_graph import NO_NEIGHBOUR, SEARCH_BATCH_SIZE
from touchline.llm.vector_cells import generate_pairs_at_cosine
from touchline.llm.vectors import group_by_dimension
from touchline.operators.groups import union_by_name
from touchline.runtime import materialize, repartition_if_small

# Nodes with more links than this are sampled in the large-group stratum.
_LOW_DEGREE_THRESHOLD = 4
_KINDS = ("ball", "group", "sparse")
# Synthetic neighbours are placed at this fraction of the threshold angle, so rounding cannot push them past it.
_SYNTHETIC_ANGLE_FACTOR = 0.99


def generate_synthetic_neighbours(
    nodes: DataFrame, threshold: float, count: int
) -> DataFrame:
    """Generate a neighbour for each of ``count`` nodes. The neighbour of node n has id -1 - n and zero ``copies``."""
    sample = nodes.orderBy("lot").limit(count).toArrow()
    # Sort by dimension to match the order in which pairs are generated.
    sample = sample.take(pc.sort_indices(pc.list_value_length(sample["vector"])))
    _, neighbours = generate_pairs_at_cosine(
        sample["vector"], math.cos(_SYNTHETIC_ANGLE_FACTOR * math.acos(threshold))
    )
    synthetic = nodes.sparkSession.createDataFrame(
        pa.table({"node": -1 - sample["node"].to_numpy(), "vector": neighbours})
    )
    vector = col("vector").cast(nodes.schema["vector"].dataType.simpleString())
    return materialize(
        synthetic.withColumns(
            {"vector": vector, "lot": xxhash64(vector), "copies": lit(0)}
        )
    )


def sampled_recall(
    nodes: DataFrame, link_counts: DataFrame, threshold: float, probes: int
) -> float | None:
    """Return the minimum recall across node strata, so that a large group cannot mask missed isolated pairs.

    ``link_counts`` has the number of ``links`` found for each ``node``, and its ``ball``. Samples up to
    ``probes`` nodes from each of three strata. Returns None if no sampled node has a true link.
    """
    stratum = (
        when(col("ball") != NO_NEIGHBOUR, "ball")
        .when(col("links") > _LOW_DEGREE_THRESHOLD, "group")
        .otherwise("sparse")
    )
    stratified = (
        nodes.select("node", "lot")
        .join(link_counts, "node", "left")
        .fillna(0, "links")
        .withColumn("kind", stratum)
    )
    stratified = materialize(stratified)
    stratum_samples = (
        stratified.filter(col("kind") == name).orderBy(desc("lot")).limit(probes)
        for name in _KINDS
    )
    sample = (
        nodes.drop("lot")
        .join(broadcast(union_by_name(stratum_samples)), "node")
        .toArrow()
    )
    true_counts = dict(
        _true_links(sample, repartition_if_small(nodes), threshold).collect()
    )
    recalls_by_stratum = {}
    for probe in sample.drop_columns("vector").to_pylist():
        if probe["node"] in true_counts:
            recalls_by_stratum.setdefault(probe["kind"], []).append(
                probe["links"] / true_counts[probe["node"]]
            )
    return min(
        (sum(recalls) / len(recalls) for recalls in recalls_by_stratum.values()),
        default=None,
    )


def _true_links(sample: pa.Table, nodes: DataFrame, threshold: float) -> DataFrame:
    """Count the ``true_links`` of each sampled ``node`` by brute force, omitting nodes that have none."""
    sample_ids = sample["node"].to_numpy()
    probes_by_dims = {
        dims: (sample_ids[rows], vectors)
        for dims, (rows, vectors) in group_by_dimension(sample["vector"]).items()
    }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, (rows, vectors) in group_by_dimension(batch["vector"]).items():
                probe_ids, probe_vectors = probes_by_dims.get(
                    dims, (sample_ids[:0], vectors[:0])
                )
                link_counts = np.zeros(len(probe_ids), np.int64)
                for chunk in np.array_split(
                    np.arange(len(rows)), len(rows) // SEARCH_BATCH_SIZE + 1
                ):
                    probe_idx, row_idx = np.nonzero(
                        probe_vectors @ vectors[chunk].T >= threshold
                    )
                    matches = batch.select(["node", "copies"]).take(
                        rows[chunk][row_idx]
                    )
                    is_other_node = matches["node"].to_numpy() != probe_ids[probe_idx]
                    np.add.at(
                        link_counts,
                        probe_idx,
                        matches["copies"].to_numpy() * is_other_node,
                    )
                yield pa.record_batch(
                    {
                        "node": probe_ids[link_counts > 0],
                        "true_links": link_counts[link_counts > 0],
                    }
                )

    partial_counts = nodes.mapInArrow(count_links, "node long, true_links long")
    return partial_counts.groupBy("node").agg(F.sum("true_links").alias("true_links"))
