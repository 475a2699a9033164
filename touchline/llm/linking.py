"""Group linked near duplicates into connected components without storing every pair in a dense component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.components import connected_components, label_local_components
from touchline.operators.groups import join_null_safe
from touchline.runtime import materialize


def build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the links ``src[i]``-``dst[i]`` to at most one per node, preserving the connected components."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[label_local_components(*np.split(node_indices, 2), len(nodes))]
    return nodes[nodes != roots], roots[nodes != roots]


def min_value_per_component(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked ``node`` of a (node, value) table with the ``smallest`` value in its connected component."""
    members = materialize(
        connected_components(links).join(nodes.toDF("node", "value"), "node")
    )
    min_values = members.groupBy("component").agg(F.min("value").alias("smallest"))
    return join_null_safe(members, min_values, ["component"]).select("node", "smallest")
