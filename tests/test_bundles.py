"""Tests for partitioning a graph's connected components into bounded-size bundles."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, count, count_distinct

from touchline.operators.components import _contract_local_edges, split_by_component


def test_local_edge_contraction_uses_bounded_batches():
    endpoints = np.arange(1_000_000).reshape(50, 2, 10_000)
    batches = (
        pa.record_batch({"a": a, "b": b, "a_lot": a, "b_lot": b}) for a, b in endpoints
    )
    node_counts = list(map(len, _contract_local_edges(batches)))
    assert max(node_counts) <= 400_000 and sum(node_counts) == endpoints.size


def test_bundle_size_is_bounded_for_small_components(spark):
    edges_df = spark.range(1_000_000).select(
        (col("id") % 2000).alias("a"), (col("id") % 2000 + 2000).alias("b")
    )
    bundled_df, oversized_df = split_by_component(edges_df, "a", "b")
    bundles = (
        bundled_df.groupBy("bundle")
        .agg(count("*").alias("edges"), count_distinct("a").alias("parts"))
        .collect()
    )
    assert oversized_df is None and max(bundle.edges for bundle in bundles) < 150_000
    assert (
        sum(bundle.edges for bundle in bundles) == 1_000_000
        and sum(bundle.parts for bundle in bundles) == 2000
    )
