"""Near-duplicate detection for embeddings, using range search on a single flat robust-pruned graph.

1. Deduplicate identical vectors into one node and assign it to its nearest cells. Assignments per node
   grow with the cell count, so that a pair at the threshold remains equally likely to share a cell.
2. Build a robust-pruned graph per cell and merge each node's adjacency lists across cells. A node's
   edges to close neighbours are replicated to all its cells, and it is added to those neighbours' cells,
   so that searches can cross cell boundaries. Long-range edges stay in the cell they were built for.
3. Query every node in each cell: search greedily from the medoid, then expand outwards while points
   remain in range. Cells use half precision; candidates are verified in double precision.
4. Measure recall by comparing sampled nodes with all vectors and by searching for synthetic pairs.
   Widen the search until both checks meet the recall target.

Nodes with few neighbours emit them as a list, and Spark deduplicates pairs found in several cells. Nodes
with many are *dense*: links between them are counted exactly in the first cell each pair shares, and
the task emits only a spanning forest. Oversized cells are split into parts that are searched against
each other in separate tasks. Members of a large tight ball are all linked, so they search only for
links outside the ball, at a cost linear in its size.
"""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    try_element_at,
    xxhash64,
)

from touchline.llm.cell_parts import (
    partition_cells,
    split_oversized_parts,
    replicate_to_blocks,
    assign_parts,
)
from touchline.llm.link_audit import generate_synthetic_neighbours, sampled_recall
from touchline.llm.linking import min_value_per_component
from touchline.llm.proximity_graph import (
    NO_NEIGHBOUR,
    SEARCH_BATCH_SIZE,
    beam_search,
    build_graph,
    find_entry_points,
    to_padded_rows,
)
from touchline.llm.tight_balls import (
    Balls,
    find_balls,
    links_within_balls,
    assign_balls,
)
from touchline.llm.vector_cells import (
    Codebooks,
    fit_codebooks,
    generate_pairs_at_cosine,
)
from touchline.llm.vectors import (
    COARSE_ERROR,
    coarse,
    unpack_coarse_vectors,
    cosines,
    exact_cosine,
    ragged_lists,
    unit_vectors,
    nullify_invalid_vectors,
)
from touchline.operators.components import label_local_components
from touchline.operators.groups import explode_variants, union_by_name
from touchline.runtime import materialize, release, short_lived_tables

_SAMPLES_PER_CENTRE = 64
# Margin below the similarity threshold within which the search still expands a point.
_RANGE_SLACK = 0.05
_AUDIT_PAIRS = 2000
# A node with more neighbours than this in a single task is treated as dense.
_MAX_LISTED_NEIGHBOURS = 32
_NEIGHBOUR_LISTS_SCHEMA = (
    "node long, cell long, neighbours array<long>, cells array<long>, close array<long>"
)
_LINKS_SCHEMA = "node long, ball long, links long, leader long"


@dataclass(frozen=True)
class GraphSettings:
    """Settings for graph construction and search.

    Four settings cap sample sizes: ``max_sample_rows`` for fitting cells, ``ball_sample_rows`` for
    candidate tight-ball centres, ``audit_rows`` for recall probes per node type, and ``planted_rows``
    for nodes given a synthetic neighbour. ``overlap`` is the minimum number of cells per node; it is
    increased until the fraction of pairs at the threshold that share a cell reaches ``min_shared``.
    """

    shard_rows: int = 4096
    overlap: int = 4
    degree: int = 12
    beam: int = 16
    alpha: float = 1.2
    max_sample_rows: int = 50_000
    ball_sample_rows: int = 4096
    audit_rows: int = 2000
    min_recall: float = 0.95
    planted_rows: int = 500
    min_shared: float = 0.995


class RecallError(RuntimeError):
    """Raised when even the widest search fails to reach ``min_recall``."""


class _SearchResult(NamedTuple):
    """Link rows (``node``, ``ball``, a partial ``links`` count and a connected ``leader`` node) and measured recall."""

    links: DataFrame
    recall: float | None


def group_by_embedding_similarity(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: GraphSettings = GraphSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each input row's id, ``n_links``, ``component_id`` and ``kept`` flag, plus the run's ``audited_recall``.

    Rows are linked if the search finds them with cosine similarity of at least ``threshold``. ``n_links``
    counts the other directly linked rows, ``component_id`` is the smallest id in the connected component,
    and ``kept`` is true for rows with that id. Vectors that are null, zero or contain a null or non-finite
    element are never linked, nor are vectors of different lengths. Duplicate rows link to each other.
    ``component_id`` is null only if the component has no non-null id. Other columns are ignored, and
    empty input gives an empty result.

    ``audited_recall`` is the lowest recall across node types, or the recall on synthetic pairs if no sampled
    node has a link. Raises ``RecallError`` if no search reaches ``min_recall`` on both measures.
    """
    digest = struct(
        xxhash64("vector").alias("lot"), xxhash64(lit(1), "vector").alias("check")
    )
    rows = nullify_invalid_vectors(embeddings, id_column, vector_column).withColumn(
        "digest", digest
    )
    valid_rows = rows.filter(col("vector").isNotNull())
    distinct_vectors = valid_rows.groupBy("digest").agg(
        first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("id").alias("least_id"),
    )
    with short_lived_tables(embeddings.sparkSession) as retain:
        nodes = materialize(
            distinct_vectors.sortWithinPartitions("digest").withColumn(
                "node", monotonically_increasing_id()
            )
        )
        links, recall = _find_links_with_recall_audit(
            nodes.select("node", "digest.lot", "vector", "copies"), threshold, settings
        )
        min_ids = min_value_per_component(
            nodes.select("node", "least_id"), links.select("node", "leader")
        )
        node_stats = nodes.join(_sum_link_counts(links), "node", "left").join(
            min_ids, "node", "left"
        )
        n_links = col("copies") - 1 + coalesce("links", lit(0))
        component_id = coalesce("smallest", "least_id")
        node_stats = retain(
            node_stats.select(
                "digest", n_links.alias("n_links"), component_id.alias("component_id")
            )
        )
    invalid_rows = rows.filter(col("vector").isNull()).select("id", lit(0), "id")
    groups = (
        valid_rows.join(node_stats, "digest")
        .select("id", "n_links", "component_id")
        .union(invalid_rows)
    )
    is_representative = col("id").eqNullSafe(col("component_id"))
    audited_recall = lit(recall).cast("double")
    return groups.withColumns(
        {"kept": is_representative, "audited_recall": audited_recall}
    ).withColumnRenamed("id", id_column)


def _find_links_with_recall_audit(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> _SearchResult:
    if not (count := nodes.count()):
        return _SearchResult(
            nodes.sparkSession.createDataFrame([], _LINKS_SCHEMA), None
        )
    synthetic_nodes = generate_synthetic_neighbours(
        nodes, threshold, settings.planted_rows
    )
    while True:
        balls, codebooks, settings = _fit_cells(nodes, count, threshold, settings)
        graph, layout = _build_flat_graph(
            nodes.unionByName(synthetic_nodes), balls, codebooks, threshold, settings
        )
        links, synthetic_recall = _search_cells(graph, layout, threshold, settings)
        probe_recall = sampled_recall(
            nodes, _sum_link_counts(links), threshold, settings.audit_rows
        )
        recall = synthetic_recall if probe_recall is None else probe_recall
        if min(recall, synthetic_recall) >= settings.min_recall:
            return _SearchResult(links, recall)
        # Once the beam is as large as a part, the search already visits all of it.
        if settings.beam >= 2 * settings.shard_rows:
            raise RecallError(
                f"the widest search for near duplicates has a recall of {min(recall, synthetic_recall):.3f}"
            )
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )


def _fit_cells(
    nodes: DataFrame, count: int, threshold: float, settings: GraphSettings
) -> tuple[Balls, Codebooks, GraphSettings]:
    """Return tight balls too large for one shard, codebooks for the remaining nodes, and settings with tuned overlap."""
    sample = (
        nodes.orderBy("lot")
        .limit(max(settings.max_sample_rows, settings.ball_sample_rows))
        .toArrow()["vector"]
    )
    balls = find_balls(
        sample[: settings.ball_sample_rows],
        threshold,
        least_share=settings.shard_rows / count,
    )
    unassigned = sample.filter(
        pc.equal(balls.place(sample).field("ball"), NO_NEIGHBOUR)
    )
    sample = unassigned if len(unassigned) else sample
    pairs = generate_pairs_at_cosine(sample[-_AUDIT_PAIRS:], threshold)
    while True:
        # Cell sizes are skewed, so target half capacity on average.
        num_cells = (
            2 * count * settings.overlap / settings.shard_rows
            if count > settings.shard_rows
            else 1
        )
        num_centroids = math.ceil(math.sqrt(num_cells))
        codebooks = fit_codebooks(
            sample[
                : min(_SAMPLES_PER_CENTRE * num_centroids, settings.max_sample_rows)
            ],
            num_centroids,
        )
        if codebooks.share_together(*pairs, settings.overlap) >= settings.min_shared:
            return balls, codebooks, settings
        settings = replace(settings, overlap=math.ceil(1.25 * settings.overlap))


def _build_flat_graph(
    nodes: DataFrame,
    balls: Balls,
    codebooks: Codebooks,
    threshold: float,
    settings: GraphSettings,
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with ``ball``, ``cells``, per-cell ``edges`` and ``close`` neighbours, plus the cell layout."""

    @arrow_udf("array<long>")
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(codebooks.nearest_cells(vectors, settings.overlap)),
            pa.list_(pa.int64()),
        )

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        points = unpack_coarse_vectors(shard["coarse"])
        node_ids = shard["node"].to_numpy()
        graph = build_graph(points, settings.degree, settings.beam, settings.alpha)
        neighbourhood = np.column_stack([np.arange(len(points)), graph])
        scores = cosines(
            points,
            np.repeat(neighbourhood[:, 0], neighbourhood.shape[1]),
            points,
            neighbourhood.ravel(),
        )
        is_close = (neighbourhood != NO_NEIGHBOUR) & (
            scores.reshape(neighbourhood.shape) >= threshold - _RANGE_SLACK
        )
        cell_ids = (
            pc.list_flatten(shard["cells"])
            .to_numpy()
            .reshape(len(points), -1)[neighbourhood]
        )
        expanded_cells = ragged_lists(
            cell_ids, np.broadcast_to(is_close[..., None], cell_ids.shape)
        )
        list_columns = {
            "neighbours": ragged_lists(node_ids[graph], graph != NO_NEIGHBOUR),
            "cells": expanded_cells,
        }
        list_columns["close"] = ragged_lists(node_ids[graph], is_close[:, 1:])
        return pa.table({"node": node_ids, "cell": shard["cell"], **list_columns})

    assigned_nodes = nodes.withColumns(
        {"cells": find_nearest_cells("vector"), "coarse": coarse("vector")}
    )
    assigned_nodes = materialize(assign_balls(assigned_nodes, balls))
    layout = materialize(partition_cells(assigned_nodes, settings.shard_rows))
    shards = assign_parts(
        assigned_nodes.drop("vector", "copies", "visits"), layout
    ).groupBy("cell", "ball", "part")
    adjacency_lists = shards.applyInArrow(build_shard_graph, _NEIGHBOUR_LISTS_SCHEMA)
    union_aggs = [
        array_distinct(flatten(collect_list(name))).alias(name)
        for name in ("close", "cells")
    ]
    edges = map_from_entries(collect_list(struct("cell", "neighbours"))).alias("edges")
    merged_nodes = (
        adjacency_lists.groupBy("node")
        .agg(edges, *union_aggs)
        .join(assigned_nodes.drop("cells"), "node")
    )
    graph = materialize(
        merged_nodes.withColumn("cells", array_union("cells", "visits")).drop("visits")
    )
    release(assigned_nodes)
    # Splitting a part cuts its edges, so let it grow to twice the target size first.
    return graph, materialize(
        split_oversized_parts(graph, layout, 2 * settings.shard_rows)
    )


def _search_cells(
    graph: DataFrame, layout: DataFrame, threshold: float, settings: GraphSettings
) -> _SearchResult:
    """Return the links between real nodes and the recall on synthetic pairs."""

    def find_candidates(block: pa.Table) -> pa.Table:
        return _find_candidate_neighbours(
            block.sort_by("lot"), threshold, settings.beam
        )

    def count_links(block: pa.Table) -> pa.Table:
        return _count_dense_links(block, threshold)

    block_keys = ["cell", "searched", "searching"]
    neighbours = coalesce(
        array_union(try_element_at("edges", "cell"), "close"), "close"
    ).alias("neighbours")
    candidates = (
        replicate_to_blocks(graph, layout)
        .select(*block_keys, "part", "node", "lot", "coarse", neighbours)
        .groupBy(*block_keys)
    )
    candidates = materialize(
        candidates.applyInArrow(find_candidates, "node long, partners array<long>")
    )
    dense_nodes = materialize(
        candidates.filter(col("partners").isNull())
        .select("node", lit(True).alias("dense"))
        .distinct()
    )
    pairs = materialize(_get_candidate_pairs(candidates))
    real_nodes = graph.filter(col("node") >= 0).drop("coarse", "edges", "close")

    verified_links = _verify_candidate_pairs(
        pairs, real_nodes.join(dense_nodes, "node", "left"), threshold
    )
    dense_blocks = replicate_to_blocks(
        real_nodes.join(dense_nodes, "node", "left_semi"), layout
    ).groupBy(*block_keys)
    links = materialize(
        union_by_name(
            [
                verified_links,
                dense_blocks.applyInArrow(count_links, _LINKS_SCHEMA),
                links_within_balls(real_nodes),
            ]
        )
    )

    # Exclude synthetic nodes that are dense or in a ball: their links would be counted rather than found by search.
    synthetic_nodes = graph.filter(
        (col("node") < 0) & (col("ball") == NO_NEIGHBOUR)
    ).join(dense_nodes, "node", "left_anti")
    matches = synthetic_nodes.join(
        pairs.filter(col("b") == -1 - col("a")).toDF("node", "partner"), "node", "left"
    )
    recall = matches.agg(avg(col("partner").isNotNull().cast("double"))).first()[0]
    release(graph, candidates, dense_nodes, pairs)
    return _SearchResult(links, 1.0 if recall is None else recall)


def _get_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Return distinct undirected candidate pairs, with the smaller node ID as ``a`` and the larger as ``b``."""
    pairs = candidates.select("node", explode("partners").alias("partner"))
    return pairs.select(
        least("node", "partner").alias("a"), greatest("node", "partner").alias("b")
    ).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return links in both directions for pairs that meet the threshold, skipping pairs of two ``dense`` nodes."""
    node_attrs = nodes.select(
        "node", struct("node", "ball", "copies", "dense", "vector")
    )
    enriched_pairs = pairs.join(node_attrs.toDF("a", "one"), "a").join(
        node_attrs.toDF("b", "other"), "b"
    )
    sparse_pairs = enriched_pairs.filter(isnull("one.dense") | isnull("other.dense"))
    scored_pairs = sparse_pairs.withColumn(
        "cosine", exact_cosine("one.vector", "other.vector")
    )
    directions = [(col("one"), col("other")), (col("other"), col("one"))]
    links = (
        {
            "node": a["node"],
            "ball": a["ball"],
            "links": b["copies"],
            "leader": b["node"],
        }
        for a, b in directions
    )
    return scored_pairs.filter(col("cosine") >= threshold).select(
        explode_variants(*links)
    )


def _split_block_sides(block: pa.Table) -> list[np.ndarray]:
    """Return the row indices of the base (``searched``) and query (``searching``) parts, which may be the same."""
    return [
        np.flatnonzero(pc.equal(block["part"], block[side]))
        for side in ("searched", "searching")
    ]


def _find_candidate_neighbours(
    block: pa.Table, threshold: float, beam: int
) -> pa.Table:
    """Search a block's base part for neighbours of its query nodes. ``partners`` is null for dense nodes."""
    vectors, node_ids, (base_rows, query_rows) = (
        unpack_coarse_vectors(block["coarse"]),
        block["node"].to_numpy(),
        _split_block_sides(block),
    )
    nodes, neighbour_lists = [], []
    if len(base_rows):
        edges = _get_subgraph_edges(block.take(base_rows))
        matches = _range_search(
            vectors[base_rows],
            edges,
            vectors[query_rows],
            threshold - COARSE_ERROR,
            beam,
        )
        is_self_join = np.array_equal(base_rows, query_rows)
        directions = (
            [(base_rows, base_rows, matches | matches.T)]
            if is_self_join
            else [(base_rows, query_rows, matches), (query_rows, base_rows, matches.T)]
        )
        for rows, columns, adjacency in directions:
            if is_self_join:
                np.fill_diagonal(adjacency, False)
            for row in np.flatnonzero(counts := adjacency.sum(axis=1)):
                nodes.append(node_ids[rows[row]])
                neighbour_lists.append(
                    node_ids[columns[adjacency[row]]]
                    if counts[row] <= _MAX_LISTED_NEIGHBOURS
                    else None
                )
    return pa.table(
        {
            "node": pa.array(nodes, pa.int64()),
            "partners": pa.array(neighbour_lists, pa.list_(pa.int64())),
        }
    )


def _count_dense_links(block: pa.Table, threshold: float) -> pa.Table:
    """Count exact links between the dense nodes of a block's two parts, skipping pairs that share an earlier cell."""
    vectors = unit_vectors(block["vector"])
    copies = block["copies"].to_numpy()
    node_ids = block["node"].to_numpy()
    (base_rows, query_rows), earlier_cells = _split_block_sides(
        block
    ), _build_earlier_cell_bitsets(block)
    link_counts = np.zeros(len(block), np.int64)
    labels = np.arange(len(block))
    is_self_join = np.array_equal(base_rows, query_rows)
    for start in range(0, len(base_rows), SEARCH_BATCH_SIZE):
        batch = base_rows[start : start + SEARCH_BATCH_SIZE]
        for node, is_close in zip(
            batch, vectors[batch] @ vectors[query_rows].T >= threshold
        ):
            neighbours = (
                query_rows[is_close & (query_rows > node)]
                if is_self_join
                else query_rows[is_close]
            )
            neighbours = neighbours[
                ~(earlier_cells[neighbours] & earlier_cells[node]).any(axis=1)
            ]
            link_counts[node] += copies[neighbours].sum()
            link_counts[neighbours] += copies[node]
            if (labels[neighbours] != labels[node]).any():
                labels = label_local_components(
                    np.full(len(neighbours), labels[node]),
                    labels[neighbours],
                    len(block),
                )[labels]
    return pa.table(
        {
            "node": node_ids,
            "ball": block["ball"],
            "links": link_counts,
            "leader": node_ids[labels],
        }
    ).filter(link_counts > 0)


def _get_subgraph_edges(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the source and target row indices of the edges within ``nodes``, sorted by source."""
    adjacency_lists = nodes["neighbours"].combine_chunks()
    targets = (
        pc.index_in(adjacency_lists.flatten(), nodes["node"].combine_chunks())
        .fill_null(NO_NEIGHBOUR)
        .to_numpy()
    )
    return (
        adjacency_lists.value_parent_indices().to_numpy()[targets != NO_NEIGHBOUR],
        targets[targets != NO_NEIGHBOUR],
    )


def _build_earlier_cell_bitsets(block: pa.Table) -> np.ndarray:
    """Build a bitset per node of its cells with a lower ID than the block's cell."""
    cell_lists = block["cells"].combine_chunks()
    cells = cell_lists.flatten().to_numpy()
    rows = cell_lists.value_parent_indices().to_numpy()
    is_earlier = cells < block["cell"][0].as_py()
    unique_cells, bit_indices = np.unique(cells[is_earlier], return_inverse=True)
    bitsets = np.zeros((len(block), len(unique_cells) // 64 + 1), np.int64)
    np.bitwise_or.at(
        bitsets, (rows[is_earlier], bit_indices // 64), 1 << bit_indices % 64
    )
    return bitsets


def _range_search(
    points: np.ndarray, edges: tuple, queries: np.ndarray, threshold: float, beam: int
) -> np.ndarray:
    """Return a boolean points-by-queries matrix of the matches found with cosine similarity >= ``threshold``."""
    sources, targets = edges
    graph = to_padded_rows(targets, np.bincount(sources, minlength=len(points)))
    entry_points = find_entry_points(points, graph)
    matches = np.zeros((len(points), len(queries)), bool)
    for start in range(0, len(queries), SEARCH_BATCH_SIZE):
        batch = queries[start : start + SEARCH_BATCH_SIZE]
        nearest = beam_search(points, graph, entry_points, batch, beam)
        frontier, visited = np.zeros((2, len(points), SEARCH_BATCH_SIZE), bool)
        frontier[entry_points, : len(batch)] = (
            points[entry_points] @ batch.T >= threshold - _RANGE_SLACK
        )
        frontier[
            nearest[nearest != NO_NEIGHBOUR], np.nonzero(nearest != NO_NEIGHBOUR)[0]
        ] = True
        while (frontier := frontier & ~visited).any():
            visited |= frontier
            point_indices, query_indices = np.divmod(
                np.flatnonzero(frontier), SEARCH_BATCH_SIZE
            )
            scores = cosines(points, point_indices, batch, query_indices)
            matches[point_indices, start + query_indices] = scores >= threshold
            frontier[point_indices, query_indices] = scores >= threshold - _RANGE_SLACK
            frontier = _expand_neighbours(frontier, sources, targets)
    return matches


def _expand_neighbours(
    frontier: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the undirected one-hop neighbours of each frontier column. Columns are bit-packed, 64 per word."""
    bits = np.packbits(frontier, axis=1).view(np.uint64)
    reached = np.zeros_like(bits)
    in_frontier = bits.any(axis=1)
    for src, dst in ((sources, targets), (targets, sources)):
        np.bitwise_or.at(reached, dst[in_frontier[src]], bits[src[in_frontier[src]]])
    return np.unpackbits(reached.view(np.uint8), axis=1).view(bool)


def _sum_link_counts(links: DataFrame) -> DataFrame:
    return links.groupBy("node", "ball").agg(F.sum("links").alias("links"))
