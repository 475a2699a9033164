import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, size, xxhash64

from tests.llm.corpus import (
    get_physical_plan,
    get_shuffle_columns,
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows, to_tuples
from touchline.llm import embedding_dedup, link_audit, queries
from touchline.llm.cell_parts import (
    partition_cells,
    split_oversized_parts,
    replicate_to_blocks,
)
from touchline.llm.embedding_dedup import (
    GraphSettings,
    RecallError,
    group_by_embedding_similarity,
)
from touchline.llm.nearest import build_index, measure_recall, search_index
from touchline.llm.proximity_graph import NO_NEIGHBOUR, robust_prune
from touchline.llm.tight_balls import find_balls

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("-inf"), 1.0],
]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture(scope="module")
def crowd() -> np.ndarray:
    """Generate random vectors, pairs above and below 0.9 cosine similarity, a chain, and large near- and exact-duplicate clusters."""
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(900, 32)))
    chain = [base[:1]]
    for _ in range(15):
        chain.append(rotate_vectors(rng, chain[-1], 0.93))
    pairs = [
        rotate_vectors(rng, *args)
        for args in zip(np.split(base[10:190], 3), (0.9001, 0.8999, 0.97))
    ]
    clusters = [rotate_vectors(rng, base[[1] * 400], 0.99), base[[2] * 200]]
    return rng.permutation(np.vstack([base, *chain[1:], *pairs, *clusters]))


def exact_nearest_neighbours(vectors: np.ndarray, step: int) -> dict[int, list[int]]:
    scores = (l2_normalize(vectors) @ l2_normalize(vectors).T).round(12) - 3 * np.eye(
        len(vectors)
    )
    return {
        query: np.argsort(-scores[query], kind="stable")[:5].tolist()
        for query in range(0, len(vectors), step)
    }


def compute_recall(results: list[tuple], vectors: np.ndarray, step: int) -> float:
    ground_truth = exact_nearest_neighbours(vectors, step)
    unit_vectors = l2_normalize(vectors)
    assert [row[:2] for row in sorted(results)] == [
        (query, rank) for query in ground_truth for rank in range(1, 6)
    ]
    assert sorted(results) == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(unit_vectors[query] @ unit_vectors[neighbour], abs=1e-14)
        for query, _, neighbour, score in results
    )
    return np.mean(
        [neighbour in ground_truth[query] for query, _, neighbour, _ in results]
    )


def test_robust_prune_keeps_diverse_neighbours():
    angles = np.radians([0, 10, 12, 20, -15])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    assert robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 4, 1]]), 3, 1.2
    ).tolist() == [[1, 4, NO_NEIGHBOUR]]


def test_search_across_multiple_shards_and_blocks(
    spark, crowd, as_if_large, configure, unread_tables
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "80"})
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, enumerate(crowd.tolist()))
    index = build_index(embeddings_df, max_shard_bytes=800_000)
    queries_df = embeddings_df.filter(col("vec_id") % 10 == 0)
    assert index.nodes.agg(F.sum(size("ids")), count_distinct("shard")).first() == (
        len(crowd),
        3,
    )
    neighbours_df = search_index(index, queries_df, k=5, beam=24)
    # Only the queries are replicated, and the index is shuffled exactly once.
    assert (
        get_physical_plan(neighbours_df).count("Generate")
        == sum("member#" in columns for columns in get_shuffle_columns(neighbours_df))
        == 1
    )
    assert "SortMergeJoin" not in get_physical_plan(
        neighbours_df
    ) and not unread_tables(neighbours_df)
    recall = compute_recall(to_tuples(neighbours_df), crowd, 10)
    assert recall >= 0.9 and measure_recall(
        index, queries_df, neighbours_df, k=5
    ) == pytest.approx(recall)


def test_nearest_neighbours_query_meets_recall_target(spark, sample):
    rows = sorted(read_table_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    neighbours_df = queries.nearest_neighbours(spark, sample)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            to_tuples(neighbours_df), np.array([row["embedding"] for row in rows]), 50
        )
        >= 0.9
    )


def test_search_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        *[(3, [0.0, 1e300])] * 2,
        (2, [0.0, 1e-300]),
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    rows = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, [*rows, *enumerate(INVALID_VECTORS, 10)])
    )
    expected = [
        (1, 1, 2, 0.0),
        (1, 2, 3, 0.0),
        (2, 1, 3, 1.0),
        (2, 2, 1, 0.0),
        (3, 1, 2, 1.0),
        (3, 2, 1, 0.0),
    ]
    assert_rows_equal(search_index(build_index(rows), rows, k=5), expected)


def test_links_have_high_recall_without_false_positives_or_duplicates(spark, crowd):
    settings = GraphSettings(shard_rows=300, overlap=1, min_recall=0.99)
    groups_df = group_by_embedding_similarity(
        table(spark, EMBEDDINGS_SCHEMA, enumerate(crowd.tolist())), settings=settings
    )
    ids, n_links, components, is_kept, recall = map(
        np.array, zip(*sorted(to_tuples(groups_df)))
    )
    adjacency = (crowd @ crowd.T >= 0.9) & ~np.eye(len(crowd), dtype=bool)
    ground_truth = np.array(
        list(
            reference_connected_components(
                range(len(crowd)), np.argwhere(adjacency).tolist()
            ).values()
        )
    )
    assert (n_links <= adjacency.sum(axis=1)).all() and (
        n_links == adjacency.sum(axis=1)
    ).mean() > 0.98
    assert (ground_truth[components] == ground_truth).all() and (
        components == ground_truth
    ).mean() > 0.98
    assert (is_kept == (ids == components)).all()

    # The recall audit only counts links between distinct vectors, since exact duplicates are always found.
    _, unique_indices, counts = np.unique(
        crowd, axis=0, return_index=True, return_counts=True
    )
    actual_links, expected_links = (
        links[unique_indices] - (counts - 1)
        for links in (n_links, adjacency.sum(axis=1))
    )
    assert (
        0.99
        <= recall[0]
        == pytest.approx(
            np.mean(
                actual_links[expected_links > 0] / expected_links[expected_links > 0]
            )
        )
    )


def create_nodes_df(spark, vectors: np.ndarray):
    df = spark.createDataFrame(
        pa.table({"node": np.arange(len(vectors)), "vector": list(vectors)})
    )
    return df.withColumns({"lot": xxhash64("node"), "copies": lit(1).cast("long")})


def test_similar_pairs_share_a_cell_at_high_cell_counts(spark):
    rng = np.random.default_rng(3)
    nodes_df = create_nodes_df(spark, l2_normalize(rng.normal(size=(8000, 64))))
    _, codebooks, settings = embedding_dedup._fit_cells(
        nodes_df, 460_000, 0.9, GraphSettings()
    )
    vectors = l2_normalize(rng.normal(size=(3000, 64)))
    pairs = [
        pa.array(list(side)) for side in (vectors, rotate_vectors(rng, vectors, 0.905))
    ]
    assert codebooks.share_together(*pairs, GraphSettings().overlap) < 0.9
    assert codebooks.share_together(*pairs, settings.overlap) > 0.99


def test_audit_detects_missed_pairs_despite_large_cluster_and_isolated_nodes(spark):
    rng = np.random.default_rng(4)
    base = l2_normalize(rng.normal(size=(600, 32)))
    nodes_df = create_nodes_df(
        spark,
        np.vstack(
            [
                rotate_vectors(rng, base[[0] * 300], 0.99),
                base[1:],
                rotate_vectors(rng, base[1:3], 0.95),
            ]
        ),
    )
    link_counts = [(node, NO_NEIGHBOUR, 299) for node in range(300)] + [
        (node, NO_NEIGHBOUR, 1) for node in (300, 899)
    ]
    link_counts_df = table(spark, "node long, ball long, links long", link_counts)
    assert link_audit.sampled_recall(nodes_df, link_counts_df, 0.9, probes=700) == 0.5
    assert (
        link_audit.sampled_recall(
            create_nodes_df(spark, base), link_counts_df.limit(0), 0.9, probes=700
        )
        is None
    )


def test_audit_of_isolated_vectors_scans_once_and_reports_recall(spark, monkeypatch):
    probe_counts = []
    original_true_links = link_audit._true_links
    monkeypatch.setattr(
        link_audit,
        "_true_links",
        lambda *args: probe_counts.append(len(args[0])) or original_true_links(*args),
    )
    embeddings_df = table(
        spark,
        EMBEDDINGS_SCHEMA,
        enumerate(np.random.default_rng(5).normal(size=(1500, 64)).tolist()),
    )
    groups_df = group_by_embedding_similarity(
        embeddings_df, settings=GraphSettings(audit_rows=100)
    )
    ((n_links, recall),) = (
        groups_df.select("n_links", "audited_recall").distinct().collect()
    )
    assert probe_counts == [100] and n_links == 0 and recall >= 0.95


def test_raises_when_recall_target_is_not_met(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "sampled_recall", lambda *_: 0.5)
    with pytest.raises(RecallError, match="0.500"):
        group_by_embedding_similarity(
            table(spark, EMBEDDINGS_SCHEMA, [(1, [1.0, 2.0])]),
            settings=GraphSettings(shard_rows=8),
        )


def test_candidate_pairs_are_deduplicated_across_cells(spark):
    adjacency_df = table(
        spark,
        "node long, partners array<long>",
        [(7, [8]), (7, [9]), (8, [7]), (7, [8]), (9, None)],
    )
    assert_rows_equal(
        embedding_dedup._get_candidate_pairs(adjacency_df), [(7, 8), (7, 9)]
    )


def test_production_settings_find_pairs_near_similarity_threshold(spark, tmp_path):
    rng = np.random.default_rng(6)
    base = l2_normalize(rng.normal(size=(17_000, 64)))
    neighbours = [
        rotate_vectors(rng, *args)
        for args in zip(np.split(base[:3000], 3), (0.899, 0.901, 0.92))
    ]
    vectors = np.vstack([base, *neighbours]).astype(np.float32)
    pq.write_table(
        pa.table({"vec_id": range(20_000), "embedding": list(vectors)}),
        tmp_path / "embeddings.parquet",
    )
    n_links = np.array(
        [
            row[1]
            for row in sorted(to_tuples(queries.embedding_dedup(spark, str(tmp_path))))
        ]
    )
    unit_vectors = l2_normalize(vectors.astype(np.float64))
    expected_links = np.concatenate(
        [
            (chunk @ unit_vectors.T >= 0.9).sum(axis=1) - 1
            for chunk in np.split(unit_vectors, 40)
        ]
    )
    assert (
        n_links <= expected_links
    ).all() and n_links.sum() >= 0.95 * expected_links.sum() >= 0.95 * 4000


def test_ball_members_form_a_clique_and_reach_covers_all_neighbours():
    angles = np.radians([*np.linspace(-1, 1, 50), 12.9, -12.9, 13, -13, 38.7, 38.8, 90])
    vectors = pa.array(
        np.column_stack([np.cos(angles), np.sin(angles)]).tolist() + [[1.0, 0.0, 0.0]]
    )
    assert np.cos(np.radians(2 * 13)) < 0.9 < np.cos(np.radians(2 * 12.9))
    assignments = find_balls(vectors, 0.9, least_share=0.3).place(vectors)
    assert assignments.field("ball").to_pylist() == [0] * 52 + [NO_NEIGHBOUR] * 6
    assert assignments.field("in_reach").to_pylist() == [[0]] * 55 + [[]] * 3


def test_partitions_of_the_same_ball_are_not_compared(spark):
    rows = [
        (node_hash, NO_NEIGHBOUR if node_hash < 20 else 0, [7])
        for node_hash in range(1020)
    ]
    nodes_df = table(spark, "lot long, ball long, cells array<long>", rows)
    layout = split_oversized_parts(
        nodes_df,
        partition_cells(nodes_df.filter("lot < 40"), most_rows=10),
        most_rows=10,
    )
    non_ball_blocks = [(0, 0, 10), (0, 1, 20), (1, 1, 10)]
    cross_blocks = [
        (non_ball_part, ball_part, 20)
        for non_ball_part in (0, 1)
        for ball_part in range(2, 102)
    ]
    assert_rows_equal(
        replicate_to_blocks(nodes_df, layout).groupBy("searched", "searching").count(),
        non_ball_blocks + cross_blocks,
    )


def test_large_dense_clusters_keep_inter_cluster_and_boundary_links(
    spark, unread_tables
):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(300, 32)))
    centres = np.vstack([base[:1], rotate_vectors(rng, base[:1], 0.89)])
    cluster_vectors = rotate_vectors(rng, centres.repeat(500, axis=0), 0.995)
    vectors = np.vstack(
        [
            base,
            cluster_vectors,
            cluster_vectors[:50],
            rotate_vectors(rng, base[[0] * 60], 0.93),
        ]
    )
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    groups_df = group_by_embedding_similarity(
        embeddings_df, settings=GraphSettings(shard_rows=200)
    )
    _, n_links, components, *_ = map(np.array, zip(*sorted(to_tuples(groups_df))))
    expected_links = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (
        n_links <= expected_links
    ).all() and n_links.sum() >= 0.995 * expected_links.sum()
    assert n_links[-60:].sum() >= 0.95 * expected_links[-60:].sum()
    assert components.tolist() == [*range(300), *[0] * 1110]
    assert not unread_tables(groups_df)


def test_dedup_query_matches_brute_force(spark, sample):
    rows = read_table_rows(sample, "embeddings")
    ids = np.array([row["vec_id"] for row in rows])
    unit_vectors = l2_normalize(np.array([row["embedding"] for row in rows]))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = [
        (vec_id, n - 1, components[vec_id], vec_id == components[vec_id])
        for vec_id, n in zip(components, adjacency.sum(1).tolist())
    ]
    assert_rows_equal(
        queries.embedding_dedup(spark, sample).drop("audited_recall"), expected
    )


def test_dedup_handles_edge_case_rows(spark):
    rows = [
        *[(5, [1.0, 0.0])] * 2,
        (3, [1e300, 1e299]),
        (None, [2.0, 0.0]),
        (None, [0.0, 1.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    rows += enumerate(INVALID_VECTORS, 10)
    groups_df = group_by_embedding_similarity(
        with_conflicting_columns(table(spark, EMBEDDINGS_SCHEMA, rows))
    )
    linked_rows = [*[(5, 3, 3, False)] * 2, (3, 3, 3, True), (None, 3, 3, False)]
    assert_rows_equal(
        groups_df.drop("audited_recall"),
        linked_rows
        + [(vec_id, 0, vec_id, True) for vec_id in (None, 4, *range(10, 16))],
    )


def test_empty_table(spark):
    empty_df = table(spark, EMBEDDINGS_SCHEMA, [])
    assert (
        group_by_embedding_similarity(empty_df).collect()
        == search_index(build_index(empty_df), empty_df, k=5).collect()
        == []
    )
