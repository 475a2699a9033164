"""Approximate nearest neighbour search by cosine similarity, using one robust-pruned directed graph per shard.

Rows are hash-partitioned into shards that fit in a task's memory, so duplicate vectors cannot overload
a shard. Each task loads its shard once and streams the queries through a beam search to generate
candidates. Candidates are scored exactly, and only each shard's top k are shuffled for the final merge.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.proximity_graph import (
    NO_NEIGHBOUR,
    SEARCH_BATCH_SIZE,
    beam_search,
    build_graph,
    find_entry_points,
)
from touchline.llm.rows import concat_ranges
from touchline.llm.shard_stream import query_shards
from touchline.llm.vectors import (
    cosines,
    num_partitions_for,
    unit_vectors,
    nullify_invalid_vectors,
)
from touchline.operators.groups import top_k_per_group
from touchline.runtime import materialize, release

# Takes a shard's rows and unit vectors; returns a function mapping query unit vectors to one row of candidates each.
CandidateGenerator = Callable[
    [pa.Table, np.ndarray], Callable[[np.ndarray], np.ndarray]
]

_NODE_SCHEMA = "dims int, shard int, vector {}, ids array<long>, node int, neighbours array<int>, is_entry boolean"
_RESULT_SCHEMA = "query_id long, lot long, vec_id long, score double"
# A task holds three copies of each component: as stored, as float64, and as float32 for the search.
_BYTES_PER_COMPONENT = 20
# Avoid creating shards smaller than this just to increase parallelism.
_MIN_SHARD_ROWS = 4096


@dataclass(frozen=True)
class VectorIndex:
    """Sharded index. ``nodes`` has a row per distinct vector per shard; ``layout`` counts ``shards`` per dimension."""

    nodes: DataFrame
    layout: DataFrame


def build_index(
    embeddings: DataFrame,
    max_shard_bytes: int = 64 << 20,
    degree: int = 32,
    beam: int = 48,
    alpha: float = 1.2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Build an index, materialized in the shared folder, whose shards use about ``max_shard_bytes`` of task memory.

    Rows with a null id are skipped, as are vectors that are null, zero or contain a null or non-finite
    component. Rows are deduplicated by id and vector. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(embeddings, id_column, vector_column)
    rows, layout = _assign_shards(valid_vectors, degree, max_shard_bytes)
    schema_ddl = _NODE_SCHEMA.format(
        valid_vectors.schema["vector"].dataType.simpleString()
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot").drop_columns("lot")
        points = unit_vectors(shard["vector"]).astype(np.float32)
        graph = build_graph(points, degree, beam, alpha)
        nodes = np.arange(len(points), dtype=np.int32)
        graph_columns = {
            "node": nodes,
            "neighbours": list(graph),
            "is_entry": np.isin(nodes, find_entry_points(points, graph)),
        }
        return pa.table(
            dict(zip(shard.column_names, shard.columns)) | graph_columns, arrow_schema
        )

    shards = rows.repartition(_num_partitions(layout), "dims", "shard")
    distinct_vectors = shards.groupBy("dims", "shard", "vector").agg(
        sort_array(collect_list("id")).alias("ids")
    )
    nodes = (
        distinct_vectors.withColumn("lot", xxhash64("vector"))
        .groupBy("dims", "shard")
        .applyInArrow(build_shard_graph, schema_ddl)
    )
    index = VectorIndex(materialize(nodes), layout)
    release(valid_vectors)
    return index


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    beam: int = 96,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score`` for each query's approximate top ``k``.

    Candidates are all indexed rows with the query's dimension and a different id; if there are fewer
    than ``k``, all are returned. Ties are broken by smallest id. Queries that would be invalid for indexing
    return no rows, and repeated queries are deduplicated. An empty index or query table returns an empty result.
    """

    def make_beam_searcher(
        shard: pa.Table, points: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        points_f32, graph = (
            points.astype(np.float32),
            pc.list_flatten(shard["neighbours"]).to_numpy(),
        )
        entry_points, graph = np.flatnonzero(
            shard["is_entry"].to_numpy()
        ), graph.reshape(len(points), -1)
        # Larger shards need a wider beam to reach the same recall.
        beam_width = max(
            round(beam * max(len(points) / _MIN_SHARD_ROWS, 1) ** 0.5), 2 * k
        )
        return lambda query_vectors: beam_search(
            points_f32,
            graph,
            entry_points,
            query_vectors.astype(np.float32),
            beam_width,
        )

    return _search(
        index,
        _filter_valid_vectors(queries, id_column, vector_column),
        k,
        make_beam_searcher,
    )


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return the recall@k of ``results`` against a brute-force search, or 1 if there are no true neighbours."""

    def make_exact_searcher(
        _: pa.Table, points: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        return lambda query_vectors: np.array(
            [
                np.argsort(-(points @ query), kind="stable")[: 2 * k].copy()
                for query in query_vectors
            ]
        )

    ground_truth = _search(
        index,
        _filter_valid_vectors(queries, id_column, vector_column),
        k,
        make_exact_searcher,
    )
    hits = results.select("query_id", "vec_id", lit(1).alias("hit")).distinct()
    recall = (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0))))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    valid_rows = (
        nullify_invalid_vectors(df, id_column, vector_column).dropna().distinct()
    )
    return materialize(
        valid_rows.select(
            col("id").cast("long"), "vector", size("vector").alias("dims")
        )
    )


def _assign_shards(
    df: DataFrame, degree: int, max_shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``shard`` column, and a table of the number of ``shards`` per vector dimension.

    That table is broadcast, since its row count is bounded by the largest dimension.
    A shuffle join on dimension would send all rows to one task.
    """
    row_count = count("*")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    row_bytes = col("dims") * _BYTES_PER_COMPONENT + 4 * degree + SEARCH_BATCH_SIZE
    shards_for_parallelism = least(
        num_partitions_for(row_count, _MIN_SHARD_ROWS), lit(parallelism)
    )
    num_shards = greatest(
        num_partitions_for(row_count * row_bytes, max_shard_bytes),
        shards_for_parallelism,
    )
    layout = broadcast(materialize(df.groupBy("dims").agg(num_shards.alias("shards"))))
    shard_id = pmod(xxhash64("id", "vector"), col("shards")).cast("int")
    return df.join(layout, "dims").withColumn("shard", shard_id).drop("shards"), layout


def _num_partitions(layout: DataFrame) -> int:
    """Return enough partitions that shards rarely share one, since Spark's size estimates understate their CPU cost."""
    return 4 * (layout.agg(F.sum("shards")).first()[0] or 1)


def _search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    candidate_generator: CandidateGenerator,
) -> DataFrame:
    def make_shard_searcher(
        shard: pa.Table,
    ) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
        points = unit_vectors(shard["vector"])
        find_candidates = candidate_generator(shard, points)

        def search_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for start in range(0, len(batch), SEARCH_BATCH_SIZE):
                yield _shard_top_k(
                    shard,
                    points,
                    batch.slice(start, SEARCH_BATCH_SIZE),
                    k,
                    find_candidates,
                )

        return search_batch

    shard_queries = queries.join(index.layout, "dims").withColumn(
        "shard", explode(sequence(lit(0), col("shards") - 1))
    )
    shard_queries = shard_queries.withColumn("lot", xxhash64("vector")).drop("shards")
    num_partitions = _num_partitions(index.layout)
    shard_results = query_shards(
        index.nodes,
        shard_queries,
        ["dims", "shard"],
        "node",
        num_partitions,
        make_shard_searcher,
        _RESULT_SCHEMA,
    )
    top_k = top_k_per_group(
        shard_results, ["query_id", "lot"], [desc("score"), "vec_id"], k
    )
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _shard_top_k(
    shard: pa.Table,
    points: np.ndarray,
    queries: pa.RecordBatch,
    k: int,
    find_candidates: Callable[[np.ndarray], np.ndarray],
) -> pa.RecordBatch:
    query_vectors = unit_vectors(queries["vector"])
    candidates = find_candidates(query_vectors)
    query_idx = np.nonzero(candidates != NO_NEIGHBOUR)[0]
    node_idx = candidates[candidates != NO_NEIGHBOUR]
    score = cosines(query_vectors, query_idx, points, node_idx)

    # Duplicate vectors tie on score, so only a node's k + 1 smallest ids are needed (one may be the query's own).
    id_counts = pc.list_value_length(shard["ids"]).to_numpy()
    eligible_counts = np.minimum(id_counts, k + 1)[node_idx]
    vec_id = pc.list_flatten(shard["ids"]).to_numpy()[
        concat_ranges((np.cumsum(id_counts) - id_counts)[node_idx], eligible_counts)
    ]
    query_idx = np.repeat(query_idx, eligible_counts)
    score = np.repeat(score, eligible_counts)
    order = np.lexsort((vec_id, -score, query_idx))
    order = order[(vec_id != queries["id"].to_numpy()[query_idx])[order]]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    query_keys = queries.select(["id", "lot"]).take(query_idx[order])
    results = {
        "query_id": query_keys["id"],
        "lot": query_keys["lot"],
        "vec_id": vec_id[order],
        "score": score[order],
    }
    return pa.record_batch(results)
