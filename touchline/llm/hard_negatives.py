"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Each positive of an anchor defines a score window, and windows can overlap. Their upper bounds split
the score range into disjoint slots, so a row falls into at most one slot, and each shard keeps only the
top k per slot. A window consists of its own slot followed by the lower slots, down to its lower bound.
Anchors are scored against all rows using integer-quantized vectors, so the result is exact.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from touchline.llm.shard_stream import query_shards
from touchline.operators.groups import top_k_per_group
from touchline.runtime import (
    MAX_BROADCAST_ROWS,
    materialize,
    short_lived_tables,
    get_size_limit,
)

_SCORE_BATCH_SIZE = 1 << 17
_ANCHOR_BATCH_SIZE = 16
# Avoid splitting a group into shards smaller than this just to increase parallelism.
_MIN_SHARD_BYTES = 1 << 18
# An inner product is bounded by the larger squared norm. Doubles are exact up to the first limit.
_EXACT_DOUBLE_LIMIT = 2.0**52
_MAX_SQUARED_NORM = 2.0**62
_NO_SCORE, _TOP_SCORE = -(2**63), 2**63 - 1


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    max_shard_bytes: int = 32 << 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return (anchor, positive, hard negative) triplets.

    The output columns are ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``.

    Each component x is quantized to ``floor(scale * x)``, and a row's score is its inner product with the
    anchor. Rows are ranked by descending score, then ascending id. An anchor's positives are the top
    ``positives`` other rows with the same label. Each is paired with the top ``negatives`` rows with a
    different label that score within ``window_percent`` of its score, inclusive. A positive that scores
    below zero gets no negatives.

    Rows are dropped if their id, label or vector is null, if a component is null or not finite, or if
    their scores could overflow 64 bits (a scaled norm of 2^31). Vectors can have any dimension, but are
    compared only within the same dimension. Rows are deduplicated by id, keeping the smallest label and
    vector. Other columns are ignored, and empty input returns an empty result. ``max_shard_bytes`` is the
    approximate size of the vector data held per task, and does not affect the result.
    """
    if (
        min(positives, negatives) < 1
        or not 0 <= window_percent[0] <= window_percent[1] <= 100
    ):
        raise ValueError(
            "need at least one positive and one negative, and a window within 0 to 100 percent"
        )
    with short_lived_tables(embeddings.sparkSession) as keep:
        rows = materialize(
            _quantize_embeddings(
                embeddings, is_anchor, scale, id_column, vector_column, label_column
            )
        )
        anchors, rows = rows.filter("is_anchor").drop("is_anchor"), rows.drop(
            "is_anchor"
        )
        windows = materialize(
            _build_score_windows(
                _find_positives(rows, anchors, positives, max_shard_bytes),
                window_percent,
            )
        )
        queries = anchors.join(
            windows.select(
                col("anchor_id").alias("id"), _build_disjoint_slots(col("windows"))
            ),
            "id",
        )
        top_k = _find_top_k_per_slot(rows, queries, False, negatives, max_shard_bytes)
        return keep(_merge_suffixes(windows, top_k, negatives))


def _quantize_embeddings(
    embeddings: DataFrame,
    is_anchor: Column,
    scale: int,
    id_column: str,
    vector_column: str,
    label_column: str,
) -> DataFrame:
    scaled = transform(
        col(vector_column).cast("array<double>"), lambda value: value * scale
    )
    rows = embeddings.select(id_column, label_column, scaled, is_anchor).toDF(
        "id", "label", "vector", "is_anchor"
    )
    # A null, infinite or NaN component makes the sum null or larger than any bound.
    squared_norm = aggregate("vector", lit(0.0), lambda acc, value: acc + value * value)
    valid_rows = rows.filter(
        col("id").isNotNull()
        & col("label").isNotNull()
        & (squared_norm < _MAX_SQUARED_NORM)
    )
    quantized = struct(
        "label",
        transform("vector", lambda value: floor(value)).alias("vector"),
        "is_anchor",
    )
    deduplicated = (
        valid_rows.groupBy("id")
        .agg(F.min(quantized).alias("row"))
        .select("id", "row.*")
    )
    return deduplicated.withColumn("dimension", size("vector"))


def _find_positives(
    rows: DataFrame, anchors: DataFrame, count: int, max_shard_bytes: int
) -> DataFrame:
    """Find each anchor's top positives using one unbounded slot. Fetch one extra, as the anchor may match itself."""
    full_range = struct(
        lit(_NO_SCORE + 1).alias("lower"), lit(_TOP_SCORE).alias("upper")
    )
    top_k = _find_top_k_per_slot(
        rows,
        anchors.withColumn("slots", array(full_range)),
        True,
        count + 1,
        max_shard_bytes,
    )
    by_anchor = top_k.filter(col("id") != col("anchor_id")).groupBy("anchor_id")
    sorted_matches = sort_array(collect_list(struct("place", "id", "score")))
    return by_anchor.agg(F.slice(sorted_matches, 1, count).alias("positives"))


def _build_score_windows(
    positives: DataFrame, window_percent: tuple[int, int]
) -> DataFrame:
    """Return each anchor's non-empty score ``windows`` in descending order, with integer bounds."""

    def add_bounds(positive: Column) -> Column:
        score = positive["score"].cast("decimal(22,0)")
        lower = call_function("div", score * window_percent[0] + 99, lit(100))
        upper = call_function("div", score * window_percent[1], lit(100))
        return positive.withField("lower", lower).withField("upper", upper)

    with_bounds = transform(
        F.filter("positives", lambda positive: positive["score"] >= 0), add_bounds
    )
    windows = F.filter(with_bounds, lambda window: window["lower"] <= window["upper"])
    return positives.select("anchor_id", windows.alias("windows")).filter(
        size("windows") > 0
    )


def _build_disjoint_slots(windows: Column) -> Column:
    """Build one disjoint slot per window by clipping it to just above the next window's upper bound.

    No window that includes a slot extends below the lower bound of that slot's own window.
    """

    def build_slot(window: Column, index: Column) -> Column:
        lower = greatest(window["lower"], get(windows, index + 1)["upper"] + 1)
        return struct(lower.alias("lower"), window["upper"].alias("upper"))

    return transform(windows, build_slot).alias("slots")


def _merge_suffixes(windows: DataFrame, top_k: DataFrame, count: int) -> DataFrame:
    """Select each window's top negatives. Slots are disjoint and descending, so concatenation preserves rank order."""
    sorted_matches = sort_array(collect_list(struct("slot", "place", "id", "score")))
    joined = windows.join(
        top_k.groupBy("anchor_id").agg(sorted_matches.alias("found")), "anchor_id"
    )
    exploded = joined.select(
        "anchor_id", "found", posexplode("windows").alias("slot", "window")
    )
    suffix = F.filter(
        "found",
        lambda row: (row["slot"] >= col("slot"))
        & (row["score"] >= col("window.lower")),
    )
    return exploded.select(
        "anchor_id",
        "window",
        posexplode(F.slice(suffix, 1, count)).alias("at", "negative"),
    ).select(
        "anchor_id",
        col("window.id").alias("positive_id"),
        (col("at") + 1).alias("rank"),
        col("negative.id").alias("negative_id"),
        col("window.score").alias("positive_score"),
        col("negative.score").alias("negative_score"),
    )


def _find_top_k_per_slot(
    rows: DataFrame,
    anchors: DataFrame,
    same_label: bool,
    count: int,
    max_shard_bytes: int,
) -> DataFrame:
    """Return the top ``count`` rows per anchor and slot. ``same_label`` selects matching or non-matching labels."""
    keys = ["dimension", "label"] if same_label else ["dimension"]
    sizes, num_tasks = _compute_shard_counts(rows, keys, max_shard_bytes)
    sharded_rows = rows.join(sizes, keys).withColumn(
        "shard", pmod(xxhash64("id"), "shards")
    )
    queries = anchors.join(sizes, keys).withColumn(
        "shard", explode(sequence(lit(0), col("shards") - 1))
    )
    columns = ["group", "shard", "id", "label", "vector"]
    id_type = rows.schema["id"].dataType.simpleString()
    candidates = query_shards(
        sharded_rows.select(*columns),
        queries.select(*columns, "slots"),
        ["group", "shard"],
        "id",
        num_tasks,
        partial(_make_slot_combiner, same_label=same_label, count=count),
        f"anchor_id {id_type}, slot long, id {id_type}, score long",
    )
    return top_k_per_group(
        candidates, ["anchor_id", "slot"], [desc("score"), "id"], count
    )


def _compute_shard_counts(
    rows: DataFrame, keys: Sequence[str], max_shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return each group's id and number of ``shards``, along with the total number of tasks needed."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    group_bytes = rows.groupBy(*keys).agg(
        F.sum((col("dimension").cast("long") + 2) * 8).alias("bytes")
    )
    min_shards = least(lit(2 * parallelism), ceil(col("bytes") / _MIN_SHARD_BYTES))
    num_shards = greatest(ceil(col("bytes") / max_shard_bytes), min_shards)
    sizes = materialize(
        group_bytes.withColumns(
            {"group": monotonically_increasing_id(), "shards": num_shards}
        )
    )
    num_groups, total_bytes = sizes.agg(F.count("*"), F.sum("bytes")).first()
    # If there are too many labels to broadcast, AQE's skew join handling splits the hot ones.
    can_broadcast = num_groups <= get_size_limit(rows.sparkSession, MAX_BROADCAST_ROWS)
    return broadcast(sizes) if can_broadcast else sizes, max(
        2 * parallelism, (total_bytes or 0) // max_shard_bytes
    )


def _make_slot_combiner(
    shard: pa.Table, same_label: bool, count: int
) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    ids = shard["id"].combine_chunks()
    labels = shard["label"].combine_chunks().dictionary_encode()
    vectors = _to_matrix(shard["vector"])
    label_codes = labels.indices.to_numpy()
    batch_size = max(_ANCHOR_BATCH_SIZE, _SCORE_BATCH_SIZE // len(shard))

    def combine(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), batch_size):
            anchors = batch.slice(start, batch_size)
            scores = _compute_inner_products(_to_matrix(anchors["vector"]), vectors)
            anchor_codes = (
                pc.index_in(anchors["label"], labels.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            np.putmask(
                scores, (anchor_codes[:, None] == label_codes) != same_label, _NO_SCORE
            )
            anchor, slot, row, score = _select_top_k(
                scores, *_get_slot_bounds(anchors["slots"]), count
            )
            matches = {
                "anchor_id": anchors["id"].take(anchor),
                "slot": slot,
                "id": ids.take(row),
                "score": score,
            }
            yield pa.record_batch(matches)

    return combine


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as matrix rows, using doubles for speed unless an inner product could lose precision."""
    integers = pc.list_flatten(vectors).to_numpy()
    integers = integers.reshape(len(vectors), len(integers) // len(vectors))
    doubles = integers.astype(np.float64)
    return (
        doubles
        if np.einsum("ij,ij->i", doubles, doubles).max() <= _EXACT_DOUBLE_LIMIT
        else integers
    )


def _compute_inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    if anchors.dtype != rows.dtype:
        anchors = anchors.astype(np.int64, copy=False)
        rows = rows.astype(np.int64, copy=False)
    return (anchors @ rows.T).astype(np.int64, copy=False)


def _get_slot_bounds(slots: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds indexed by anchor and slot, padding shorter lists with empty slots."""
    counts = pc.list_value_length(slots).to_numpy()
    mask = np.arange(counts.max()) < counts[:, None]
    lower = np.full(mask.shape, _TOP_SCORE)
    upper = np.full(mask.shape, _NO_SCORE)
    lower[mask], upper[mask] = (
        bounds.to_numpy() for bounds in slots.flatten().flatten()
    )
    return lower, upper


def _select_top_k(
    scores: np.ndarray, lower: np.ndarray, upper: np.ndarray, count: int
) -> list[np.ndarray]:
    """Return anchor, slot, row and score arrays for each slot's top k. Rows are sorted by id, which breaks ties."""
    matches, all_anchors = [], np.arange(len(scores))
    for slot in range(lower.shape[1]):
        np.putmask(scores, scores > upper[:, slot, None], _NO_SCORE)
        for _ in range(count):
            top_idx = scores.argmax(axis=1)
            anchors = np.flatnonzero(scores[all_anchors, top_idx] >= lower[:, slot])
            matches.append(
                (
                    anchors,
                    np.full(len(anchors), slot),
                    top_idx[anchors],
                    scores[anchors, top_idx[anchors]],
                )
            )
            scores[anchors, top_idx[anchors]] = _NO_SCORE
    return [np.concatenate(column) for column in zip(*matches)]
