"""Skew-aware exact deduplication that keeps the most frequent texts out of the shuffle.

A Misra-Gries summary finds candidate heavy-hitter digests, and a second pass counts them exactly.
The id to keep for each heavy hitter is broadcast, so its duplicates are resolved map-side. Every
other repeated digest covers at most ``1 / (counters + 1)`` of the rows, and is shuffled as usual.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    max_by,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from touchline.operators.key_filter import KeyFilter
from touchline.runtime import materialize, release

Normaliser = Callable[[Column], Column]

_SUMMARY_SCHEMA = pa.schema({"digest": pa.binary(), "weight": pa.int64()})


def group_exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser | None = None,
    counters: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if their SHA-256 digests match, after applying ``normalise`` if given. Each
    group keeps its largest id, with null ids ranked lowest. Null texts are treated as empty, and texts
    are hashed without truncation. Duplicate rows each produce an output row and count towards the group
    size; all rows with the retained id are marked ``kept``. Other columns are ignored, and empty input
    returns an empty result.

    ``counters`` limits the broadcast size and does not affect the result. If it is at least the number
    of shuffle partitions, no shuffled group is larger than an average partition.
    """
    digests = materialize(
        documents.select(col(id_column).alias("id"), _digest(text_column, normalise))
    )
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    group_stats = {
        "keep_id": F.max("id").over(digest_window),
        "group_size": count("*").over(digest_window),
    }
    heavy_hitter_rows = joined.filter(col("group_size").isNotNull())
    remaining_rows = joined.filter(col("group_size").isNull()).withColumns(group_stats)
    return heavy_hitter_rows.unionByName(remaining_rows).select(
        col("id").alias(id_column),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser | None = None,
    counters: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per text from those that ``group_exact_duplicates`` keeps, with all columns unchanged.

    Only texts with a few duplicates need a shuffle. Heavy-hitter duplicates are dropped map-side,
    and a bounded-size key filter lets nearly all unique texts bypass the shuffle too.
    """
    keys = [col(id_column).alias("id"), _digest(text_column, normalise)]
    digests = materialize(documents.select(*keys))
    heavy_hitters = find_heavy_hitters(digests, counters)

    def filter_candidates(df: DataFrame) -> DataFrame:
        joined = df.withColumn("id_hash", xxhash64("id")).join(
            broadcast(heavy_hitters), "digest", "left"
        )
        return joined.filter(
            col("group_size").isNull() | col("id").eqNullSafe(col("keep_id"))
        )

    # Pre-aggregate so that duplicates of a heavy hitter's retained row cannot skew the window partition.
    id_counts = filter_candidates(digests).groupBy("digest", "id_hash").count()
    id_counts = id_counts.withColumn(
        "copies", F.sum("count").over(Window.partitionBy("digest"))
    )
    duplicate_filter = KeyFilter(
        materialize(id_counts.filter(col("copies") > 1).select("id_hash"))
    )
    release(digests)
    rows = filter_candidates(documents.select(*keys, struct("*").alias("row")))
    deduplicated = (
        duplicate_filter.admitted(rows)
        .groupBy("digest")
        .agg(max_by("row", struct("id")).alias("row"))
    )
    return deduplicated.select("row.*").union(
        duplicate_filter.refused(rows).select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact ``keep_id`` and ``group_size`` of repeated digests in over ``1 / (counters + 1)`` of the rows.

    At most ``counters`` digests qualify. Summaries are merged by summing weights and keeping the largest
    (Agarwal et al., 2012), so no heavy hitter is missed, regardless of how the rows are partitioned.
    """
    if counters < 1:
        raise ValueError("counters must be at least 1")
    summaries = digests.select("digest").mapInArrow(
        lambda batches: misra_gries(batches, counters), "digest binary, weight long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = (
        merged.orderBy(desc("weight"), "digest").limit(counters).select("digest")
    )
    grouped = digests.join(broadcast(candidates), "digest", "left_semi").groupBy(
        "digest"
    )
    exact_counts = grouped.agg(
        F.max("id").alias("keep_id"), count("*").alias("group_size")
    )
    return materialize(
        exact_counts.filter(
            col("group_size") > max(digests.count() // (counters + 1), 1)
        )
    )


def misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``counters`` digests. For n rows, each ``weight`` undercounts by at most ``n / (counters + 1)``."""
    summary = _SUMMARY_SCHEMA.empty_table()
    for batch in batches:
        incoming = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=_SUMMARY_SCHEMA
        )
        totals = pa.concat_tables([summary, incoming]).group_by(
            "digest", use_threads=False
        )
        totals = totals.aggregate([("weight", "sum")])
        weights = totals["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table([totals["digest"], weights], schema=_SUMMARY_SCHEMA).filter(
            weights > 0
        )
    yield from summary.to_batches()


def _digest(text_column: str, normalise: Normaliser | None) -> Column:
    text = coalesce(col(text_column), lit(""))
    text = coalesce(normalise(text), lit("")) if normalise else text
    return unhex(sha2(text, 256)).alias("digest")
