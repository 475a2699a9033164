"""Suffix array construction and repeat detection over many sequences, using only DataFrame operations.

The array is built by prefix doubling (Manber and Myers, 1993). Its longest-common-prefix (LCP) intervals
are then derived from the same rank tables, widest first (Apostolico et al., 1988). For both, the number
of passes is logarithmic in the length of the longest repeat. Equal prefixes are aggregated
before sorting, so even a heavily repeated passage is a single row in every sort.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
)

from touchline.operators.groups import join_null_safe, union_by_name
from touchline.runtime import materialize, release

# Sentinel rank for positions past the end of a sequence. It sorts before every symbol.
_END = -1


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array and the rank tables produced by prefix doubling.

    ``order`` lists the distinct suffixes with their ``first`` position and lexicographic ``rank``.
    ``suffixes`` maps every ``position`` to its ``end`` and the ``first`` position of an equal suffix.
    ``levels[k]`` lists the distinct prefixes of ``2 ** (k + 1)`` symbols: their ``rank``, the ranks
    of their halves ``head`` and ``tail`` one level down, and the ``first`` position they start at.
    """

    order: DataFrame
    suffixes: DataFrame
    levels: list[DataFrame]


def build_suffix_array(symbols: DataFrame) -> SuffixArray:
    """Sort the suffixes of sequences given as rows of ``position``, ``end`` and a non-negative ``symbol``.

    Positions must be unique across sequences and consecutive within each; ``end`` is the sequence's exclusive end.
    """
    window = Window.partitionBy("end").orderBy("position")
    position, end = col("position"), col("end")
    ranked = symbols.select(
        position, end, col("symbol").cast("long").alias("rank"), position.alias("first")
    )
    num_ranks = ranked.select("rank").distinct().count()
    levels = []
    finished_suffixes = []
    finished_prefixes = []
    while True:
        width = 1 << len(levels)
        window_columns = {
            "tail": lead("rank", width, _END).over(window),
            "start": F.first(position).over(window),
        }
        paired = materialize(
            ranked.select(position, end, "rank", "first").withColumns(window_columns)
        )
        # A sequence shorter than the width is fully compared. Only its distinct suffixes are kept for re-ranking.
        finished_suffixes.append(paired.filter(end - col("start") < width))
        rank_pairs = paired.filter(end - col("start") >= width).select(
            position, end, col("rank").alias("head"), "tail"
        )
        grouped = union_by_name([rank_pairs, *finished_prefixes]).groupBy(
            "head", "tail"
        )
        prefixes = grouped.agg(
            F.min(position).alias("first"), F.min(end).alias("end")
        ).orderBy("head", "tail")
        prefixes = materialize(
            prefixes.withColumn("rank", monotonically_increasing_id())
        )
        ranked = rank_pairs.join(prefixes.drop("end"), ["head", "tail"])
        # Once a doubling pass adds no distinct ranks, later passes cannot add any either.
        if (new_num_ranks := prefixes.count()) == num_ranks:
            suffixes = union_by_name(
                df.select(position, end, "first") for df in (*finished_suffixes, ranked)
            )
            return SuffixArray(prefixes.select("rank", "first"), suffixes, levels)
        num_ranks = new_num_ranks
        levels.append(prefixes.drop("end"))
        finished = prefixes.filter(end - col("first") < 2 * width)
        finished_prefixes = [
            finished.select("first", end, "rank", lit(_END)).toDF(*rank_pairs.columns)
        ]


def lcp_intervals(index: SuffixArray) -> DataFrame:
    """Return the LCP intervals: ranges of the array whose suffixes share exactly ``depth`` symbols, then branch.

    An interval is identified by its ``depth`` and ``source``, its earliest position. The result has
    one row per branch, with the ``first`` position in that branch.
    """
    interval_keys = ["source", "depth"]
    empty_df = index.suffixes.sparkSession.range(0)
    branches = empty_df.select(
        *(col("id").alias(name) for name in (*interval_keys, "first", "rank"))
    )
    to_release = []
    for level, prefixes in reversed(list(enumerate(index.levels))):
        # Branches differ somewhere in the block identified by ``rank``. Those with the same head
        # form a child interval, which replaces them as a single branch of the parent.
        joined = branches.join(prefixes.drop("first"), "rank", "left").fillna(_END)
        root_branches = prefixes.withColumns(
            {name: lit(0).cast("long") for name in interval_keys}
        )
        rank_pairs = materialize(joined.unionByName(root_branches).drop("rank"))
        release(*to_release)
        to_release = [rank_pairs]
        heads = rank_pairs.groupBy(*interval_keys, "head").agg(
            F.min("first").alias("earliest"), count("*").alias("ways")
        )
        shared_heads = join_null_safe(
            rank_pairs, heads.filter(col("ways") > 1), [*interval_keys, "head"]
        )
        child_branches = shared_heads.select(
            "earliest", col("depth") + (1 << level), "first", "tail"
        )
        parent_branches = heads.filter(col("depth") > 0).select(
            *interval_keys, "earliest", "head"
        )
        branches = child_branches.union(parent_branches).toDF(*branches.columns)
    return branches.drop("rank")


def maximal_repeats(index: SuffixArray) -> DataFrame:
    """Return each repeated span, from ``position`` to ``last``, that is not contained in a longer one.

    ``source`` is the start of the span's first occurrence. A suffix's repeat length is the depth of the
    deepest interval in which it is not the earliest suffix.
    """
    position = col("position")
    first = col("first")
    branches = materialize(lcp_intervals(index).filter(first != col("source")))
    # A duplicate suffix's source is the first equal suffix, unless that one also occurs in full at an earlier position.
    duplicates = index.suffixes.filter(position != first).withColumn(
        "depth", col("end") - position
    )
    duplicates = duplicates.join(branches, ["first", "depth"], "left").select(
        position, "depth", coalesce("source", first)
    )
    repeats = duplicates.union(branches.select(first, "depth", "source")).toDF(
        "position", "depth", "source"
    )
    by_last_position = repeats.groupBy((position + col("depth") - 1).alias("last"))
    return by_last_position.agg(
        F.min(position).alias("position"), min_by("source", position).alias("source")
    )
