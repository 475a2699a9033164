"""Partition a host with many layouts into families of similar layouts, each small enough for one wrapper.

A *layout* is the set of distinct paths to a page's container elements. A wrapper grows with the number
of paths that appear in only some of its pages. A family with too many of these rare paths is split, keyed
on the smallest one that each layout shares with another page. Every page therefore still contributes to
wrapper induction, pages with a unique element stay with similar pages, and page order has no effect.
"""

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from touchline.llm.page_tokens import is_prose
from touchline.llm.wrappers import GROUP, Pattern
from touchline.operators.groups import join_null_safe
from touchline.runtime import materialize


def hash_box_paths(page: Pattern) -> list[int]:
    """Return the page's layout as sorted, distinct hashes of the label paths from the root to each container."""
    queue = [(page, 0)]
    for node, path_hash in queue:
        for child in node.children:
            if child.label == GROUP or is_prose(child):
                queue.append((child, path_hash))
            else:
                queue.append(
                    (
                        child,
                        xxhash.xxh64_intdigest(
                            "\n".join(child.label).encode(), path_hash
                        )
                        >> 1,
                    )
                )
    return sorted({path_hash for _, path_hash in queue})


def split_families(pages: DataFrame, max_paths: int) -> DataFrame:
    """Return the original ``family``, ``new_family`` and ``pages`` count for each reassigned ``layout``.

    The input needs ``layout``, ``family`` and ``paths`` columns. A path is *rare* if it appears in at most half
    of a family's layouts, so each group keyed on one is at most half the size and few iterations are needed.
    """
    layouts = pages.groupBy("layout", "family").agg(
        first("paths").alias("paths"), count("*").alias("pages")
    )
    layouts = materialize(layouts.withColumn("new_family", col("family")))
    assigned = layouts.limit(0)
    while True:
        paths = layouts.select(
            "layout", "new_family", "pages", explode("paths").alias("path")
        )
        counts = paths.groupBy("new_family", "path").agg(
            count("*").alias("layouts"), F.sum("pages").alias("pages")
        )
        stats = join_null_safe(
            counts, layouts.groupBy("new_family").count(), ["new_family"]
        )
        rare = materialize(
            stats.filter(2 * col("layouts") <= col("count")).select(
                "new_family", "path", "pages"
            )
        )
        # Layouts that differ only in paths unique to one page are interchangeable, so hash them into buckets.
        num_buckets = greatest(ceil(count_if(col("pages") == 1) / max_paths), lit(1))
        families = rare.groupBy("new_family").agg(
            count("*").alias("rare_paths"), num_buckets.alias("hands")
        )
        oversized = materialize(families.filter(col("rare_paths") > max_paths))
        assigned = assigned.unionByName(
            layouts.join(oversized, "new_family", "left_anti")
        )
        if oversized.isEmpty():
            return assigned.filter(col("family") != col("new_family")).drop("paths")
        shared_paths = paths.join(
            rare.filter(col("pages") > 1), ["new_family", "path"], "left_semi"
        )
        split_keys = shared_paths.groupBy("layout").agg(F.min("path").alias("guide"))
        branch = coalesce("guide", pmod(xxhash64("layout", "new_family"), "hands"))
        pending = layouts.join(oversized, "new_family").join(
            split_keys, "layout", "left"
        )
        layouts = materialize(
            pending.withColumn("new_family", xxhash64("new_family", branch)).select(
                layouts.columns
            )
        )
