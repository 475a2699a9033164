"""Extract the main text of web pages using per-host wrapper induction.

Induction reduces each page to its structural pattern, without text. A host's distinct patterns are
aligned in small groups and merged by a tree reduction whose shape depends only on their content.
Every page thus contributes to a wrapper, no host is confined to one task, and the result is independent
of row order and partitioning. A host with too many layouts for one wrapper gets one per family of
similar layouts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from touchline.llm.article import ArticleFinder
from touchline.llm.layout_families import hash_box_paths, split_families
from touchline.llm.page_tokens import parse_page
from touchline.llm.rows import map_texts, unpack_rows
from touchline.llm.wrappers import finished, from_bytes, generalise, to_bytes
from touchline.operators.key_filter import KeyFilter
from touchline.runtime import materialize, short_lived_tables

_MAX_WRAPPERS_IN_MEMORY = 256
_FAN_IN = 64
# Shuffles by family or layout are salted so that a bucket holds at most 1 / _SALT_BUCKETS of all pages.
_SALT_BUCKETS = 1000


@dataclass(frozen=True)
class Wrappers:
    """Inferred wrappers. ``table`` has a serialized ``wrapper`` and a ``pages`` count per ``host`` and ``family``.

    Use ``wrappers.from_bytes`` to get a printable wrapper. ``moves`` maps the layouts of split hosts to families.
    """

    table: DataFrame
    moves: DataFrame


def extract_host(url: Column | str) -> Column:
    """Return the lowercase hostname of a URL, or null if it has none."""
    host = regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])",
        1,
    )
    return nullif(lower(host), lit(""))


def infer_wrappers(
    pages: DataFrame,
    max_rare_paths: int = 1500,
    url_column: str = "url",
    html_column: str = "html",
) -> Wrappers:
    """Infer wrappers for each host from all of its pages. Duplicate pages have no additional effect on a wrapper.

    A host is split when more than ``max_rare_paths`` distinct box paths are missing from most of its layouts.
    """
    valid_pages = (
        pages.select(extract_host(url_column), xxhash64(url_column), html_column)
        .toDF("host", "lot", "html")
        .dropna()
    )
    with short_lived_tables(pages.sparkSession) as keep:
        patterns = materialize(
            _parse_pages(valid_pages, with_blocks=False).drop("blocks")
        )
        family_mapping = keep(split_families(patterns, max_rare_paths))
        return Wrappers(
            keep(
                _aligned(
                    _assign_families(patterns, family_mapping, lambda parsed: parsed)
                )
            ),
            family_mapping,
        )


def extract_main_text(
    pages: DataFrame,
    wrappers: Wrappers | None = None,
    max_broadcast_bytes: int = 32 << 20,
    url_column: str = "url",
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Return every input row with its HTML replaced by the extracted article text.

    Blocks are joined with a line feed, character references are decoded and whitespace is collapsed.
    Pages are parsed in full regardless of length, depth or width. A page that is null, empty or has no
    article yields an empty string. A page with no host, or whose host has no wrapper, falls back to its
    own pattern. Duplicate rows are preserved, an existing ``text_column`` is overwritten, and other
    columns pass through. Empty input returns an empty result.

    ``wrappers`` defaults to those inferred from ``pages``. Wrappers totalling up to ``max_broadcast_bytes``
    are broadcast. Above that, page patterns and text blocks go through a shuffle join, salted for
    large hosts. Raw HTML and pages without a host are never shuffled.
    """
    wrappers = wrappers or infer_wrappers(
        pages, url_column=url_column, html_column=html_column
    )
    passthrough = struct(
        *(pages[f"`{name}`"] for name in pages.drop(html_column).columns)
    )
    rows = pages.select(
        passthrough, extract_host(url_column), xxhash64(url_column), html_column
    )
    rows = rows.toDF("row", "host", "lot", "html")
    with_host = rows.filter(col("host").isNotNull())
    without_host = rows.filter(col("host").isNull())
    parsed = _assign_families(with_host, wrappers.moves, _parse_pages)
    wrapper_table = wrappers.table.drop("host")
    if (
        wrapper_table.agg(F.sum(length("wrapper"))).first()[0] or 0
    ) <= max_broadcast_bytes:
        joined = parsed.join(broadcast(wrapper_table), "family", "left")
    else:
        joined = _salted_join(parsed, wrapper_table, "family")
    if not without_host.isEmpty():
        joined = joined.unionByName(
            _parse_pages(without_host), allowMissingColumns=True
        )
    return unpack_rows(
        joined.withColumn("text", _extract_article()), {text_column: col("text")}
    )


def _parse_pages(pages: DataFrame, with_blocks: bool = True) -> DataFrame:
    """Replace ``html`` with ``pattern``, ``blocks`` and ``paths``, and add the ``layout`` and the host's ``family``."""

    def parse(markup: bytes) -> tuple:
        page, blocks = parse_page(markup.decode(errors="replace"))
        return to_bytes(page), blocks if with_blocks else None, hash_box_paths(page)

    parsed_html = map_texts(
        parse,
        "struct<pattern: binary, blocks: array<string>, paths: array<long>>",
        "html",
    )
    flattened = pages.withColumn("html", parsed_html).select("*", "html.*").drop("html")
    return flattened.withColumns(
        {"family": xxhash64("host"), "layout": xxhash64("host", "paths")}
    )


def _assign_families(
    pages: DataFrame, family_mapping: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse the pages and assign each its layout's ``family``. Only pages of split hosts need the lookup join."""
    split_host_filter = KeyFilter(family_mapping.select("family").distinct())
    if not split_host_filter.size:
        return parse(pages)
    pages = pages.withColumn("family", xxhash64("host"))
    reassigned = _salted_join(
        parse(split_host_filter.admitted(pages)),
        family_mapping.drop("family"),
        "layout",
    )
    reassigned = reassigned.withColumn("family", coalesce("new_family", "family")).drop(
        "new_family", "pages"
    )
    return parse(split_host_filter.refused(pages)).unionByName(reassigned)


def _salted_join(pages: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left join to ``lookup``, using its per-key ``pages`` count to salt hot keys."""
    total_pages = lookup.agg(F.sum("pages")).first()[0] or 1
    with_bucket_counts = lookup.withColumn(
        "slices", ceil(col("pages") * _SALT_BUCKETS / total_pages)
    )
    # Safe to broadcast: fewer than _SALT_BUCKETS keys can need more than one bucket.
    hot_keys = broadcast(
        with_bucket_counts.filter(col("slices") > 1).select(join_key, "slices")
    )
    salt = pmod(xxhash64("lot", "pattern"), coalesce("slices", lit(1)))
    replicated = with_bucket_counts.withColumn(
        "salt", explode(sequence(lit(0), col("slices") - 1))
    ).drop("slices")
    salted = (
        pages.join(hot_keys, join_key, "left").withColumn("salt", salt).drop("slices")
    )
    return salted.join(replicated, [join_key, "salt"], "left").drop("salt")


def _aligned(patterns: DataFrame) -> DataFrame:
    family_sizes = materialize(
        patterns.groupBy("family").agg(
            F.min("host").alias("host"), count("*").alias("pages")
        )
    )
    leaves = _salted_join(patterns, family_sizes.drop("host"), "family")
    wrappers = leaves.select("family", pmod(xxhash64("pattern"), "pages"), "pattern")
    wrappers = wrappers.toDF("family", "branch", "wrapper")
    num_branches = family_sizes.agg(F.max("pages")).first()[0] or 1
    while num_branches:
        num_branches = 0 if num_branches <= _FAN_IN else -(-num_branches // _FAN_IN)
        siblings = wrappers.groupBy(
            "family", floor(col("branch") / _FAN_IN).alias("branch")
        )
        wrappers = siblings.agg(
            _merge_patterns(
                sort_array(collect_set("wrapper")), is_last=not num_branches
            ).alias("wrapper")
        )
    return family_sizes.join(wrappers.drop("branch"), "family")


def _merge_patterns(siblings: Column, is_last: bool) -> Column:
    @arrow_udf("binary")
    def merge_groups(groups: pa.Array) -> pa.Array:
        wrappers = (
            reduce(generalise, map(from_bytes, group.as_py())) for group in groups
        )
        return pa.array(
            map(to_bytes, map(finished, wrappers) if is_last else wrappers), pa.binary()
        )

    return merge_groups(siblings)


def _extract_article() -> Column:
    @arrow_udf("string")
    def extract_articles(
        patterns: pa.Array, page_blocks: pa.Array, wrappers: pa.Array
    ) -> pa.Array:
        get_finder = lru_cache(_MAX_WRAPPERS_IN_MEMORY)(
            lambda serialized: ArticleFinder(from_bytes(serialized))
        )

        def extract_text(
            pattern: bytes, blocks: list[str], wrapper: bytes | None
        ) -> str:
            return "\n".join(
                get_finder(wrapper or pattern).article(from_bytes(pattern), blocks)
            )

        pages = zip(patterns, page_blocks, wrappers)
        return pa.array(
            [extract_text(*(value.as_py() for value in page)) for page in pages],
            pa.string(),
        )

    return extract_articles("pattern", "blocks", "wrapper")
