"""Infer the date layout of each source from its date values.

``03/04/2024`` is March for one supplier and April for another, so a single value is ambiguous. A source
uses one layout consistently, so the layout that parses most of its dates is applied to all of them.
A *source* is a set of rows written together, such as a delivered file or a scrape. The candidates are
either an explicit list, or ``ANY_LAYOUT`` to derive them from the values themselves.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from touchline.functions.dates import COMMON_LAYOUTS, infer_date_candidates, parse_date
from touchline.functions.values import coalesce_zero
from touchline.loading.cleaning import PARSED_DATE
from touchline.operators.groups import join_null_safe, union_by_name
from touchline.runtime import materialize

ANY_LAYOUT = ("any",)


class ParsedDates(NamedTuple):
    """Fixture rows with their ``date_layout`` and parsed date, plus the per-source layout report."""

    rows: DataFrame
    layouts: DataFrame


def infer_layouts(
    df: DataFrame,
    source_cols: Sequence[str],
    candidates: Sequence[str] = COMMON_LAYOUTS,
) -> DataFrame:
    """Return each source's ``date_layout`` with its total (``dates``) and parseable (``fitting``) date counts.

    The layout is null if no candidate parses any date. Duplicate dates each count, and ties go to the
    earlier candidate. On a tie, ``rival_layout`` holds the runner-up: the source is ambiguous, and its
    layout should be confirmed with the supplier.
    """
    if tuple(candidates) == ANY_LAYOUT:
        return discover_layouts(df, source_cols).drop("first_date", "last_date")
    candidates = list(dict.fromkeys(candidates))
    if not candidates:
        raise ValueError("name at least one date layout")
    votes = array(
        *(count(parse_date(col("match_date"), layout)) for layout in candidates)
    )
    vote_counts = df.groupBy(*source_cols).agg(
        count("match_date").alias("dates"), votes.alias("votes")
    )
    max_votes = array_max("votes")
    top_layouts = F.filter(
        lit(candidates),
        lambda _, index: (col("votes")[index] == max_votes) & (max_votes > 0),
    )
    layout_cols = [
        get(top_layouts, rank).alias(name)
        for rank, name in enumerate(("date_layout", "rival_layout"))
    ]
    return vote_counts.select(
        *source_cols, *layout_cols, "dates", max_votes.alias("fitting")
    )


def discover_layouts(df: DataFrame, source_cols: Sequence[str]) -> DataFrame:
    """Like ``infer_layouts`` with no candidate list, adding ``first_date`` and ``last_date`` under the chosen layout.

    The query plan does not depend on the number of layouts in use, and none is collected to the driver.
    """
    return select_layouts_by_vote(count_dates(df, source_cols), source_cols)


def count_dates(df: DataFrame, source_cols: Sequence[str]) -> DataFrame:
    """Return the row count (``lines``) and candidate parses (``readings``) per source and ``match_date``."""
    date_counts = df.groupBy(*source_cols, "match_date").agg(
        count("match_date").alias("lines")
    )
    return date_counts.withColumn("readings", infer_date_candidates(col("match_date")))


def select_layouts_by_vote(
    date_counts: DataFrame, source_cols: Sequence[str]
) -> DataFrame:
    """Build the ``discover_layouts`` result from ``count_dates`` output. Each row votes for all its candidate parses."""
    votes = date_counts.select(
        *source_cols, "lines", posexplode_outer("readings").alias("number", "reading")
    )
    vote_counts = votes.groupBy(
        *source_cols, "reading.preference", "reading.layout"
    ).agg(
        F.sum(when(coalesce_zero("number") == 0, col("lines"))).alias("dates"),
        F.sum("lines").alias("fitting"),
        F.min("reading.date").alias("first_date"),
        F.max("reading.date").alias("last_date"),
    )
    # The set of inferable layouts is finite, which bounds the list collected per source.
    layout_stats = struct(
        -col("fitting"), "preference", "layout", "fitting", "first_date", "last_date"
    )
    ranking = sort_array(collect_list(when(col("layout").isNotNull(), layout_stats)))
    ranked = vote_counts.groupBy(*source_cols).agg(
        F.sum("dates").alias("dates"), ranking.alias("ranking")
    )
    best = get("ranking", 0)
    runner_up = get("ranking", 1)
    return ranked.select(
        *source_cols,
        best["layout"].alias("date_layout"),
        when(runner_up["fitting"] == best["fitting"], runner_up["layout"]).alias(
            "rival_layout"
        ),
        "dates",
        coalesce_zero(best["fitting"]).alias("fitting"),
        *(best[name].alias(name) for name in ("first_date", "last_date")),
    )


def parse_match_dates(
    df: DataFrame,
    source_cols: Sequence[str],
    candidates: Sequence[str] = COMMON_LAYOUTS,
    all_sources: DataFrame | None = None,
) -> ParsedDates:
    """Parse ``match_date`` with its source's layout. The raw string is kept so rejected rows still show it.

    A date that does not match that layout is invalid, even if another layout could parse it. Passing a
    single candidate therefore forces it. ``all_sources`` adds sources with no rows to the report.
    """
    inference_df = (
        df
        if all_sources is None
        else union_by_name([df, all_sources.select(*source_cols)])
    )
    layouts = materialize(infer_layouts(inference_df, source_cols, candidates))
    with_layout = join_null_safe(
        df, layouts.select(*source_cols, "date_layout"), source_cols
    )
    raw_date = col("match_date")
    source_layout = col("date_layout")
    if tuple(candidates) == ANY_LAYOUT:
        date = get(
            F.filter(
                infer_date_candidates(raw_date),
                lambda parsed: parsed["layout"] == source_layout,
            ),
            0,
        )["date"]
        # Materialize because a load references the date many times, and Spark would inline this large expression in each.
        return ParsedDates(
            materialize(with_layout.withColumn(PARSED_DATE, date)), layouts
        )
    date = coalesce(
        *(
            when(source_layout == layout, parse_date(raw_date, layout))
            for layout in candidates
        )
    )
    return ParsedDates(with_layout.withColumn(PARSED_DATE, date), layouts)
