"""Detect dates that do not match their source's date format and propose corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, exists, size, when

from touchline.loading.date_layouts import count_dates, select_layouts_by_vote
from touchline.operators.groups import join_null_safe
from touchline.runtime import materialize


def stray_dates(df: DataFrame, source_cols: Sequence[str]) -> DataFrame:
    """Return each source's ``match_date`` values that do not match its ``date_layout``, with row counts in ``lines``.

    These rows are rejected at load time. ``proposed_date`` is the value parsed with another format, if exactly
    one such date falls between the source's first and last valid dates, and null otherwise.
    Null dates are excluded. Only the distinct date strings of each source are parsed or shuffled.
    """
    date_counts = materialize(
        count_dates(df.filter(col("match_date").isNotNull()), source_cols)
    )
    layouts = select_layouts_by_vote(date_counts, source_cols).select(
        *source_cols, "date_layout", "first_date", "last_date"
    )
    matches_layout = exists(
        "readings", lambda parsed: parsed["layout"].eqNullSafe(col("date_layout"))
    )
    mismatched = join_null_safe(date_counts, materialize(layouts), source_cols).filter(
        ~matches_layout
    )
    date_range = col("first_date"), col("last_date")
    candidates = array_distinct(
        F.filter("readings.date", lambda date: date.between(*date_range))
    )
    proposed_date = when(size(candidates) == 1, candidates[0])
    return mismatched.select(
        *source_cols,
        "match_date",
        "lines",
        "date_layout",
        proposed_date.alias("proposed_date")
    )
