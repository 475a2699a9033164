"""Column expressions for normalizing whitespace, number formats and names."""

import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lower,
    regexp_replace,
    translate,
    trim,
    when,
)

# Spark's built-in trim only removes ASCII spaces.
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"
_GROUPED_NUMBER_PATTERN = r"^[-+]?[0-9]{1,3}(,[0-9]{3})++(\.[0-9]+)?\z"


def strip_text(text: Column) -> Column:
    return regexp_replace(text, rf"^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}\z", "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, _WHITESPACE_PATTERN, " "))


def remove_thousands_separators(text: Column) -> Column:
    """Remove thousands separators: ``1,260`` becomes ``1260``, while ``1,4`` and ``FW,MF`` are unchanged."""
    return when(
        text.contains(",") & text.rlike(_GROUPED_NUMBER_PATTERN),
        translate(text, ",", ""),
    ).otherwise(text)


def normalize_name(name: Column) -> Column:
    """Strip accents, lowercase and normalize whitespace so that names can be compared.

    Spark has no Unicode decomposition function, so that step runs in an Arrow UDF.
    """
    decompose = arrow_udf(
        lambda names: pc.utf8_normalize(names, "NFD"), "string"
    ).asNondeterministic()
    return normalize_whitespace(lower(regexp_replace(decompose(name), r"\p{Mn}", "")))
