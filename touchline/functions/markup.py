"""Column expressions for parsing HTML. The patterns use possessive quantifiers to scan long pages in one pass."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from touchline.functions.entities import unescape

# Matches everything between a tag's name and its closing ">", allowing for ">" inside quoted values.
ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""

_TAG_PATTERN = rf"</?[A-Za-z]{ATTRIBUTES_PATTERN}>"
_TAG_WITH_ATTRIBUTES_PATTERN = rf"<[A-Za-z][^\s>]*+\s{ATTRIBUTES_PATTERN}>"
_NON_RENDERED_PATTERN = r"<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
_ANCHOR_PATTERN = (
    rf"<a(?=[\s/>]){ATTRIBUTES_PATTERN}>(?:[^<]++|(?!</?a[\s/>])(?:{_TAG_PATTERN}|<))*+"
)
_ATTRIBUTE_VALUE_PATTERN = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""


def strip_non_rendered_markup(html: Column) -> Column:
    """Remove comments, scripts and styles, which may contain markup that is never rendered."""
    return regexp_replace(
        html, rf"(?is){_NON_RENDERED_PATTERN}|({_TAG_WITH_ATTRIBUTES_PATTERN})", "$2"
    )


def extract_anchors(html: Column) -> Column:
    """Return the HTML of each ``a`` element in document order, skipping other tags and their attributes."""
    return array_remove(
        regexp_extract_all(
            html, lit(rf"(?i)({_ANCHOR_PATTERN})|{_TAG_WITH_ATTRIBUTES_PATTERN}"), 1
        ),
        "",
    )


def extract_attribute(element: Column, name: str) -> Column:
    """Return an attribute value from the element's opening tag, ready for ``decode_entities``, or null if absent."""
    name_pattern = rf"{name}(?=[\s=/>])"
    skip_pattern = (
        rf"(?:[\s/]++|(?!{name_pattern})[^\s=/>]++(?:{_ATTRIBUTE_VALUE_PATTERN})?+)*+"
    )
    raw_value = get(
        regexp_extract_all(
            element,
            lit(
                rf"(?i)^<[a-z]++{skip_pattern}{name_pattern}((?:{_ATTRIBUTE_VALUE_PATTERN})?)"
            ),
            1,
        ),
        0,
    )
    value = regexp_extract(raw_value, r"""(?s)^\s*=\s*(["']?)(.*)\1\z""", 2)
    # In an attribute, a name without a trailing semicolon is not an entity, e.g. "?a=1&section=2".
    return regexp_replace(value, "&(?=[A-Za-z0-9]++(?!;))", "&amp;")


def extract_inner_text(element: Column) -> Column:
    """Strip all tags from the element, leaving text ready for ``decode_entities``."""
    return regexp_replace(element, _TAG_PATTERN, "")


def decode_entities(text: Column) -> Column:
    """Decode HTML entities. Spark has no built-in for this, so the few strings containing "&" go to an Arrow UDF."""

    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return pa.array(
            [value and unescape(value) for value in batch.to_pylist()], pa.string()
        )

    # Mark the UDF non-deterministic so that a downstream filter does not evaluate it a second time.
    return coalesce(decode.asNondeterministic()(when(text.contains("&"), text)), text)
