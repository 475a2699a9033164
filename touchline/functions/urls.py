"""Relative URL resolution following RFC 3986, section 5.2."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    when,
)

# Captures scheme, authority, path, query and fragment. Each group includes its delimiter, to distinguish
# a missing component (empty string) from an empty one (delimiter only).
_ORIGIN_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?"
_URL_PARTS_PATTERN = rf"(?s){_ORIGIN_PATTERN}([^?#]*)(\?[^#]*)?(#.*)?"


def _parts(url: Column) -> Column:
    return array(
        *(regexp_extract(url, _URL_PARTS_PATTERN, group) for group in range(1, 6))
    )


def _apply_path_segment(path: Column, segment: Column) -> Column:
    parent = regexp_replace(path, r"/[^/]*\z", "")
    return (
        when(segment == "/..", parent)
        .when(segment == "/.", path)
        .otherwise(concat(path, segment))
    )


def _remove_dot_segments(path: Column) -> Column:
    terminated_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    normalized_path = aggregate(
        split(terminated_path, "(?=/)"), lit(""), _apply_path_segment
    )
    return when(path.contains("/."), normalized_path).otherwise(path)


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url`` to an absolute URL, or null if ``href`` is null."""
    # Fast path: most links are root-relative and only need the origin prepended.
    is_root_relative = (
        href.startswith("/") & ~href.startswith("//") & ~href.contains("/.")
    )
    origin = regexp_extract(base_url, _ORIGIN_PATTERN, 0)
    # Bind the components to a lambda variable so they are extracted once rather than in every branch.
    parsed_urls = array(array(_parts(base_url), _parts(href)))
    return when(is_root_relative, concat(origin, href)).otherwise(
        transform(parsed_urls, _merge_url_parts)[0]
    )


def _merge_url_parts(both: Column) -> Column:
    base_scheme, base_authority, base_path, base_query = (
        both[0][index] for index in range(4)
    )
    scheme, authority, path, query, fragment = (both[1][index] for index in range(5))
    has_origin = (scheme != "") | (authority != "")
    is_same_page = ~has_origin & (path == "")
    base_dir = when(base_path == "", "/").otherwise(
        regexp_replace(base_path, r"[^/]+\z", "")
    )
    full_path = when(has_origin | path.startswith("/"), path).otherwise(
        concat(base_dir, path)
    )
    return concat(
        when(scheme != "", scheme).otherwise(base_scheme),
        when(has_origin, authority).otherwise(base_authority),
        when(is_same_page, base_path).otherwise(_remove_dot_segments(full_path)),
        when(is_same_page & (query == ""), base_query).otherwise(query),
        fragment,
    )
