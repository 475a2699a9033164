"""Parse delivered CSV files into one declared schema, regardless of column layout.

Spark's CSV source maps columns by position in all files, so it silently swaps reordered columns. Here
each delivery is a row containing a whole file. Built-in expressions split it into records and fields
and map the fields using that file's own header, with no Python UDFs and no separate pass per layout.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from touchline.functions.text import strip_text
from touchline.operators.key_filter import KeyFilter
from touchline.runtime import materialize
from touchline.sources.schemas import HEADERS_BY_KIND, LEAGUE_SEASON, Headers

# Field values that are read as null.
MISSING_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# RFC 4180. Possessive quantifiers avoid backtracking and stack overflows on long fields.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_QUOTED_PATTERN = f'{_OPEN_QUOTE_PATTERN}"'
FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

FILE_COLUMNS = ("file_id", "kind", *LEAGUE_SEASON)
# For a delivery that is a chunk of a larger file, this column identifies the source file.
WHOLE_FILE_ID = "whole_file_id"


def deduplicate_files(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate deliveries by ``file_id`` alone, since redelivered files are exact copies.

    However many duplicates there are, content is shuffled only for them and the key filter's few false positives.
    """
    files_df = deliveries_df.select(*FILE_COLUMNS, "content")
    duplicate_ids = KeyFilter(
        materialize(
            files_df.groupBy("file_id")
            .count()
            .filter(col("count") > 1)
            .select("file_id")
        )
    )
    if not duplicate_ids.size:
        return files_df
    return duplicate_ids.refused(files_df).union(
        duplicate_ids.admitted(files_df).dropDuplicates(["file_id"])
    )


def ends_inside_quotes(text: Column) -> Column:
    """Check whether a record prefix with no unquoted line breaks ends inside a quoted field."""
    return text.contains('"') & text.rlike(
        rf'^(?:(?:{_QUOTED_PATTERN}|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
    )


def split_files(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header`` (the trimmed column names) and ``lines`` (the data records)."""
    text = regexp_replace(coalesce("content", lit("")), f"^{_BYTE_ORDER_MARK}", "")
    lines = col("lines")
    lines_df = files_df.withColumn(
        "lines", regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
    ).drop("content")
    return lines_df.withColumns(
        {
            "header": transform(_fields(get(lines, 0)), strip_text),
            "lines": F.slice(lines, 2, size(lines)),
        }
    )


def split_records(lines_df: DataFrame) -> DataFrame:
    """Explode ``lines`` into one row per record, with ``record_no``, ``record``, ``fields`` and an ``accepted`` flag.

    A record with more fields than its header is rejected, because the extra field cannot be identified.
    A record with an unclosed quote is also rejected, and is terminated at the end of its line.
    """
    passthrough_columns = [
        name for name in lines_df.columns if name not in ("header", "lines")
    ]
    with_width_df = lines_df.select(
        *passthrough_columns, "lines", size("header").alias("width")
    )
    records_df = with_width_df.select(
        *passthrough_columns,
        "width",
        posexplode_outer("lines").alias("record_no", "record"),
    )
    parsed_df = records_df.filter(col("record").isNotNull()).withColumn(
        "fields", _fields(col("record"))
    )
    is_valid = (size("fields") <= col("width")) & ~ends_inside_quotes(col("record"))
    return parsed_df.withColumn("accepted", is_valid).drop("width")


def parse_records(files_df: DataFrame, headers: Headers = HEADERS_BY_KIND) -> DataFrame:
    """Parse files into records. ``places`` holds the index of each staged column for their kind, or -1 if absent."""
    expected_names = lookup_names_by_kind(
        {
            kind: [headers[kind][name] for name in names]
            for kind, names in HEADERS_BY_KIND.items()
        }
    )
    positions = transform(
        expected_names, lambda name: (array_position("header", name) - 1).cast("int")
    )
    records_df = split_records(split_files(files_df).withColumn("places", positions))
    return records_df.withColumn("record", when(~col("accepted"), col("record")))


def map_to_staged_columns(
    records_df: DataFrame,
    kind: str,
    defaults: Mapping[str, str] | None = None,
    *passthrough_columns: str,
) -> DataFrame:
    """Map the accepted records of the given kind to the staged columns.

    A column missing from the file is null, unless ``defaults`` has a value for it.
    """

    def extract_column(index: int, column: str) -> Column:
        position = col("places")[index]
        return (
            when(position >= 0, field_value(position))
            .otherwise((defaults or {}).get(column))
            .alias(column)
        )

    accepted_df = records_df.filter(col("accepted") & (col("kind") == kind))
    staged_columns = starmap(extract_column, enumerate(HEADERS_BY_KIND[kind]))
    return accepted_df.select(
        *passthrough_columns, "file_id", "record_no", *LEAGUE_SEASON, *staged_columns
    )


def read_files(deliveries_df: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Parse the deliveries of the given kind once and return the accepted and rejected records."""
    records_df = materialize(
        parse_records(deduplicate_files(deliveries_df.filter(col("kind") == kind)))
    )
    return map_to_staged_columns(records_df, kind).drop("record_no"), rejected_records(
        records_df
    )


def lookup_names_by_kind(names_by_kind: Mapping[str, list[str]]) -> Column:
    """Look up the list of names for the row's ``kind``, returning null for an unknown kind."""
    return try_element_at(
        create_map(*(lit(item) for entry in names_by_kind.items() for item in entry)),
        "kind",
    )


def rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the rejected records with their file metadata, record number, raw text and rejection reason."""
    reason = when(ends_inside_quotes(col("record")), "unclosed_quote").otherwise(
        "too_many_fields"
    )
    rejected_df = records_df.filter(~col("accepted"))
    return rejected_df.select(
        *FILE_COLUMNS, "record_no", "record", reason.alias("reason")
    )


def field_value(position: Column) -> Column:
    """Return the field at ``position``, or null if the record is too short or the value is in ``MISSING_VALUES``."""
    field = get("fields", position)
    return when(~field.isin(*MISSING_VALUES), field)


def _fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)
