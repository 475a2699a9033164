"""Deduplicate repeated runs of lines, keeping the first occurrence, using only DataFrame operations.

Each document is encoded as a sequence of line ids, and a suffix array over all sequences finds the
maximal runs that occurred earlier. A unique line cannot be part of a repeat, so it only terminates a
sequence and is excluded from the array. Texts are shuffled once, to join them with the ranges to delete.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    collect_list,
    flatten,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from touchline.llm.rows import pack_rows, row_key, unpack_rows
from touchline.llm.suffix_array import build_suffix_array, maximal_repeats
from touchline.runtime import materialize, release, short_lived_tables


def find_repeated_runs(
    documents: DataFrame,
    min_chars: int = 1,
    min_lines: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find maximal runs of lines that also start in a document with a smaller id or earlier in the same document.

    Lines are split on line feeds and matched exactly by a 128-bit hash. Whitespace-only runs are
    ignored, which preserves paragraph breaks between unique lines. A run must have at least ``min_lines``
    lines and ``min_chars`` characters, excluding line feeds. Returns the id, ``first_line`` (0-based),
    ``n_lines`` and ``n_chars`` of each run, and the ``source_id`` and ``source_line`` of its first
    occurrence. Runs may overlap.
    """
    with short_lived_tables(documents.sparkSession) as keep:
        runs = _find_runs(documents, min_chars, min_lines, id_column, text_column)
        return keep(runs.select(col("key.id").alias(id_column), *runs.columns[1:]))


def remove_repeated_lines(
    documents: DataFrame,
    min_chars: int = 1,
    min_lines: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every input row with the lines matched by ``find_repeated_runs`` removed from its text.

    Adds or overwrites ``removed_runs`` and ``removed_lines``; other columns pass through. The first
    occurrence of every line is kept. A fully duplicated text becomes empty and a null text stays
    null. Rows with the same id and text are treated as one document and get the same result; other
    rows sharing an id are ordered by text hash, and null ids sort last. Texts and lines are compared
    without truncation. Empty input returns an empty result.
    """
    span = struct(
        col("first_line").alias("start"),
        (col("first_line") + col("n_lines")).alias("stop"),
    )
    with short_lived_tables(documents.sparkSession) as keep:
        runs = _find_runs(documents, min_chars, min_lines, id_column, text_column)
        spans_to_remove = keep(
            runs.groupBy("key").agg(sort_array(collect_list(span)).alias("cuts"))
        )
    rows = pack_rows(documents, row_key(id_column, text_column)).join(
        spans_to_remove, "key", "left"
    )

    text = col("row")[text_column]
    has_repeats = col("cuts").isNotNull()
    rows = rows.withColumn("lines", when(has_repeats, split(text, "\n")))
    retained_slices = zip_with(
        array_prepend("cuts.stop", 0),
        array_append("cuts.start", size("lines")),
        lambda start, stop: F.slice("lines", start + 1, greatest(stop - start, lit(0))),
    )
    output_columns = {
        text_column: when(has_repeats, array_join("kept", "\n")).otherwise(text),
        "removed_runs": when(has_repeats, size("cuts")).otherwise(0),
        "removed_lines": when(has_repeats, size("lines") - size("kept")).otherwise(0),
    }
    return unpack_rows(
        rows.withColumn("kept", flatten(retained_slices)), output_columns
    )


def _find_runs(
    documents: DataFrame,
    min_chars: int,
    min_lines: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    lines = _find_duplicate_lines(documents, id_column, text_column)
    repeats = maximal_repeats(build_suffix_array(lines))
    starts = lines.select(
        "position",
        "key",
        "line",
        (col("chars_through") - col("chars")).alias("chars_before"),
    )
    ends = lines.select(col("position").alias("last"), "chars_through", "last_filled")
    sources = lines.select("position", "key.id", "line").toDF(
        "source", "source_id", "source_line"
    )
    runs = repeats.join(ends, "last").join(starts, "position")
    runs = runs.filter(col("last_filled") >= col("line")).join(sources, "source")
    return runs.select(
        "key",
        col("line").alias("first_line"),
        (col("last") - col("position") + 1).cast("int").alias("n_lines"),
        (col("chars_through") - col("chars_before")).alias("n_chars"),
        "source_id",
        "source_line",
    ).filter((col("n_lines") >= min_lines) & (col("n_chars") >= min_chars))


def _find_duplicate_lines(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the lines that occur more than once, as symbol sequences with positions in corpus order."""

    def fingerprint_line(line: Column) -> Column:
        low = xxhash64(line)
        high = xxhash64(lit(1), line)
        non_blank = line.rlike(r"(?U)\S")
        return struct(
            low.alias("low"),
            high.alias("high"),
            length(line).alias("chars"),
            non_blank.alias("filled"),
        )

    fingerprints = documents.select(
        row_key(id_column, text_column).alias("key"),
        transform(split(text_column, "\n"), fingerprint_line).alias("lines"),
    )
    lines = fingerprints.dropDuplicates(["key"]).select(
        "key", posexplode("lines").alias("line", "outline")
    )
    lines = materialize(lines.select("key", "line", "outline.*"))
    duplicate_hashes = (
        lines.groupBy("low", "high")
        .count()
        .filter(col("count") > 1)
        .sortWithinPartitions("low", "high")
    )
    line_ids = materialize(
        duplicate_hashes.select(
            "low", "high", monotonically_increasing_id().alias("symbol")
        )
    )

    document_window = Window.partitionBy("key").orderBy("line")
    indexed_lines = (
        lines.join(line_ids, ["low", "high"])
        .repartitionByRange("key")
        .withColumn("chars_through", F.sum("chars").over(document_window))
        .withColumn(
            "last_filled", F.max(when(col("filled"), col("line"))).over(document_window)
        )
        .withColumn("stretch", col("line") - row_number().over(document_window))
        .withColumn(
            "remaining",
            F.max("line").over(Window.partitionBy("key", "stretch")) - col("line") + 1,
        )
        .sortWithinPartitions("key", "line")
        .withColumn("position", monotonically_increasing_id())
        .withColumn("end", col("position") + col("remaining"))
    )
    columns = [
        "position",
        "end",
        "symbol",
        "key",
        "line",
        "chars",
        "chars_through",
        "last_filled",
    ]
    indexed_lines = materialize(indexed_lines.select(*columns))
    release(lines, line_ids)
    return indexed_lines
