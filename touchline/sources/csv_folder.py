"""Read a folder of CSV files into a DataFrame of raw file contents, splitting large files into chunks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    lag,
    last,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    url_decode,
    when,
)

from touchline.functions.values import floor_div, coalesce_zero
from touchline.operators.groups import join_null_safe
from touchline.operators.ordering import number_rows
from touchline.runtime import (
    MAX_FILE_BYTES,
    get_file_system,
    hadoop_path,
    materialize,
    get_size_limit,
)
from touchline.sources.schemas import HEADERS_BY_KIND
from touchline.sources.staged_files import WHOLE_FILE_ID, ends_inside_quotes

RECORDS_PER_PIECE = 10_000

_BLOCK_KEYS = ["path", "block"]


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    league: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Read ``<folder>/<league>/<season>/<name>.csv`` files as rows with ``file_id``, ``kind`` and ``content``.

    Passing ``league`` or ``season`` replaces that directory level. Raises ``ValueError`` if a file is at
    an unexpected depth or no files are found. ``kind`` is inferred from ``matches`` or ``players`` in the
    file name; other files are ignored. A file too large for one task is split into chunks with
    consecutive IDs, each starting with a copy of the header. The ID of the first chunk is their
    ``whole_file_id``.
    """
    options = {
        "pathGlobFilter": f"*{{{','.join(HEADERS_BY_KIND)}}}*.csv",
        "recursiveFileLookup": True,
    }
    path = col("_metadata.file_path").alias("path")
    within_size_limit = col("_metadata.file_size") <= get_size_limit(
        spark, MAX_FILE_BYTES
    )
    binary_df = spark.read.load(folder, format="binaryFile", **options)
    path_columns = _derive_path_columns(
        binary_df.select(path), folder, {"league": league, "season": season}
    )

    files_df = binary_df.filter(within_size_limit).select(
        path, lit(0).alias("piece"), col("content").cast("string")
    )
    lines = spark.read.text(folder, lineSep="\n", **options).filter(~within_size_limit)
    if not lines.isEmpty():
        position_columns = [
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line"),
        ]
        files_df = files_df.unionByName(
            _group_into_chunks(
                _with_record_numbers(lines.select(path, *position_columns, "value"))
            )
        )

    file_ids_df = materialize(
        number_rows(
            files_df.select("path", "piece").orderBy("path", "piece"), "file_id"
        )
    )
    whole_file_id = (col("file_id") - col("piece")).alias(WHOLE_FILE_ID)
    content = make_valid_utf8("content").alias("content")
    return files_df.join(file_ids_df, ["path", "piece"]).select(
        "file_id", whole_file_id, *path_columns, content
    )


def _derive_path_columns(
    paths_df: DataFrame, folder: str, overrides: dict[str, str | None]
) -> list[Column]:
    """Validate the directory layout and derive the file name, kind, league and season columns from ``path``."""
    spark = paths_df.sparkSession
    root_depth = (
        get_file_system(spark, folder).makeQualified(hadoop_path(spark, folder)).depth()
    )
    local_path = regexp_replace("path", "^[^/]*(//[^/]*)?/", "")
    segments = split(url_decode(replace(local_path, lit("+"), lit("%2B"))), "/")
    levels = [name for name, value in overrides.items() if value is None]

    has_wrong_depth = size(segments) != root_depth + len(levels) + 1
    file_count, invalid_path = paths_df.agg(
        count("*"), F.min(when(has_wrong_depth, col("path")))
    ).first()
    if not file_count:
        raise ValueError(
            f"found no CSV file of {' or '.join(HEADERS_BY_KIND)} in {folder}"
        )
    if invalid_path:
        layout = "/".join([folder.rstrip("/"), *(f"<{level}>" for level in levels)])
        raise ValueError(
            f"cannot tell the league and season of {invalid_path}: name them, or put the file in {layout}"
        )

    file_name = element_at(segments, -1)
    kind = regexp_extract(file_name, f".*({'|'.join(HEADERS_BY_KIND)})", 1)
    partition_columns = {
        name: segments[root_depth + levels.index(name)] if value is None else lit(value)
        for name, value in overrides.items()
    }
    return [
        column.alias(name)
        for name, column in {
            "file_name": file_name,
            "kind": kind,
            **partition_columns,
        }.items()
    ]


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    """Add the CSV ``record`` number of each line; the header is record 0.

    Quoted fields may contain line breaks, so a line ends a record only if it ends outside quotes. Each file
    block is parsed for both initial states, outside and inside quotes, using the same grammar as for
    whole files. A small summary per block then determines its actual initial state.
    """
    value = col("value")
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line")
    transitions_df = lines.withColumns(
        {
            "from_outside": ends_inside_quotes(value),
            "from_inside": ends_inside_quotes(concat(lit('"'), value)),
            "unpaired": replace(value, lit('""')).contains('"'),
        }
    )
    line_states_df = materialize(_accumulate_quote_state(transitions_df, block_window))

    blocks_df = line_states_df.groupBy(*_BLOCK_KEYS).agg(
        *(
            max_by(state, "line").alias(state)
            for state in ("from_outside", "from_inside")
        ),
        F.max(when(col("unpaired"), struct("block", "line"))).alias("last_unpaired"),
    )
    file_window = Window.partitionBy("path").orderBy("block")
    block_states_df = _accumulate_quote_state(blocks_df, file_window).select(
        *_BLOCK_KEYS,
        lag("from_outside", default=False).over(file_window).alias("begins_inside"),
        F.max("last_unpaired").over(Window.partitionBy("path")).alias("last_unpaired"),
    )
    # An unclosed quote does not open a field, so every line from the last unpaired quote onward ends a record.
    has_closing_quote = coalesce(
        struct("block", "line") < col("last_unpaired"), lit(False)
    )
    in_quotes = (
        when(col("begins_inside"), col("from_inside")).otherwise(col("from_outside"))
        & has_closing_quote
    )
    resolved_df = join_null_safe(
        line_states_df, materialize(block_states_df), _BLOCK_KEYS
    ).withColumn("ends", ~in_quotes & ~value.isin("", "\r"))

    preceding_rows = (Window.unboundedPreceding, -1)
    counts_df = resolved_df.groupBy(*_BLOCK_KEYS).agg(count_if("ends").alias("records"))
    offsets_df = counts_df.select(
        *_BLOCK_KEYS,
        coalesce_zero(
            F.sum("records").over(file_window.rowsBetween(*preceding_rows))
        ).alias("first_record"),
    )
    record_number = col("first_record") + count_if("ends").over(
        block_window.rowsBetween(*preceding_rows)
    )
    return resolved_df.join(offsets_df, _BLOCK_KEYS).select(
        *lines.columns, record_number.alias("record")
    )


def _accumulate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the cumulative quote state at the end of each text segment, for both initial states.

    Each segment preserves, toggles or resets the state. Only toggles since the last reset affect the result.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    flipped = col("flipped")
    parity_df = segments_df.withColumn(
        "flipped", count_if(from_outside & ~from_inside).over(window) % 2 == 1
    )
    last_reset = last(
        when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    ).over(window)
    initial_states = {"from_outside": False, "from_inside": True}
    return parity_df.withColumns(
        {
            name: coalesce(last_reset, lit(state)) != flipped
            for name, state in initial_states.items()
        }
    )


def _group_into_chunks(lines: DataFrame) -> DataFrame:
    """Concatenate lines into chunks of complete records and prepend the header (``piece`` -1) to each."""
    by_chunk = lines.groupBy(
        "path", floor_div(col("record") - 1, RECORDS_PER_PIECE).alias("piece")
    )
    sorted_lines = array_sort(collect_list(struct("block", "line", "value")))
    chunks_df = materialize(
        by_chunk.agg(array_join(sorted_lines["value"], "\n").alias("text"))
    )
    headers_df = chunks_df.filter(col("piece") < 0).select(
        "path", col("text").alias("header")
    )
    with_header_df = chunks_df.filter(col("piece") >= 0).join(headers_df, "path")
    return with_header_df.select(
        "path", "piece", concat("header", lit("\n"), "text", lit("\n")).alias("content")
    )
