"""Parse HTML tables into named columns and select each page's squad table and fixture list.

A page's tables stay in one array until the final step, so selecting the first matching table is an
array filter within the row and needs no window or shuffle. Column names are stored per band, a range
of columns with no header cell boundary inside it, and only the ranges a result needs are expanded.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_repeat,
    btrim,
    col,
    element_at,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    lower,
    nullif,
    posexplode,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from touchline.extraction.grids import with_grids
from touchline.extraction.rules import DEFAULT_RULES, SiteRules
from touchline.extraction.spans import (
    split_into_bands,
    get_covering_runs,
    explode_column_range,
    explode_column_chunks,
    get_run_stop,
    get_rowspan_runs,
    get_cell_text,
    get_run_text,
)
from touchline.functions.text import remove_thousands_separators
from touchline.sources.schemas import FIXTURE_HEADERS

# A fixture list has no column for its own team; that value comes from the link to the page.
LISTED_FIXTURE_HEADERS = {
    name: header for name, header in FIXTURE_HEADERS.items() if name != "team"
}


def flatten_headers(grid: Column, header_rows: Column) -> Column:
    """Return a grid's column bands, each with a ``name`` that joins its non-empty header texts top down with ``_``."""
    header_runs = flatten(F.slice(grid["rows"], 1, header_rows))

    def add_name(band: Column) -> Column:
        def get_level_labels(run: Column) -> Column:
            return array_repeat(
                get_run_text(run, band["start"]),
                least(run["height"], header_rows - run["top"]),
            )

        name = nullif(
            array_join(flatten(transform(header_runs, get_level_labels)), "_"), lit("")
        )
        return band.withField("name", btrim(name, lit("_")))

    return transform(split_into_bands(header_runs, grid["width"]), add_name)


def find_key_column(columns: Column) -> Column:
    """Return the index of the first column named ``Player`` or ``Player_...`` (case-insensitive), or null if absent."""
    key_bands = F.filter(
        columns, lambda band: substring_index(lower(band["name"]), "_", 1) == "player"
    )
    return get(key_bands, 0)["start"]


def cell_value(runs: Column, col_idx: Column) -> Column:
    """Return a row's cell text without thousands separators, or null if the cell is empty or ``col_idx`` is null."""
    return array_max(transform(runs, lambda run: get_run_value(run, col_idx)))


def get_run_value(run: Column, col_idx: Column) -> Column:
    """Return a single run's text at ``col_idx`` without thousands separators, or null if there is none."""
    return remove_thousands_separators(get_run_text(run, col_idx))


def _structure_tables(grids: Column, header_rows: int | None = None) -> Column:
    """Convert each grid to ``header_rows``, named ``columns`` and body ``blocks`` of ``tall`` (rowspan) runs and ``rows``."""

    def build_table(grid: Column) -> Column:
        header_depth = grid["header_rows"] if header_rows is None else lit(header_rows)

        def build_row(row_idx: Column) -> Column:
            return struct(row_idx.alias("number"), grid["rows"][row_idx].alias("runs"))

        def build_body_block(block: Column) -> Column:
            row_indices = sequence(
                greatest(block["top"], header_depth), block["stop"] - 1
            )
            return struct(
                block["tall"].alias("tall"),
                transform(row_indices, build_row).alias("rows"),
            )

        columns = flatten_headers(grid, header_depth)
        blocks = transform(
            F.filter(grid["blocks"], lambda block: block["stop"] > header_depth),
            build_body_block,
        )
        return struct(
            header_depth.alias("header_rows"),
            columns.alias("columns"),
            blocks.alias("blocks"),
        )

    return transform(grids, build_table)


def row_count(blocks: Column) -> Column:
    """Return the number of rows in a table's ``blocks``."""
    return aggregate(blocks, lit(0), lambda total, block: total + size(block["rows"]))


def _get_row_runs(row: Column, block: Column) -> Column:
    return get_covering_runs(row["runs"], block["tall"], row["number"])


def _get_body_runs() -> Column:
    """Return the runs that start in or extend into a table's body. The table's fields must be top-level columns."""
    rowspan_runs = flatten(F.slice("blocks.tall", 1, 1))
    return get_covering_runs(
        flatten(flatten("blocks.rows")["runs"]), rowspan_runs, col("header_rows")
    )


def _header_contains(table: Column, text: str) -> Column:
    return exists(table["columns"], lambda band: band["name"].contains(text))


def _get_column_name(columns: Column, col_idx: Column) -> Column:
    """Look up a column's name. Band and column indices match up to the first wide band, so most tables need no search."""
    indexed_band = get(columns, col_idx)
    covering_band = get(
        F.filter(
            columns, lambda band: (band["start"] <= col_idx) & (col_idx < band["stop"])
        ),
        0,
    )
    return when(indexed_band["start"] == col_idx, indexed_band["name"]).otherwise(
        covering_band["name"]
    )


def extract_table_cells(
    pages_df: DataFrame, header_rows: int | None = None, tasks: int | None = None
) -> DataFrame:
    """Return every non-empty body cell of every visible table, with its position and flattened column name.

    ``header_rows`` treats that many leading rows of every table as its header, regardless of their tags.
    Spans of any size are expanded in bounded memory, by default in the page's input partition to avoid a
    shuffle. If spans expand to many millions of cells, set ``tasks`` to repartition that work.
    """
    if header_rows is not None and header_rows < 0:
        raise ValueError("header_rows cannot be negative")
    exploded_tables = posexplode(_structure_tables(col("grids"), header_rows)).alias(
        "table_idx", "table"
    )
    tables_df = (
        with_grids(pages_df)
        .select("page_id", exploded_tables)
        .select("page_id", "table_idx", "table.*")
    )
    run = col("run")
    header_depth = col("header_rows")
    runs_df = tables_df.withColumn("run", explode(_get_body_runs()))

    def build_cell(col_idx: Column) -> Column:
        name = _get_column_name(col("columns"), col_idx)
        return struct(
            col_idx.alias("col_idx"),
            name.alias("column_name"),
            get_run_text(run, col_idx).alias("text"),
        )

    cells_df = explode_column_chunks(
        runs_df, run["start"], get_run_stop(run), tasks
    ).select(
        "page_id",
        "table_idx",
        (greatest(run["top"], header_depth) - header_depth).alias("first_row"),
        (run["top"] + run["height"] - 1 - header_depth).alias("last_row"),
        transform("stretch", build_cell).alias("cells"),
    )
    non_empty_df = cells_df.select("*", inline_outer("cells")).filter(
        col("text").isNotNull()
    )
    return non_empty_df.select(
        "page_id",
        "table_idx",
        explode(sequence("first_row", "last_row")).alias("row_idx"),
        "col_idx",
        "column_name",
        remove_thousands_separators(col("text")).alias("cell_value"),
    )


def table_sizes(pages_df: DataFrame) -> DataFrame:
    """Compute the size of every visible table from its intervals, without expanding them.

    ``filled_cells`` is the number of rows ``extract_table_cells`` would return for the table, which shows
    in advance which pages would dominate that job. ``spanning_cells`` counts the subset produced by spans.
    """
    tables_with_width = zip_with(
        _structure_tables(col("grids")),
        "grids",
        lambda table, grid: table.withField("width", grid["width"]),
    )
    tables_df = with_grids(pages_df).select(
        "page_id", posexplode(tables_with_width).alias("table_idx", "table")
    )

    def count_filled_cells(runs: Column) -> Column:
        def add_run_cells(total: Column, run: Column) -> Column:
            num_rows = run["top"] + run["height"] - greatest(run["top"], "header_rows")
            return (
                total
                + size(array_compact(run["texts"])).cast("long")
                * run["width"]
                * num_rows
            )

        return aggregate(runs, lit(0).cast("long"), add_run_cells)

    body_runs_df = tables_df.select("page_id", "table_idx", "table.*").withColumn(
        "runs", _get_body_runs()
    )
    return body_runs_df.select(
        "page_id",
        "table_idx",
        "header_rows",
        row_count(col("blocks")).alias("body_rows"),
        col("width").alias("columns"),
        count_filled_cells(col("runs")).alias("filled_cells"),
        count_filled_cells(
            F.filter("runs", lambda run: (run["width"] > 1) | (run["height"] > 1))
        ).alias("spanning_cells"),
    )


def extract_headers(pages_df: DataFrame, header_rows: int) -> DataFrame:
    """Return the columns covered by the first ``header_rows`` rows of every table, treating those rows as the header.

    Each column has ``labels`` (one per header row, null if empty), a flattened ``column_name``, and an
    ``is_key`` flag for the player column. Tables with fewer rows are skipped. Only the header rows are laid out.
    """
    if header_rows < 1:
        raise ValueError("a header needs at least one row")
    grids_df = with_grids(pages_df, header_rows).select(
        "page_id", posexplode("grids").alias("table_idx", "grid")
    )
    tables_df = grids_df.filter(size("grid.rows") == header_rows).withColumns(
        {
            "columns": flatten_headers(col("grid"), lit(header_rows)),
            "tall": get_rowspan_runs(col("grid.rows")),
        }
    )

    def add_labels(band: Column) -> Column:
        rows = transform(
            "grid.rows",
            lambda row_runs, row_idx: get_covering_runs(row_runs, col("tall"), row_idx),
        )
        return band.withField(
            "labels", transform(rows, lambda runs: get_cell_text(runs, band["start"]))
        )

    keyed_df = tables_df.withColumn("key", find_key_column(col("columns")))
    bands_df = keyed_df.select(
        "page_id", "table_idx", "key", inline(transform("columns", add_labels))
    )
    return explode_column_range(bands_df, col("start"), col("stop"), "col_idx").select(
        "page_id",
        "table_idx",
        "col_idx",
        "labels",
        col("name").alias("column_name"),
        col("col_idx").eqNullSafe(col("key")).alias("is_key"),
    )


def extract_two_level_headers(pages_df: DataFrame) -> DataFrame:
    """Return the columns of every table, treating its first two rows as the header regardless of their tags."""
    labels = [
        col("labels")[0].alias("upper_label"),
        col("labels")[1].alias("lower_label"),
    ]
    return extract_headers(pages_df, 2).select(
        "page_id", "table_idx", "col_idx", *labels, "column_name", "is_key"
    )


def select_player_table(grids: Column, rules: SiteRules = DEFAULT_RULES) -> Column:
    """Return the first player table as a struct of ``columns``, ``key`` and row ``blocks``, or null if there is none.

    Rows without a player and squad total rows are dropped.
    """

    def select_key_and_columns(table: Column) -> Column:
        key = find_key_column(table["columns"])
        columns = select_player_columns(table["columns"], rules.player_keywords)
        return (
            table.withField("key", key)
            .withField("columns", columns)
            .dropFields("header_rows")
        )

    def drop_non_player_rows(table: Column) -> Column:
        def filter_block(block: Column) -> Column:
            def is_player(row: Column) -> Column:
                return ~get_cell_text(_get_row_runs(row, block), table["key"]).rlike(
                    rules.total_row
                )

            return block.withField("rows", F.filter(block["rows"], is_player))

        return table.withField("blocks", transform(table["blocks"], filter_block))

    candidates = F.filter(
        _structure_tables(grids, rules.squad_header_rows),
        lambda table: _header_contains(table, "Player"),
    )
    squads = transform(
        transform(candidates, select_key_and_columns), drop_non_player_rows
    )
    return get(F.filter(squads, lambda table: row_count(table["blocks"]) > 0), 0)


def explode_squad_rows(squads_df: DataFrame) -> DataFrame:
    """Explode each ``squad`` into one row per player, with ``columns``, ``key``, ``row_idx`` and ``runs``."""

    def append_offset(offsets: Column, block: Column) -> Column:
        return array_append(offsets, element_at(offsets, -1) + size(block["rows"]))

    # Explode the blocks first, so that each row carries only the rowspan runs of its own block.
    row_offsets = aggregate("blocks", array(lit(0)), append_offset)
    blocks_with_offsets = zip_with(
        "blocks",
        row_offsets,
        lambda block, offset: block.withField("earlier_rows", offset),
    )
    blocks_df = (
        squads_df.select("*", "squad.*")
        .drop("squad")
        .select("*", inline_outer(blocks_with_offsets))
        .drop("blocks")
    )
    rows_df = blocks_df.select("*", posexplode("rows").alias("row_idx", "row"))
    runs = get_covering_runs(col("row.runs"), col("tall"), col("row.number"))
    indexed_df = rows_df.withColumns(
        {"row_idx": col("earlier_rows") + col("row_idx"), "runs": runs}
    )
    return indexed_df.drop("earlier_rows", "rows", "row", "tall")


def select_player_columns(columns: Column, keywords: Iterable[str]) -> Column:
    """Return the column bands matching a keyword, each with ``repeat``, the count of earlier columns with the same name."""

    def add_repeat_count(band: Column, index: Column) -> Column:
        same_name_bands = F.filter(
            F.slice(columns, 1, index), lambda earlier: earlier["name"] == band["name"]
        )
        repeat_count = aggregate(
            same_name_bands,
            lit(0),
            lambda total, earlier: total + (earlier["stop"] - earlier["start"]),
        )
        return band.withField("repeat", repeat_count)

    keyword_pattern = "|".join(map(re.escape, keywords))
    return F.filter(
        transform(columns, add_repeat_count),
        lambda band: lower(band["name"]).rlike(keyword_pattern),
    )


def select_fixture_table(grids: Column) -> Column:
    """Return the dated rows of the first fixture table, using the staging column names. The result is never null."""

    def is_fixture_table(table: Column) -> Column:
        return (
            (size(table["blocks"]) > 0)
            & _header_contains(table, "Date")
            & _header_contains(table, "Comp")
        )

    def add_column_indices(table: Column) -> Column:
        def find_column_index(header: Column) -> Column:
            return get(
                F.filter(table["columns"], lambda band: band["name"] == header), 0
            )["start"]

        return table.withField(
            "places",
            transform(lit(list(LISTED_FIXTURE_HEADERS.values())), find_column_index),
        )

    def extract_table_values(table: Column) -> Column:
        def extract_block_values(block: Column) -> Column:
            rows = transform(block["rows"], lambda row: _get_row_runs(row, block))
            return transform(
                rows,
                lambda runs: transform(
                    table["places"], lambda col_idx: cell_value(runs, col_idx)
                ),
            )

        return flatten(transform(table["blocks"], extract_block_values))

    def build_fixture(row: Column) -> Column:
        return struct(
            *(
                row[index].alias(name)
                for index, name in enumerate(LISTED_FIXTURE_HEADERS)
            )
        )

    selected_tables = F.slice(
        F.filter(_structure_tables(grids), is_fixture_table), 1, 1
    )
    fixtures = transform(
        flatten(
            transform(
                transform(selected_tables, add_column_indices), extract_table_values
            )
        ),
        build_fixture,
    )
    return F.filter(fixtures, lambda row: row["match_date"].isNotNull())


def filter_competition(fixtures: Column, league: Column) -> Column:
    """Keep the fixtures whose competition contains the league name, or all fixtures if none has a competition."""
    has_competition = exists(fixtures, lambda row: row["comp"].isNotNull())
    return when(
        has_competition, F.filter(fixtures, lambda row: row["comp"].contains(league))
    ).otherwise(fixtures)
