"""Extract fetched pages into the two CSV staging tables, and read those tables back for loading.

Every staged row has lineage columns: ``League``, ``Season`` and ``Team`` come from the followed
link, and ``Source``, ``Link`` and ``Row`` identify its league page, link and table row.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    coalesce,
    col,
    count,
    lit,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from touchline.extraction.rules import DEFAULT_RULES, SiteRules
from touchline.extraction.tables import (
    LISTED_FIXTURE_HEADERS,
    cell_value,
    explode_squad_rows,
)
from touchline.extraction.visits import (
    LINK_KEY_COLUMNS,
    extraction_report,
    extraction_totals,
    explode_fixtures,
    explode_player_cells,
    parse_team_pages,
)
from touchline.runtime import run_concurrently, materialize, short_lived_tables
from touchline.sources.csv_output import CsvStore
from touchline.sources.schemas import HEADERS_BY_KIND, TEXT, Headers
from touchline.sources.staged_files import MISSING_VALUES
from touchline.sources.store import Store
from touchline.sources.tables import empty_frame, require_columns

log = logging.getLogger(__name__)

_LINEAGE_HEADERS = {
    "team": "Team",
    "league": "League",
    "season": "Season",
    "page_id": "Source",
    "link_pos": "Link",
    "row_idx": "Row",
}


def scrape_to_staging(
    pages: DataFrame, location: str, rules: SiteRules = DEFAULT_RULES
) -> Store:
    """Stage the squads and fixtures of all linked teams at ``location`` and return the report store under it."""
    spark = pages.sparkSession
    outputs = {
        write_staging: CsvStore(spark, location),
        write_report: Store(spark, f"{location}/reports"),
    }
    with short_lived_tables(spark):
        visits = materialize(parse_team_pages(pages, rules))
        run_concurrently(spark, lambda write: write(visits, outputs[write]), outputs)
    return outputs[write_report]


def write_staging(
    visits: DataFrame, staging: CsvStore, kinds: Collection[str] = HEADERS_BY_KIND
) -> None:
    """Overwrite the ``matches`` and ``players`` staging tables from the materialized ``visits``.

    Empty columns are dropped. A table with no rows is not written, so a failed crawl
    leaves the previous file in place.
    """
    builders = {"matches": _build_fixture_rows, "players": _build_player_rows}
    dfs = run_concurrently(staging.spark, lambda kind: builders[kind](visits), kinds)
    non_empty_tables = {kind: df for kind, df in zip(kinds, dfs) if df is not None}
    if non_empty_tables:
        staging.commit(replace=non_empty_tables)
    for kind in set(kinds) - set(non_empty_tables):
        log.warning("found no %s to stage at %s", kind, staging.location)


def write_report(visits: DataFrame, reports: Store) -> None:
    """Write the ``extraction_report`` (including page errors) and ``extraction_totals`` tables."""
    report = materialize(extraction_report(visits))
    reports.commit(
        replace={
            "extraction_report": report,
            "extraction_totals": extraction_totals(report),
        }
    )


def read_staging(
    staging: CsvStore,
    kind: str,
    headers: Headers = HEADERS_BY_KIND,
    as_scraped: bool = False,
) -> DataFrame:
    """Read a staging table with headers mapped to column names, including ``page_id``, ``link_pos`` and ``row_idx``.

    Columns not found on any page are omitted. Headers and null markers are handled as in any delivered file.
    With ``as_scraped``, null markers such as ``NA`` are preserved, and ``Age_Age`` (the flattened name
    of a header cell that spans both header rows) is treated as ``Age``.
    """
    if kind in staging:
        raw_df = staging.read(kind)
    else:
        labels = {*_LINEAGE_HEADERS.values(), *headers[kind].values()}
        raw_df = empty_frame(
            staging.spark, StructType([StructField(label, TEXT) for label in labels])
        )
    header = raw_df.columns
    require_columns(raw_df, _LINEAGE_HEADERS.values())

    def resolve_column(label: str) -> Column | None:
        names = [label, f"{label}_{label}"] if as_scraped else [label]
        positional_cols = [f"_{header.index(name)}" for name in names if name in header]
        return coalesce(*positional_cols) if positional_cols else None

    # Lineage values are never null, so read empty fields as empty strings.
    columns = {
        name: coalesce(resolve_column(label), lit(""))
        for name, label in _LINEAGE_HEADERS.items()
    }
    for name, label in headers[kind].items():
        if name not in _LINEAGE_HEADERS and (cell := resolve_column(label)) is not None:
            columns[name] = (
                cell if as_scraped else when(~cell.isin(*MISSING_VALUES), cell)
            )
    positional_df = raw_df.toDF(*(f"_{index}" for index in range(len(header))))
    renamed_df = positional_df.select(
        *(value.alias(name) for name, value in columns.items())
    )
    return renamed_df.withColumns(
        {name: col(name).try_cast("long") for name in (*LINK_KEY_COLUMNS, "row_idx")}
    )


def _lineage_columns() -> list[Column]:
    return [col(name).alias(label) for name, label in _LINEAGE_HEADERS.items()]


def _build_fixture_rows(visits: DataFrame) -> DataFrame | None:
    fixtures = explode_fixtures(visits)
    non_null_counts = fixtures.agg(
        *(count(name).alias(name) for name in LISTED_FIXTURE_HEADERS)
    ).first()
    columns = [
        col(name).alias(label)
        for name, label in LISTED_FIXTURE_HEADERS.items()
        if non_null_counts[name]
    ]
    return fixtures.select(*columns, *_lineage_columns()) if columns else None


def _build_player_rows(visits: DataFrame) -> DataFrame | None:
    """Build one row per player with the union of all pages' columns, suffixing duplicate names with ``.1``, ``.2``, etc."""
    cells_by_column = explode_player_cells(visits).groupBy(
        col("column_name").alias("name"), "repeat"
    )
    header = cells_by_column.agg(F.min("index").alias("leftmost")).collect()
    if not header:
        return None
    header.sort(key=lambda column: (column.leftmost, column.name, column.repeat))

    def find_column_index(name: Column, occurrence: Column) -> Column:
        def find_index_in_span(span: Column) -> Column:
            offset = occurrence - span["repeat"]
            in_span = (
                (span["name"] == name)
                & (offset >= 0)
                & (offset < span["stop"] - span["start"])
            )
            return when(in_span, span["start"] + offset)

        return when(
            array_contains("page_names", name),
            array_max(transform("squad.columns", find_index_in_span)),
        )

    # Resolve column indexes once per page, so each row only looks up the columns present on its page.
    header_arrays = [
        lit([column[field] for column in header]) for field in ("name", "repeat")
    ]
    with_names = visits.withColumn("page_names", array_distinct("squad.columns.name"))
    with_indexes = with_names.select(
        "*", zip_with(*header_arrays, find_column_index).alias("places")
    )
    values = transform(
        "places", lambda index: when(index.isNotNull(), cell_value(col("runs"), index))
    )
    labels = [
        f"{name}.{occurrence}" if occurrence else name for name, occurrence, _ in header
    ]
    players = explode_squad_rows(with_indexes).withColumn("values", values)
    return players.select(
        *(col("values")[index].alias(label) for index, label in enumerate(labels)),
        *_lineage_columns(),
    )
