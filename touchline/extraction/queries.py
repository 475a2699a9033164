"""Extraction queries over the ``site_pages`` table of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.extraction import links, tables, visits
from touchline.sources.tables import read_pages, read_table


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL and text of every link on every fetched page."""
    return links.extract_links(read_pages(spark, data_dir))


def team_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each league page's team links, flagging which are followed and which are only aliases."""
    return links.team_links(read_table(spark, data_dir, "site_pages"))


def scraped_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest alias list entries from links that point to the same team page with different text."""
    return links.scraped_aliases(read_table(spark, data_dir, "site_pages"))


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the URLs of missing, blocked or incomplete team pages for the crawler to retry."""
    return visits.pages_to_refetch(visits.parse_team_pages(read_pages(spark, data_dir)))


def extract_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the non-empty cells of every table on every fetched page."""
    return tables.extract_table_cells(
        read_pages(spark, data_dir).select("page_id", "html")
    )


def extract_two_level_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the columns of every table using a two-row header, and flag the player column."""
    return tables.extract_two_level_headers(
        read_pages(spark, data_dir).select("page_id", "html")
    )


def extract_two_level_cells(
    spark: SparkSession, data_dir: str, header_rows: int = 2
) -> DataFrame:
    """Extract every table's non-empty cells, treating its first two rows as the header regardless of their tags."""
    return tables.extract_table_cells(
        read_pages(spark, data_dir).select("page_id", "html"), header_rows
    )


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every table's rows, columns and non-empty cells to find the pages that would dominate an extraction."""
    return tables.table_sizes(read_pages(spark, data_dir).select("page_id", "html"))
