"""Entry points that run data quality profiles and checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.loading.date_layouts import discover_layouts, infer_layouts
from touchline.operators.groups import union_by_name
from touchline.quality import dates, integrity, profiles, reconciliation
from touchline.sources.model import open_model
from touchline.sources.staged_files import (
    map_to_staged_columns,
    deduplicate_files,
    parse_records,
    rejected_records,
)
from touchline.sources.tables import read_deliveries, read_table


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the two staging tables."""
    return profiles.null_profile(
        {
            name: read_table(spark, data_dir, name)
            for name in ("fixture_rows", "player_rows")
        }
    )


def file_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and completeness of each column in the delivered files."""
    return profiles.file_column_profile(
        deduplicate_files(read_deliveries(spark, data_dir))
    )


def files_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered files whose header is missing a required column."""
    return profiles.missing_columns(deduplicate_files(read_deliveries(spark, data_dir)))


def rejected_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that do not match their file's header, with the raw text to report to the supplier."""
    return rejected_records(
        parse_records(deduplicate_files(read_deliveries(spark, data_dir)))
    )


def file_date_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered match file's date format, with the number of matching dates and whether it is ambiguous."""
    files = read_deliveries(spark, data_dir).filter("kind = 'matches'")
    source_cols = ["file_id", "league", "season"]
    records = map_to_staged_columns(parse_records(deduplicate_files(files)), "matches")
    return infer_layouts(
        union_by_name([records, files.select(*source_cols)]), source_cols
    )


def scrape_date_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each scrape's date format and resulting date range without a predefined list of formats."""
    return discover_layouts(read_table(spark, data_dir, "fixture_rows"), ["scrape_id"])


def stray_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged dates that do not match their scrape's date format, with proposed corrections."""
    return dates.stray_dates(read_table(spark, data_dir, "fixture_rows"), ["scrape_id"])


def frequent_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player names that are too frequent to use as identifiers."""
    return profiles.frequent_player_names(read_table(spark, data_dir, "player_rows"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the model's five main tables."""
    return integrity.table_row_counts(open_model(spark, data_dir))


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each key and result label constraint in the model."""
    return integrity.check_integrity(open_model(spark, data_dir))


def check_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches that do not have exactly two valid, mirrored result rows."""
    return integrity.check_match_results(open_model(spark, data_dir))


def mirror_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two clubs' records of each staged match."""
    return reconciliation.mirror_reconciliation(
        read_table(spark, data_dir, "fixture_rows")
    )


def squad_goal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sum of player goals with each team's total."""
    return reconciliation.squad_goal_reconciliation(open_model(spark, data_dir))


def shrunken_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams that would lose previously scraped matches if the latest scrape were loaded."""
    return reconciliation.shrunken_scrapes(read_table(spark, data_dir, "fixture_rows"))


def fixture_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fixture's history of postponements and corrections across successive scrapes."""
    return reconciliation.fixture_change_history(
        read_table(spark, data_dir, "fixture_rows")
    )
