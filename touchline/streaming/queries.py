"""Entry points that backfill each streaming job by replaying a full source table in micro-batches.

Each job writes to ``output``, by default a new directory under ``spark.checkpoint.dir``, and returns
a result read from its output tables once the backfill completes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from touchline.runtime import new_scratch_path
from touchline.sources.schemas import SQUAD
from touchline.sources.store import Store
from touchline.streaming import intake, monitoring, results
from touchline.streaming.plumbing import run_available_now, replay_table

StreamingJob = Callable[[DataFrame, str], DataStreamWriter]


def _backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: StreamingJob,
    output: str | None,
) -> str:
    location = output or new_scratch_path(spark, "stream")
    run_available_now(
        job(replay_table(spark, data_dir, table, f"{location}/arrivals"), location)
    )
    return location


def stream_page_extraction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract fixtures from team pages and summarize each page's latest fetch that contains fixtures."""
    location = _backfill(
        spark, data_dir, "site_pages", intake.extract_fetched_pages, output
    )
    return intake.page_summary(Store(spark, location))


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each delivered file once and return ingestion counts per league, season and kind."""
    location = _backfill(spark, data_dir, "staging_files", intake.ingest_files, output)
    return intake.intake_summary(Store(spark, location))


def stream_standings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the current standings for every league season, with corrections applied."""
    location = _backfill(
        spark, data_dir, "fixture_rows", results.keep_standings, output
    )
    return Store(spark, location).read("standings")


def stream_new_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a feed containing each played match exactly once."""
    location = _backfill(
        spark, data_dir, "fixture_rows", results.publish_new_results, output
    )
    return Store(spark, location).read("new_results")


def stream_mirror_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pair each match's home and away rows scraped at most ten minutes apart and flag whether their results agree."""
    location = _backfill(
        spark, data_dir, "fixture_rows", results.pair_mirrored_lines, output
    )
    return Store(spark, location).read("mirror_pairs")


def stream_scrape_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily counts of scraped fixture rows and missing values per league."""
    location = _backfill(
        spark, data_dir, "fixture_rows", monitoring.monitor_scrape_quality, output
    )
    return Store(spark, location).read("scrape_quality")


def stream_crawl_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each league's crawl sessions, split on inactivity gaps longer than one minute."""
    location = _backfill(
        spark, data_dir, "site_pages", monitoring.monitor_crawl, output
    )
    return monitoring.crawl_sessions(Store(spark, location))


def stream_team_top_scorers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top scorers in each team's latest squad snapshot."""
    location = _backfill(
        spark, data_dir, "player_rows", results.keep_team_top_scorers, output
    )
    return (
        Store(spark, location)
        .read("best_scorers")
        .select("row_id", *SQUAD, "player", "max_buts")
    )
