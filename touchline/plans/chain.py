"""End-to-end pipeline: stage fetched pages as CSV, load the model and export the standings."""

from pyspark.sql import DataFrame

from touchline.analyses.league_tables import standings_by_season
from touchline.extraction.rules import DEFAULT_RULES, SiteRules
from touchline.plans.file_load import load_staging
from touchline.plans.scrape import scrape_to_staging
from touchline.sources.csv_output import CsvStore
from touchline.sources.model import read_stored_model


def run_standings_pipeline(
    pages: DataFrame, output_dir: str, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Run all stages, writing to ``staging``, ``model`` and ``exports`` under ``output_dir``.

    Each stage reads the previous stage's output and commits its own tables atomically, so
    rerunning after an interruption at any point produces the same outputs. Returns the standings.
    """
    spark = pages.sparkSession
    scrape_to_staging(pages, f"{output_dir}/staging", rules)
    store = load_staging(
        CsvStore(spark, f"{output_dir}/staging"), f"{output_dir}/model", as_scraped=True
    )
    standings = standings_by_season(read_stored_model(store))
    CsvStore(spark, f"{output_dir}/exports").commit(replace={"standings": standings})
    return standings
