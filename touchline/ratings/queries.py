"""Query entry points that run the ratings and forecasts on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.loading.cleaning import clean_matches
from touchline.ratings import divisions, elo, forecasts, strengths, title_race
from touchline.sources.model import open_model
from touchline.sources.store import publish_summary
from touchline.sources.tables import read_table


def league_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each team's division from the match graph."""
    return divisions.league_divisions(open_model(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's Elo rating after all stored matches."""
    return elo.elo_ratings(open_model(spark, data_dir))


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Colley rating, which gives more credit for wins over strong opponents."""
    return strengths.schedule_adjusted_ratings(open_model(spark, data_dir))


def team_goal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each team's attack and defence factors in a Poisson goal model."""
    return strengths.team_goal_model(open_model(spark, data_dir))


def predict_match_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the latest season's home win/draw/loss probabilities. Write model and baseline log loss to ``output``."""
    predictions, metrics = forecasts.predict_match_results(
        clean_matches(read_table(spark, data_dir, "fixture_rows"))
    )
    publish_summary("forecast_score", metrics, output)
    return predictions


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed outcome frequencies."""
    predictions, _ = forecasts.predict_match_results(
        clean_matches(read_table(spark, data_dir, "fixture_rows"))
    )
    return forecasts.compute_calibration(predictions)


def title_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scrape's standings, with every team's expected final points and probability of finishing first."""
    return title_race.title_chances(read_table(spark, data_dir, "fixture_rows"))
