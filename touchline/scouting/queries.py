"""Entry points that run the scouting queries on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.scouting import benchmarks, gaps, identities, styles
from touchline.sources.model import open_model
from touchline.sources.store import publish_summary
from touchline.sources.tables import read_table


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player counts per season and nation, per season, and overall."""
    return benchmarks.approx_distinct_players(
        read_table(spark, data_dir, "player_rows")
    )


def approx_player_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50, p90 and p99 of player stats for each position and season."""
    return benchmarks.approx_player_quantiles(
        read_table(spark, data_dir, "player_rows")
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each regular player's five nearest neighbours in the same season, across all leagues."""
    return styles.similar_players(read_table(spark, data_dir, "player_rows"))


def cluster_player_styles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster regular players into six styles, writing each cluster's size and mean profile to ``output``."""
    clustered_df, summary_df = styles.cluster_player_styles(
        read_table(spark, data_dir, "player_rows")
    )
    publish_summary("player_styles", summary_df, output)
    return clustered_df


def estimate_missing_xg(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing expected goals, writing the model and baseline test RMSE to ``output``."""
    estimates_df, metrics_df = gaps.estimate_missing_xg(
        read_table(spark, data_dir, "player_rows")
    )
    publish_summary("xg_score", metrics_df, output)
    return estimates_df


def predict_player_position(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict missing positions, writing the model and baseline test accuracy to ``output``."""
    predictions_df, metrics_df = gaps.predict_player_position(
        read_table(spark, data_dir, "player_rows")
    )
    publish_summary("position_score", metrics_df, output)
    return predictions_df


def resolve_player_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a person ID to every staged player row and stored squad entry."""
    return identities.resolve_player_identities(
        read_table(spark, data_dir, "player_rows"), open_model(spark, data_dir)
    )
