"""Similarity search and clustering of regular players by goals, assists and yellow cards per 90 minutes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from touchline.analyses.staged import per_90, get_regular_players
from touchline.operators.learning import fit_clusters
from touchline.operators.neighbours import nearest_neighbours
from touchline.runtime import materialize

PROFILE_FEATURES = {"gls_90": "gls", "ast_90": "ast", "crdy_90": "crdy"}


def build_player_profiles(player_rows: DataFrame) -> DataFrame:
    """Return the ``row_id``, season and per-90 features of each regular player."""
    rates = [
        per_90(col(stat_col)).alias(name) for name, stat_col in PROFILE_FEATURES.items()
    ]
    return get_regular_players(player_rows).select("row_id", "season", *rates)


def similar_players(player_rows: DataFrame, count: int = 5) -> DataFrame:
    """Find each regular player's exact nearest neighbours among that season's other regulars, in any league."""
    neighbours_df = nearest_neighbours(
        build_player_profiles(player_rows),
        "row_id",
        "season",
        list(PROFILE_FEATURES),
        count,
    )
    return neighbours_df.withColumnRenamed("neighbour", "similar_row_id")


def cluster_player_styles(
    player_rows: DataFrame, num_clusters: int = 6
) -> tuple[DataFrame, DataFrame]:
    """Return each regular player's profile and ``style`` cluster, plus each cluster's size and mean profile."""
    profiles_df = materialize(build_player_profiles(player_rows).drop("season"))
    clustered_df = profiles_df.withColumn(
        "style", fit_clusters(profiles_df, list(PROFILE_FEATURES), num_clusters)
    )
    summary_df = clustered_df.groupBy("style").agg(
        F.count("*").alias("players"),
        *(avg(name).alias(name) for name in PROFILE_FEATURES)
    )
    return clustered_df, summary_df
