"""Impute expected goals and positions that are missing from the source data.

Each model is trained on earlier seasons and evaluated on the latest. It returns predictions
for the ``test`` and ``missing`` subsets, along with its evaluation metric and a baseline's.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    get,
    greatest,
    lit,
    log1p,
    mode,
    sqrt,
    substring_index,
    when,
)

from touchline.functions.values import to_number
from touchline.loading.cleaning import get_latest_players
from touchline.operators.learning import fit_classifier, fit_regression
from touchline.runtime import materialize

POSITIONS = ("GK", "DF", "MF", "FW")


def main_position(pos: Column) -> Column:
    """Return the first listed position, or null if it is not in ``POSITIONS``."""
    first_position = substring_index(pos, ",", 1)
    return when(first_position.isin(*POSITIONS), first_position)


def _build_examples(player_rows: DataFrame, label_col: str) -> DataFrame:
    """Return the latest numeric stats of players with minutes played, each assigned to a ``subset``."""
    stat_columns = [
        to_number(name).alias(name) for name in ("mins", "gls", "ast", "crdy", "xg")
    ]
    position = main_position(col("pos")).alias("main_position")
    typed_df = get_latest_players(player_rows).select(
        "row_id", "season", position, *stat_columns
    )
    active_df = materialize(typed_df.filter(col("mins") > 0))
    latest_season = active_df.agg(F.max("season")).first()[0]
    subset = (
        when(col(label_col).isNull(), "missing")
        .when(col("season") == lit(latest_season), "test")
        .otherwise("train")
    )
    return active_df.withColumn("subset", subset)


def _non_negative_count(value: Column) -> Column:
    """Replace null or negative counts with 0."""
    return greatest(value, lit(0))


def estimate_missing_xg(player_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Estimate expected goals by regression on goals, assists and playing time, with position interactions."""
    goals = _non_negative_count(col("gls"))
    games = _non_negative_count(col("mins") / 90)
    features = {
        "goals": goals,
        "assists": _non_negative_count(col("ast")),
        "games": games,
        "blend": sqrt(goals * games),
        "games_without_goal_count": when(col("gls").isNull(), games).otherwise(0),
    }
    for position in POSITIONS:
        indicator = col("main_position").eqNullSafe(position).cast("int")
        features |= {
            f"goals_{position}": goals * indicator,
            f"games_{position}": games * indicator,
        }
    examples_df = _build_examples(player_rows, "xg").withColumns(
        {**features, "target": _non_negative_count(col("xg"))}
    )
    train_df = examples_df.filter(col("subset") == "train")
    estimate = greatest(fit_regression(train_df, list(features), "target"), lit(0.0))
    estimates_df = examples_df.filter(col("subset") != "train").select(
        "row_id", "subset", "xg", estimate.alias("xg_estimate")
    )

    test_df = estimates_df.filter(col("subset") == "test").withColumn(
        "mean", train_df.agg(avg("xg")).scalar()
    )
    predictions_by_metric = {"rmse": col("xg_estimate"), "baseline_rmse": col("mean")}
    metrics = [
        sqrt(avg((pred - col("xg")) ** 2)).alias(name)
        for name, pred in predictions_by_metric.items()
    ]
    return estimates_df, test_df.agg(count("*").alias("test_rows"), *metrics)


def predict_player_position(player_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predict the main position from goal, assist, yellow card and expected goal rates."""
    games = _non_negative_count(col("mins") / 90)
    features = {
        "experience": log1p(games),
        "has_xg": col("xg").isNotNull().cast("double"),
    }
    for name in ("gls", "ast", "crdy", "xg"):
        rate = log1p(_non_negative_count(col(name)) / (games + 1))
        features |= {f"{name}_rate": rate, f"{name}_root": sqrt(rate)}
    examples_df = _build_examples(player_rows, "main_position").withColumns(features)
    train_df = examples_df.filter(col("subset") == "train")
    class_scores = array(
        *fit_classifier(train_df, list(features), "main_position", POSITIONS)
    )
    predicted_position = get(
        lit(list(POSITIONS)),
        (array_position("chances", array_max("chances")) - 1).cast("int"),
    )
    scored_df = examples_df.filter(col("subset") != "train").withColumn(
        "chances", class_scores
    )
    predictions_df = scored_df.select(
        "row_id", "subset", "main_position", predicted_position.alias("predicted")
    )

    majority_class = train_df.agg(mode("main_position", deterministic=True)).scalar()
    test_df = predictions_df.filter(col("subset") == "test").withColumn(
        "commonest", majority_class
    )
    predictions_by_metric = {
        "accuracy": col("predicted"),
        "baseline_accuracy": col("commonest"),
    }
    metrics = [
        avg((pred == col("main_position")).cast("int")).alias(name)
        for name, pred in predictions_by_metric.items()
    ]
    return predictions_df, test_df.agg(count("*").alias("test_rows"), *metrics)
