"""Column expressions for match results: staging codes, stored labels and league points."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, when

# Result codes used in fixture lists, and the corresponding labels stored in the data model.
RESULT_CODES = ("W", "D", "L")
WIN, DRAW, LOSS = LABELS = ("Victoire", "Nul", "Défaite")

POINTS_FOR_WIN = 3


def _map_result_code(code: Column, win: str, draw: str, loss: str) -> Column:
    return when(code == "W", win).when(code == "D", draw).when(code == "L", loss)


def result_label(code: Column) -> Column:
    """Map a team's result code to its label, or null if the code is unknown."""
    return _map_result_code(code, WIN, DRAW, LOSS)


def opponent_result_label(code: Column) -> Column:
    return _map_result_code(code, LOSS, DRAW, WIN)


def codes_agree(home_code: Column, away_code: Column) -> Column:
    """Check whether the home and away codes describe the same outcome. Never returns null."""
    return coalesce(
        result_label(home_code) == opponent_result_label(away_code), lit(False)
    )


def score_label(scored: Column, conceded: Column) -> Column:
    return (
        when(scored > conceded, WIN)
        .when(scored == conceded, DRAW)
        .when(scored < conceded, LOSS)
    )


def points(label: Column) -> Column:
    return when(label == WIN, POINTS_FOR_WIN).when(label == DRAW, 1).otherwise(0)


def record(label: Column) -> list[Column]:
    """Return aggregate expressions for wins, draws, losses and points over a column of result labels."""
    return [
        count_if(label == WIN).alias("victoires"),
        count_if(label == DRAW).alias("nuls"),
        count_if(label == LOSS).alias("defaites"),
        F.sum(points(label)).alias("points"),
    ]
