"""Reports on each team's results in date order: recent form and streaks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from touchline.functions.results import POINTS_FOR_WIN, points
from touchline.functions.values import coalesce_zero
from touchline.operators.groups import explode_variants
from touchline.operators.ordering import OrderedGroups, apply_to_ordered_groups
from touchline.sources.model import Model

_MATCH_ORDER_COLUMNS = ("date_match", "idresultat")


def _transform_team_results(
    model: Model,
    goals_column: str,
    transform: Callable[[DataFrame, OrderedGroups], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each team's dated results, which include points and ``goals_column``."""
    results = model["resultatmatch"].filter(col("idequipe").isNotNull())
    match_dates = (
        model["rencontre"]
        .select(col("idmatch_").alias("idmatch"), "date_match")
        .dropna()
    )
    dated_results = results.join(match_dates, "idmatch").withColumn(
        "points", points(col("resultat"))
    )
    team_results = dated_results.select(
        "idresultat", "idequipe", "date_match", "points", goals_column
    )
    return apply_to_ordered_groups(
        team_results, ["idequipe"], transform, sized_by=results
    )


def team_form(model: Model, games: int = 5) -> DataFrame:
    """Compute each team's pre-match form: points and goals over the previous ``games`` matches, and rest days."""

    def build_form_columns(team_window: WindowSpec) -> dict[str, Column]:
        trailing_window = team_window.rowsBetween(-games, -1)
        return {
            "form_games": count("*").over(trailing_window),
            "form_points": coalesce_zero(F.sum("points").over(trailing_window)),
            "form_goals": coalesce_zero(F.sum("butsmarques").over(trailing_window)),
            "rest_days": datediff("date_match", lag("date_match").over(team_window)),
        }

    with_form = _transform_team_results(
        model,
        "butsmarques",
        lambda df, team_groups: team_groups.slide(
            df, _MATCH_ORDER_COLUMNS, games, build_form_columns
        ),
    )
    return with_form.drop("points", "butsmarques")


def longest_streaks(model: Model) -> DataFrame:
    """Return each team's longest winning, unbeaten and clean-sheet streaks, with the winning streak's dates.

    Uses the gaps-and-islands technique: the difference between a game's overall row number and its
    row number among games meeting the condition is constant within a streak, so it identifies the streak.
    """
    conditions = {
        "wins": col("points") == POINTS_FOR_WIN,
        "unbeaten": col("points") > 0,
        "clean_sheets": col("butsconcedes") == 0,
    }

    def find_streaks(results: DataFrame, team_groups: OrderedGroups) -> DataFrame:
        streak_variants = explode_variants(
            *(
                {"streak": lit(name), "holds": condition}
                for name, condition in conditions.items()
            )
        )
        games = team_groups.number(results, _MATCH_ORDER_COLUMNS, "game_no").select(
            "idequipe", "date_match", "game_no", streak_variants
        )
        # Always keep the first game so that teams with no streaks still appear in the output.
        streak_games = games.filter(col("holds") | (col("game_no") == 1))
        numbered_games = team_groups.split_by("streak", "holds").number(
            streak_games, ["game_no"], "alike_no"
        )
        return numbered_games.groupBy(
            "idequipe",
            "streak",
            "holds",
            (col("game_no") - col("alike_no")).alias("run"),
        ).agg(
            count_if("holds").alias("length"),
            F.min("date_match").alias("first"),
            F.max("date_match").alias("last"),
        )

    win_streak_sort_key = when(
        (col("streak") == "wins") & col("holds"), struct("length", -col("run"))
    )
    by_team = _transform_team_results(model, "butsconcedes", find_streaks).groupBy(
        "idequipe"
    )
    return by_team.agg(
        *(
            F.max(when(col("streak") == name, col("length"))).alias(f"longest_{name}")
            for name in conditions
        ),
        max_by("first", win_streak_sort_key).alias("wins_from"),
        max_by("last", win_streak_sort_key).alias("wins_to"),
    )
