"""Team ratings adjusted for strength of schedule and independent of game order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    lit,
    substring_index,
    when,
)

from touchline.analyses.matches import scored_games
from touchline.operators.groups import explode_variants, sum_by_keys
from touchline.ratings.paired_fit import fit_strengths
from touchline.runtime import materialize
from touchline.sources.model import Model

# L2 penalty: the goal model's log-likelihood is reduced by this times the sum of squared parameters.
GOAL_MODEL_PENALTY = 5


def _aggregate_team_pairs(model: Model) -> DataFrame:
    """Aggregate games per (home, away) pair so that repeat fixtures add no rows to the fit."""
    pairs = scored_games(model).groupBy(
        col("idteamhome").alias("home"), col("idteam__away").alias("away")
    )
    has_valid_score = (col("home_goals") >= 0) & (col("away_goals") >= 0)
    return pairs.agg(
        count("*").alias("games"),
        count_if(col("home_goals") > col("away_goals")).alias("home_wins"),
        count_if(col("home_goals") < col("away_goals")).alias("away_wins"),
        count_if(has_valid_score).alias("countable_games"),
        *(
            F.sum(when(has_valid_score, col(name))).alias(name)
            for name in ("home_goals", "away_goals")
        ),
    )


def schedule_adjusted_ratings(model: Model) -> DataFrame:
    """Compute Colley ratings, which adjust wins and losses for opponent strength and average 0.5.

    Colley's equations are equivalent to a least-squares fit with a ridge penalty of 2, where each
    win is an observed rating difference of 0.5 between winner and loser.
    """
    pairings = materialize(
        _aggregate_team_pairs(model).select(
            "home", "away", "games", "home_wins", "away_wins"
        )
    )
    margins = pairings.select(
        "home", "away", "games", (col("home_wins") - col("away_wins")) / 2
    )
    strengths = fit_strengths(
        margins.toDF("a", "b", "weight", "observed"),
        ridge=2.0,
        poisson=False,
        tolerance=1e-10,
    )
    records = sum_by_keys(
        ["idequipe"],
        pairings.selectExpr(
            "home AS idequipe", "games", "home_wins AS wins", "away_wins AS losses"
        ),
        pairings.selectExpr(
            "away AS idequipe", "games", "away_wins AS wins", "home_wins AS losses"
        ),
    )
    return records.join(
        strengths.selectExpr("node AS idequipe", "0.5D + x AS rating"), "idequipe"
    )


def team_goal_model(model: Model) -> DataFrame:
    """Fit each team's ``attack`` and ``defence`` as factors centred on 1; higher is stronger.

    A side's goals are Poisson distributed, with a rate equal to the overall home or away mean times
    its attack, divided by the opponent's defence. Games with negative goals are excluded.
    """
    pair_totals = _aggregate_team_pairs(model).selectExpr(
        "home", "away", "countable_games AS games", "home_goals", "away_goals"
    )
    pairings = materialize(pair_totals.filter(col("games") > 0))
    mean_goals = pairings.agg(
        *(
            (F.sum(f"{side}_goals") / F.sum("games")).alias(side)
            for side in ("home", "away")
        )
    ).first()
    sides = (
        {
            "a": concat_ws(":", lit("attack"), side),
            "b": concat_ws(":", lit("defence"), opponent),
            "weight": col("games") * (mean_goals[side] or 0.0),
            "observed": col(f"{side}_goals"),
        }
        for side, opponent in (("home", "away"), ("away", "home"))
    )
    comparisons = pairings.select(explode_variants(*sides))
    fitted = fit_strengths(
        comparisons, ridge=2.0 * GOAL_MODEL_PENALTY, poisson=True, tolerance=1e-6
    )
    factors = fitted.select(
        substring_index("node", ":", -1).cast("long").alias("idequipe"),
        *(
            when(col("node").startswith(role), exp("x")).alias(role)
            for role in ("attack", "defence")
        ),
    )
    games = pairings.select(explode(array("home", "away")).alias("idequipe"), "games")
    return sum_by_keys(["idequipe"], games, factors)
