"""Divisions inferred as connected components of the match graph, since the data has no division column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from touchline.operators.components import connected_components
from touchline.operators.groups import join_null_safe
from touchline.runtime import materialize
from touchline.sources.model import Model


def league_divisions(model: Model) -> DataFrame:
    """Return each team's division, identified by its lowest team key, with the division's team and match counts."""
    teams = model["equipe"].select("idequipe")
    pairings = (
        model["rencontre"]
        .groupBy("idteamhome", "idteam__away")
        .count()
        .toDF("node", "visitor", "matches")
    )
    valid_pairings = pairings.join(teams.toDF("node"), "node", "left_semi").join(
        teams.toDF("visitor"), "visitor", "left_semi"
    )
    # Add self-loops so that a team with no matches forms its own division.
    edges = materialize(
        valid_pairings.unionByName(
            teams.selectExpr("idequipe AS node", "idequipe AS visitor", "0 AS matches")
        )
    )
    home_counts = edges.groupBy("node").agg(F.sum("matches").alias("hosted"))
    components = connected_components(edges.select("node", "visitor"))
    by_division = components.join(home_counts, "node").groupBy("component")
    division_stats = by_division.agg(
        F.min("node").alias("division_id"),
        count("*").alias("teams"),
        F.sum("hosted").alias("matches"),
    )
    team_divisions = join_null_safe(components, division_stats, ["component"])
    return team_divisions.selectExpr(
        "node AS idequipe", "division_id", "teams", "matches"
    )
