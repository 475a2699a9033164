"""Player career and transfer reports across all stored seasons.

The model has one row per squad entry and no person key, so players are identified by name and
nationality. Use ``touchline.scouting.identities`` to disambiguate players who share a name.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag

from touchline.functions.values import coalesce_zero
from touchline.sources.model import Model

PLAYER_IDENTITY_COLUMNS = ("nomjoueur", "nationalite")


def get_squad_entries(model: Model) -> DataFrame:
    """Return players with a non-null name, joined to their team name and season label."""
    seasons = model["saison"].withColumnRenamed("id_saison", "idsaison")
    teams = (
        model["equipe"]
        .join(seasons, "idsaison")
        .select(col("idequipe").alias("id_equipe"), "nomequipe", "annee")
    )
    return (
        model["joueur"]
        .filter(col("nomjoueur").isNotNull())
        .join(teams.dropna(), "id_equipe")
    )


def player_careers(model: Model) -> DataFrame:
    """Compute career totals, deduplicating to the latest squad entry per player, season and team."""
    latest_entries = (
        get_squad_entries(model)
        .groupBy(*PLAYER_IDENTITY_COLUMNS, "annee", "nomequipe")
        .agg(F.max("idjoueur").alias("idjoueur"))
    )
    stats_by_entry = model["statistiquejoueur"].groupBy("idjoueur")
    entry_totals = stats_by_entry.agg(
        F.sum("buts").alias("goals"), F.sum("nbmatchesplayed").alias("appearances")
    )
    by_player = latest_entries.join(entry_totals, "idjoueur", "left").groupBy(
        *PLAYER_IDENTITY_COLUMNS
    )
    return by_player.agg(
        count_distinct("annee").alias("seasons"),
        count_distinct("nomequipe").alias("clubs"),
        F.min("annee").alias("first_season"),
        F.max("annee").alias("last_season"),
        F.sum(coalesce_zero("goals")).alias("goals"),
        F.sum(coalesce_zero("appearances")).alias("appearances"),
    )


def player_moves(model: Model) -> DataFrame:
    """Count player transfers by arrival season, origin club and destination club.

    Seasons in which a player has multiple clubs are skipped because the transfer order is ambiguous.
    The window input has one row per player and season, so the season count bounds its partition size.
    """
    by_player_season = get_squad_entries(model).groupBy(
        *PLAYER_IDENTITY_COLUMNS, "annee"
    )
    player_seasons = by_player_season.agg(
        F.min("nomequipe").alias("to_team"), F.max("nomequipe").alias("other_team")
    )
    single_club_seasons = player_seasons.filter(col("to_team") == col("other_team"))
    with_previous_team = single_club_seasons.withColumn(
        "from_team",
        lag("to_team").over(
            Window.partitionBy(*PLAYER_IDENTITY_COLUMNS).orderBy("annee")
        ),
    )
    transfers = with_previous_team.filter(col("from_team") != col("to_team"))
    return transfers.groupBy("annee", "from_team", "to_team").agg(
        count("*").alias("players")
    )
