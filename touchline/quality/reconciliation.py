"""Reconciliation checks for data that is reported twice: by two clubs, two tables or two scrapes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from touchline.functions.results import codes_agree
from touchline.functions.values import to_integer
from touchline.loading.cleaning import (
    home_and_away_team,
    is_home,
    validate_fixtures,
    get_valid_fixtures,
)
from touchline.operators.groups import first_per_group
from touchline.operators.ordering import OrderedGroups, apply_to_ordered_groups
from touchline.sources.model import Model
from touchline.sources.schemas import LEAGUE_SEASON, SQUAD


def mirror_reconciliation(fixture_rows: DataFrame) -> DataFrame:
    """Compare the first valid home and away rows of each game. The load drops ``away_only`` games."""
    valid_rows = get_valid_fixtures(fixture_rows).filter(
        col("venue").isin("Home", "Away")
    )

    def first_row_where(condition: Column) -> Column:
        return F.min(when(condition, struct("row_id", "gf", "ga", "result")))

    by_game = valid_rows.groupBy(*LEAGUE_SEASON, "match_date", *home_and_away_team())
    paired = by_game.agg(
        first_row_where(is_home()).alias("home"),
        first_row_where(~is_home()).alias("away"),
    )
    status = (
        when(col("away").isNull(), "home_only")
        .when(col("home").isNull(), "away_only")
        .when(expr("home.gf <> away.ga OR home.ga <> away.gf"), "score_differs")
        .when(~codes_agree(col("home.result"), col("away.result")), "result_differs")
        .otherwise("agree")
    )
    report_columns = {
        "home_row_id": col("home.row_id"),
        "away_row_id": col("away.row_id"),
        "status": status,
    }
    return paired.withColumns(report_columns).drop("home", "away")


def squad_goal_reconciliation(model: Model) -> DataFrame:
    """Reconcile each team's goals in match results with the goals credited to its players."""
    team_goals = (
        model["resultatmatch"]
        .groupBy("idequipe")
        .agg(F.sum("butsmarques").alias("team_goals"))
    )
    player_goals = (
        model["statistiquejoueur"].groupBy("idjoueur").agg(F.sum("buts").alias("buts"))
    )
    by_team = player_goals.join(model["joueur"], "idjoueur").groupBy(
        col("id_equipe").alias("idequipe")
    )
    squad_goals = by_team.agg(F.sum("buts").alias("player_goals"))
    gap = col("team_goals") - col("player_goals")
    status = (
        when(col("team_goals").isNull(), "no_results")
        .when(col("player_goals").isNull(), "no_statistics")
        .when(gap == 0, "equal")
        .when(gap > 0, "players_short")
        .otherwise("players_over")
    )
    teams = (
        model["equipe"]
        .join(team_goals, "idequipe", "left")
        .join(squad_goals, "idequipe", "left")
    )
    return teams.select(
        "idequipe",
        "nomequipe",
        "team_goals",
        "player_goals",
        gap.alias("gap"),
        status.alias("status"),
    )


def shrunken_scrapes(fixture_rows: DataFrame) -> DataFrame:
    """Return teams whose latest scrape has fewer valid games than an earlier one.

    The load uses the latest scrape, so these teams would lose previously scraped games.
    """
    validated = validate_fixtures(fixture_rows.filter(col("team").isNotNull()))
    valid_game_key = when(col("reason").isNull(), struct("opponent", "match_date"))
    scrapes = validated.groupBy(*SQUAD, "scraped_at").agg(
        count_distinct(valid_game_key).alias("games")
    )
    teams = scrapes.groupBy(*SQUAD).agg(
        F.max("scraped_at").alias("newest_scrape"),
        max_by("games", "scraped_at").alias("newest_games"),
        max_by("scraped_at", struct("games", "scraped_at")).alias("fullest_scrape"),
        F.max("games").alias("fullest_games"),
    )
    return teams.filter(col("newest_games") < col("fullest_games"))


def fixture_change_history(fixture_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each fixture's date, result and score, with validity based on scrape times."""
    fixture_keys = [*LEAGUE_SEASON, "team", "opponent", "round"]
    state = struct(
        "match_date",
        "result",
        to_integer("gf").alias("gf"),
        to_integer("ga").alias("ga"),
    )
    rows = fixture_rows.dropna(subset=fixture_keys).select(
        *fixture_keys, "scraped_at", "row_id", state.alias("state")
    )
    deduplicated = first_per_group(
        rows, [*fixture_keys, "scraped_at"], "row_id"
    ).withColumnRenamed("scraped_at", "valid_from")

    def build_versions(snapshots: DataFrame, groups: OrderedGroups) -> DataFrame:
        order_by = ["valid_from"]
        with_previous = groups.slide(
            snapshots, order_by, 1, lambda window: {"before": lag("state").over(window)}
        )
        changes = groups.number(
            with_previous.filter(~col("state").eqNullSafe(col("before"))),
            order_by,
            "version_no",
        )
        return groups.slide(
            changes,
            order_by,
            1,
            lambda window: {"valid_to": lead("valid_from").over(window)},
        )

    history = apply_to_ordered_groups(
        deduplicated, fixture_keys, build_versions, sized_by=rows
    )
    return history.select(
        *fixture_keys,
        col("version_no").cast("int"),
        "state.*",
        "valid_from",
        "valid_to"
    )
