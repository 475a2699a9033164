"""Follow team links by joining them to the table of fetched pages on URL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    posexplode,
    when,
)

from touchline.extraction.grids import with_grids
from touchline.extraction.links import get_latest_fetches, team_links
from touchline.extraction.rules import DEFAULT_RULES, SiteRules
from touchline.extraction.spans import explode_column_range, get_run_stop
from touchline.extraction.tables import (
    cell_value,
    filter_competition,
    select_fixture_table,
    select_player_table,
    row_count,
    explode_squad_rows,
    get_run_value,
)
from touchline.functions.values import coalesce_zero
from touchline.operators.key_filter import KeyFilter
from touchline.runtime import materialize
from touchline.sources.schemas import LEAGUE_SEASON, SQUAD

LINK_KEY_COLUMNS = ("page_id", "link_pos")


def parse_team_pages(
    pages_df: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per followed link, with the ``squad`` and league ``fixtures`` from its page's latest fetch.

    Each page is parsed once, in its input partition, however many links point to it. A key filter
    prunes nearly all superseded and unlinked fetches before parsing. ``has_body`` is null for a page
    that was never fetched.
    """
    team_pages_df = pages_df.filter(col("url").contains(rules.team_path))
    followed_df = (
        team_links(pages_df, rules)
        .filter("followed")
        .select(*LINK_KEY_COLUMNS, *SQUAD, col("href").alias("url"))
    )
    links_df = materialize(
        followed_df.join(
            get_latest_fetches(team_pages_df).toDF("url", "fetch"), "url", "left"
        )
    )
    fetches_df = team_pages_df.select(
        col("page_id").alias("fetch"), col("html").isNotNull().alias("has_body"), "html"
    )
    fetches_df = KeyFilter(links_df.select("fetch")).admitted(fetches_df)
    table_exprs = {
        "squad": select_player_table(col("grids"), rules),
        "fixtures": select_fixture_table(col("grids")),
    }
    # Use a sort-merge join to prevent a broadcast: Spark would estimate the parsed pages' size from compressed bytes.
    parsed_df = (
        with_grids(fetches_df).withColumns(table_exprs).drop("grids").hint("merge")
    )
    visits_df = links_df.join(parsed_df, "fetch", "left").drop("fetch")
    return visits_df.withColumn(
        "fixtures", filter_competition(col("fixtures"), col("league"))
    )


def explode_fixtures(visits_df: DataFrame) -> DataFrame:
    """Return one row of string values per fixture, with its source link and its ``row_idx`` in the fixture list."""
    fixtures_df = visits_df.select(
        *LINK_KEY_COLUMNS, *SQUAD, posexplode("fixtures").alias("row_idx", "fixture")
    )
    return fixtures_df.select(*LINK_KEY_COLUMNS, "row_idx", *SQUAD, "fixture.*")


def explode_player_cells(visits_df: DataFrame) -> DataFrame:
    """Return one row per non-empty squad cell. Long format is used because squad columns vary by page."""
    players_df = explode_squad_rows(visits_df.select(*SQUAD, "squad")).withColumn(
        "player", cell_value(col("runs"), col("key"))
    )
    run, col_idx = col("run"), col("index")
    run_band_pairs_df = players_df.withColumn("run", explode("runs")).select(
        *SQUAD, "player", "run", inline("columns")
    )
    cells_df = explode_column_range(
        run_band_pairs_df,
        greatest("start", run["start"]),
        least("stop", get_run_stop(run)),
        "index",
    ).select(
        *SQUAD,
        "player",
        col("name").alias("column_name"),
        get_run_value(run, col_idx).alias("cell_value"),
        "index",
        (col("repeat") + (col_idx - col("start"))).alias("repeat"),
    )
    return cells_df.filter(col("cell_value").isNotNull())


def extraction_report(visits_df: DataFrame) -> DataFrame:
    """Report player and fixture counts for each followed link, with a status explaining any missing data."""
    player_count = coalesce_zero(row_count(col("squad.blocks"))).cast("long")
    fixture_count = coalesce_zero(array_size("fixtures")).cast("long")
    status = (
        when(col("has_body").isNull(), "not_fetched")
        .when(~col("has_body"), "no_body")
        .when(player_count + fixture_count == 0, "nothing_found")
        .when(player_count == 0, "no_players")
        .when(fixture_count == 0, "no_fixtures")
        .otherwise("ok")
    )
    report_exprs = {
        "status": status,
        "players": player_count,
        "fixtures": fixture_count,
    }
    return visits_df.withColumns(report_exprs).select(
        *LINK_KEY_COLUMNS, *SQUAD, *report_exprs, "url", "error"
    )


def extraction_totals(report_df: DataFrame) -> DataFrame:
    """Count links, players, fixtures and page errors per status, with a grand total under the status ``all``."""
    totals_df = report_df.rollup("status").agg(
        count("*").alias("links"),
        F.sum("players").alias("players"),
        F.sum("fixtures").alias("fixtures"),
        count("error").alias("errors"),
    )
    return totals_df.fillna({"status": "all"})


def pages_to_refetch(visits_df: DataFrame) -> DataFrame:
    """Return the linked team pages that are missing players or fixtures, for the next crawl to retry."""
    failed_df = extraction_report(visits_df).filter(col("status") != "ok")
    return failed_df.select("url", *LEAGUE_SEASON, "status").distinct()
