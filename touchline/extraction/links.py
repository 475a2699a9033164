"""Extract links from fetched pages and find the team pages linked from each league page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, max_by, posexplode, row_number, struct

from touchline.extraction.rules import DEFAULT_RULES, SiteRules
from touchline.functions.markup import (
    extract_anchors,
    extract_attribute,
    decode_entities,
    extract_inner_text,
    strip_non_rendered_markup,
)
from touchline.functions.text import normalize_whitespace, strip_text
from touchline.functions.urls import resolve_url
from touchline.functions.values import utc_day
from touchline.sources.schemas import LEAGUE_SEASON


def get_latest_fetches(pages_df: DataFrame) -> DataFrame:
    """Return the ``page_id`` of the latest fetch of each ``url``, without reading page bodies."""
    return pages_df.groupBy("url").agg(
        max_by("page_id", struct("fetched_at", "page_id")).alias("page_id")
    )


def extract_links(pages_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return every link on every page in document order, with its absolute URL and visible text."""
    anchors = posexplode(extract_anchors(strip_non_rendered_markup(col("html")))).alias(
        "link_pos", "element"
    )
    raw_df = pages_df.select("page_id", "url", *passthrough_cols, anchors).withColumns(
        {
            "href": extract_attribute(col("element"), "href"),
            "link_text": extract_inner_text(col("element")),
        }
    )
    decoded_df = raw_df.withColumns(
        {
            "href": strip_text(decode_entities(col("href"))),
            "link_text": decode_entities(col("link_text")),
        }
    )
    return decoded_df.select(
        "page_id",
        "link_pos",
        *passthrough_cols,
        resolve_url(col("url"), col("href")).alias("href"),
        normalize_whitespace(col("link_text")).alias("link_text"),
    )


def team_links(pages_df: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Return each league page's links to that season's team pages, one per distinct non-empty link text.

    Only the first link to a page is ``followed``, and its text is the ``team``. Later link texts are
    aliases; following them too would scrape the club twice. The windows share one
    shuffle, and no window partition spans more than a single page's links.
    """
    league_pages_df = pages_df.filter(col("url").contains(rules.league_path))
    href = col("href")
    is_team_link = (
        href.contains(rules.team_path)
        & href.contains(col("season"))
        & (col("link_text") != "")
    )
    # Drop superseded fetches after extracting the links, so that page bodies are never shuffled.
    links_df = extract_links(league_pages_df, *LEAGUE_SEASON).filter(is_team_link)
    latest_links_df = links_df.join(
        get_latest_fetches(league_pages_df), "page_id", "left_semi"
    )
    text_window, href_window = (
        Window.partitionBy("page_id", key).orderBy("link_pos")
        for key in ("link_text", "href")
    )
    ranked_df = latest_links_df.repartition("page_id").withColumn(
        "use", row_number().over(text_window)
    )
    deduplicated_df = ranked_df.filter(col("use") == 1).drop("use")
    return deduplicated_df.withColumns(
        {
            "team": first("link_text").over(href_window),
            "followed": row_number().over(href_window) == 1,
        }
    )


def scraped_aliases(pages_df: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Return team aliases found on league pages, using the schema of the manually maintained alias list."""
    fetches_df = pages_df.select("page_id", utc_day("fetched_at").alias("noted_on"))
    aliases_df = (
        team_links(pages_df, rules).filter(~col("followed")).join(fetches_df, "page_id")
    )
    grouped_aliases = aliases_df.groupBy(
        col("link_text").alias("spelling"), col("team").alias("stands_for")
    )
    return grouped_aliases.agg(F.max("noted_on").alias("noted_on"))
