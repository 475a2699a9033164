"""Streaming jobs that monitor the crawler's data quality and activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    make_dt_interval,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from touchline.extraction.rules import DEFAULT_RULES, SiteRules
from touchline.functions.values import sum_columns, time_bucket, utc_day
from touchline.loading.cleaning import is_incomplete_fixture
from touchline.sources.store import Store
from touchline.streaming.plumbing import upsert_aggregate

SESSION_GAP_SECONDS = 60


def monitor_scrape_quality(fixture_rows: DataFrame, location: str) -> DataStreamWriter:
    """Maintain ``scrape_quality``: row and missing-value counts per league and UTC scrape date."""
    daily_metrics = fixture_rows.groupBy(
        "league", utc_day("scraped_at").alias("scrape_day")
    ).agg(
        count("*").alias("lines"),
        count_if(col("match_date").isNull()).alias("null_dates"),
        count_if(col("result").isNull()).alias("null_results"),
        count_if(col("opponent").isNull()).alias("null_opponents"),
        count_if(is_incomplete_fixture()).alias("incomplete"),
    )
    return upsert_aggregate(
        daily_metrics,
        location,
        "scrape_quality",
        ["league", "scrape_day"],
        period="scrape_day",
    )


def monitor_crawl(
    pages: DataFrame, location: str, rules: SiteRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Maintain ``crawl_activity``: fetch counts per league and time bucket, used by ``crawl_sessions``.

    The bucket width equals the session gap, so all fetches in a bucket belong to the same session. Unlike
    Spark's session window, this needs no watermark and spreads a high-volume league across many keys.
    """
    bucket = time_bucket("fetched_at", SESSION_GAP_SECONDS).alias("slot")
    activity = pages.groupBy("league", bucket, utc_day("fetched_at").alias("day")).agg(
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        count("*").alias("fetches"),
        count_if(col("url").contains(rules.team_path)).alias("team_pages"),
        count_if(col("html").isNull()).alias("failed"),
    )
    return upsert_aggregate(
        activity, location, "crawl_activity", ["league", "slot"], period="day"
    )


def crawl_sessions(store: Store) -> DataFrame:
    """Sessionize each league's crawl activity.

    Sessions are computed per day first. Only those near midnight can continue into another day, so the
    window partition covering a league's full history holds at most two rows per day.
    """
    gap = make_dt_interval(secs=lit(SESSION_GAP_SECONDS))
    is_within_day = utc_day(col("first_fetch") - gap) == utc_day(
        col("last_fetch") + gap
    )
    daily = _merge_sessions(store.read("crawl_activity"), "day")
    return _merge_sessions(
        daily.withColumn("settled_on", when(is_within_day, col("day"))), "settled_on"
    ).drop("settled_on")


def _merge_sessions(intervals: DataFrame, period: str) -> DataFrame:
    """Merge fetch intervals at most ``SESSION_GAP_SECONDS`` apart within each league and ``period``."""
    window = Window.partitionBy("league", period).orderBy("first_fetch")
    gap_micros = unix_micros("first_fetch") - unix_micros(
        lag("last_fetch").over(window)
    )
    flagged = intervals.withColumn(
        "starts_run", gap_micros > SESSION_GAP_SECONDS * 1_000_000
    )
    sessions = flagged.withColumn("run", count_if("starts_run").over(window)).groupBy(
        "league", period, "run"
    )
    return sessions.agg(
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
        *sum_columns("fetches", "team_pages", "failed"),
    ).drop("run")
