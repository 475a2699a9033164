"""Streaming jobs that convert fetched pages and delivered files into staged rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, size, struct, when
from pyspark.sql.streaming import DataStreamWriter

from touchline.extraction.grids import with_grids
from touchline.extraction.rules import DEFAULT_RULES, SiteRules
from touchline.extraction.tables import filter_competition, select_fixture_table
from touchline.functions.values import sum_columns
from touchline.operators.groups import sum_by_keys
from touchline.runtime import materialize
from touchline.sources.schemas import HEADERS_BY_KIND, LEAGUE_SEASON
from touchline.sources.staged_files import (
    FILE_COLUMNS,
    map_to_staged_columns,
    deduplicate_files,
    parse_records,
    rejected_records,
)
from touchline.sources.store import PART, Store, collect_partitions
from touchline.streaming.plumbing import CommitFn, merge_into_store


def extract_fetched_pages(
    pages: DataFrame, location: str, rules: SiteRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Upsert each team page's latest non-empty fixture list into ``fixtures`` and track its version in ``pages``.

    Rejected requests, unparseable pages and late-arriving older fetches are counted but never overwrite fixtures.
    """
    parsed = with_grids(pages.filter(col("url").contains(rules.team_path)))
    with_fixtures = parsed.withColumn(
        "fixtures", select_fixture_table(col("grids"))
    ).drop("grids")
    fetches = with_fixtures.withColumn(
        "fixtures", filter_competition(col("fixtures"), col("league"))
    )

    def merge_batch(store: Store, batch: DataFrame, commit: CommitFn) -> None:
        # A team page's URL includes its season, so a crawl does not touch partitions of past seasons.
        partition_key = store.part_key(col("url"), col("url"))
        version = when(size("fixtures") > 0, struct("fetched_at", "page_id"))
        count_cols = [
            lit(1).alias("fetches"),
            col("error").isNotNull().cast("int").alias("errors"),
        ]
        partitions = collect_partitions(batch.withColumn(PART, partition_key))
        batch_pages = batch.select("url", *count_cols, version.alias("version"))
        combined = batch_pages.unionByName(
            store.read_like("pages", batch_pages, partitions, on=["url"])
        )
        latest = materialize(
            combined.groupBy("url").agg(
                *sum_columns("fetches", "errors"), F.max("version").alias("version")
            )
        )

        exploded = batch.select("url", "page_id", *LEAGUE_SEASON, inline("fixtures"))
        fixtures = exploded.join(
            latest.select("version.page_id"), "page_id", "left_semi"
        ).select(*exploded.columns)
        tables = {
            "pages": latest.withColumn(PART, partition_key),
            "fixtures": fixtures.withColumn(PART, partition_key),
        }
        commit(append=tables, keys=dict.fromkeys(tables, ["url"]))

    return merge_into_store(fetches, location, merge_batch)


def page_summary(store: Store) -> DataFrame:
    """Return the fetch count, current ``page_id``, and total and played fixture counts for each team page."""
    fixtures_by_url = store.read("fixtures").groupBy("url")
    fixture_counts = fixtures_by_url.agg(
        count("*").alias("fixtures"), count("result").alias("played")
    )
    pages = (
        store.read("pages")
        .select("url", "fetches", "version.page_id")
        .join(fixture_counts, "url", "left")
    )
    return pages.fillna(0, subset=["fixtures", "played"])


def ingest_files(deliveries: DataFrame, location: str) -> DataStreamWriter:
    """Append each file's records exactly once to ``matches``, ``players`` or ``rejected_records``.

    The ``intake`` table has one row per file per batch. It also serves as the deduplication state,
    so a redelivered file is detected no matter how late it arrives.
    """

    def merge_batch(store: Store, batch: DataFrame, commit: CommitFn) -> None:
        ingested_ids = store.read_like(
            "intake", batch, store.season_parts(batch)
        ).select("file_id")
        new_files = deduplicate_files(batch).join(ingested_ids, "file_id", "left_anti")
        records = materialize(parse_records(new_files))
        accepted = col("accepted").cast("int")
        intake_counts = sum_by_keys(
            FILE_COLUMNS,
            batch.select(*FILE_COLUMNS, lit(1).alias("deliveries")),
            new_files.select(*FILE_COLUMNS, lit(1).alias("files")),
            records.select(*FILE_COLUMNS, accepted, (1 - accepted).alias("rejected")),
        )
        staged = {
            kind: map_to_staged_columns(records, kind) for kind in HEADERS_BY_KIND
        }
        tables = {
            **staged,
            "rejected_records": rejected_records(records),
            "intake": intake_counts,
        }
        commit(append={name: store.by_season(df) for name, df in tables.items()})

    return merge_into_store(deliveries, location, merge_batch)


def intake_summary(store: Store) -> DataFrame:
    """Count deliveries, distinct files, and accepted and rejected records per league, season and kind."""
    return sum_by_keys([*LEAGUE_SEASON, "kind"], store.read("intake").drop("file_id"))
