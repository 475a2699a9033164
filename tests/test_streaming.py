"""Tests that each streaming job matches the batch result despite out-of-order input and two crashes."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, timestamp_seconds, unix_seconds

from tests import plain
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    at,
    run_reference_sql,
    read_table_rows,
    to_tuples,
)
from touchline.functions.values import utc_day
from touchline.sources.store import Store
from touchline.streaming import intake, monitoring, queries, results
from touchline.streaming.plumbing import run_available_now, read_parquet_stream


@pytest.fixture
def rough_run(spark, awkward, several_buckets, tmp_path, monkeypatch):
    def run_with_failures(job, table: str) -> Store:
        rows = read_table_rows(awkward, table)
        random.Random(1).shuffle(rows)
        input_dir = tmp_path / "arrivals"
        output_dir = tmp_path / "out"
        input_dir.mkdir()

        def add_files_and_run(*file_indices: int) -> None:
            for index in file_indices:
                pq.write_table(
                    create_arrow_table(table, rows[index::3]),
                    input_dir / f"{index}.parquet",
                )
            run_available_now(
                job(
                    read_parquet_stream(
                        spark, str(input_dir), table, files_per_batch=1
                    ),
                    str(output_dir),
                )
            )

        add_files_and_run(0)
        # Simulate a crash after the output is written but before Spark commits the batch to the checkpoint.
        for commit_file in (output_dir / "_checkpoint" / "commits").iterdir():
            commit_file.unlink()
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Store, "_publish", lambda *_, **__: 1 / 0)
            add_files_and_run(1)
        add_files_and_run(2)
        return Store(spark, str(output_dir))

    return run_with_failures


def test_standings(rough_run, awkward):
    store = rough_run(results.keep_standings, "fixture_rows")
    assert_rows_equal(
        store.read("standings"), run_reference_sql(awkward, "stream_standings")
    )
    assert store.version == 3


def test_each_match_is_published_once(rough_run, awkward):
    store = rough_run(results.publish_new_results, "fixture_rows")
    published = to_tuples(store.read("new_results"))
    home_rows = {
        row[:8] for row in to_tuples(run_reference_sql(awkward, "played_home_lines"))
    }
    assert set(published) <= home_rows
    assert_rows_equal([row[:6] for row in published], {row[:6] for row in home_rows})


def test_mirror_pairs(rough_run, awkward):
    store = rough_run(results.pair_mirrored_lines, "fixture_rows")
    assert_rows_equal(
        store.read("mirror_pairs"), run_reference_sql(awkward, "stream_mirror_pairs")
    )


def test_scrape_quality(rough_run, awkward):
    store = rough_run(monitoring.monitor_scrape_quality, "fixture_rows")
    assert_rows_equal(
        store.read("scrape_quality"),
        run_reference_sql(awkward, "stream_scrape_quality"),
    )


def test_crawl_sessions_span_midnight(spark, tmp_path):
    day_secs = 24 * 60 * 60
    sessions = [
        [100, 160],
        [day_secs - 60, day_secs],
        [day_secs + 61],
        [2 * day_secs - 61],
        [2 * day_secs],
        range(3 * day_secs - 1, 5 * day_secs + 99, 60),
    ]
    activity_df = spark.createDataFrame(
        [("North", second) for session in sessions for second in session],
        "league string, second long",
    )
    fetched_at = timestamp_seconds("second")
    one = lit(1)
    time_columns = {
        "day": utc_day(fetched_at),
        "first_fetch": fetched_at,
        "last_fetch": fetched_at,
    }
    store = Store(spark, str(tmp_path))
    count_columns = {"fetches": one, "team_pages": one, "failed": one}
    store.commit(
        replace={
            "crawl_activity": activity_df.withColumns(time_columns | count_columns)
        }
    )
    actual = monitoring.crawl_sessions(store).select(
        *map(unix_seconds, ["first_fetch", "last_fetch"]), "fetches"
    )
    assert_rows_equal(
        actual, [(session[0], session[-1], len(session)) for session in sessions]
    )


def test_crawl_sessions(rough_run, awkward):
    store = rough_run(monitoring.monitor_crawl, "site_pages")
    assert_rows_equal(
        monitoring.crawl_sessions(store),
        run_reference_sql(awkward, "stream_crawl_sessions"),
    )


def expected_pages(data_dir: str) -> tuple[list, list]:
    fetches_by_url = defaultdict(list)
    for page in read_table_rows(data_dir, "site_pages"):
        if "/squads/" in page["url"]:
            fetches_by_url[page["url"]].append(
                (
                    page["fetched_at"],
                    page["page_id"],
                    plain.fixtures(page, page["league"]),
                )
            )
    summary, fixture_rows = [], []
    for url, versions in fetches_by_url.items():
        _, page_id, rows = max(
            (version for version in versions if version[2]), default=(None, None, [])
        )
        summary.append(
            (
                url,
                len(versions),
                page_id,
                len(rows),
                sum(row["result"] is not None for row in rows),
            )
        )
        fixture_rows += [(url, page_id, *row.values()) for row in rows]
    return summary, fixture_rows


def test_page_extraction(rough_run, awkward):
    expected_summary, expected_fixtures = expected_pages(awkward)
    store = rough_run(intake.extract_fetched_pages, "site_pages")
    assert_rows_equal(intake.page_summary(store), expected_summary)
    assert_rows_equal(
        store.read("fixtures").drop("league", "season"), expected_fixtures
    )


def expected_ingestion_totals(data_dir: str) -> list[tuple]:
    totals = defaultdict(Counter)
    seen_file_ids = set()
    for file in read_table_rows(data_dir, "staging_files"):
        counts = totals[file["league"], file["season"], file["kind"]]
        counts["deliveries"] += 1
        if file["file_id"] not in seen_file_ids:
            seen_file_ids.add(file["file_id"])
            _, accepted, rejected = plain.read_csv(file["content"])
            counts.update(files=1, accepted=len(accepted), rejected=rejected)
    return [
        (*key, n["deliveries"], n["files"], n["accepted"], n["rejected"])
        for key, n in totals.items()
    ]


def test_file_ingest(rough_run, awkward):
    expected = expected_ingestion_totals(awkward)
    store = rough_run(intake.ingest_files, "staging_files")
    assert_rows_equal(intake.intake_summary(store), expected)
    for kind in ("matches", "players"):
        assert store.read(kind).count() == sum(
            row[5] for row in expected if row[2] == kind
        )
    assert store.read("rejected_records").count() == sum(row[6] for row in expected)


def test_backfills_use_multiple_batches_and_are_idempotent(spark, sample, tmp_path):
    assert_rows_equal(
        queries.stream_page_extraction(spark, sample), expected_pages(sample)[0]
    )
    for _ in range(2):
        assert_rows_equal(
            queries.stream_file_ingest(spark, sample, str(tmp_path)),
            expected_ingestion_totals(sample),
        )
    assert Store(spark, str(tmp_path)).progress["batch_id"] > 0


@pytest.mark.parametrize(
    "job, table, change, most_rows",
    [
        (
            results.keep_standings,
            "fixture_rows",
            {"venue": "Home", "result": "W", "match_date": "2021-09-01"},
            3,
        ),
        (results.keep_team_top_scorers, "player_rows", {"scraped_at": at(10**8)}, 2),
        (
            intake.extract_fetched_pages,
            "site_pages",
            {"url": "/squads/2024-2025", "html": None},
            1,
        ),
    ],
)
def test_micro_batch_writes_only_changed_rows(
    spark, sample, tmp_path, job, table, change, most_rows
):
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    rows = read_table_rows(sample, table)
    for index, batch in enumerate(
        (rows, [next(row for row in rows if all(row.values())) | change])
    ):
        pq.write_table(create_arrow_table(table, batch), input_dir / f"{index}.parquet")
        run_available_now(
            job(read_parquet_stream(spark, str(input_dir), table), str(output_dir))
        )
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows
            for file in output_dir.glob("00000002-*/**/*.parquet")
        )
        <= most_rows
    )


def test_stream_fails_when_tables_are_ahead_of_checkpoint(spark, awkward, tmp_path):
    Store(spark, str(tmp_path)).commit(progress={"batch_id": 5})
    with pytest.raises(StreamingQueryException, match="ahead of their checkpoint"):
        queries.stream_new_results(spark, awkward, str(tmp_path))
