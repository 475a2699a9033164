"""Test parsing and profiling of staged CSV files against the standard library's CSV reader."""

import csv
import io
import random
from collections import Counter

import pytest

from tests import plain
from tests.support import assert_rows_equal, at, create_df, read_table_rows, to_tuples
from touchline.loading import queries as loading
from touchline.plans.queries import load_staged_files
from touchline.quality import queries as quality
from touchline.quality.profiles import get_required_headers
from touchline.runtime import MAX_FILE_BYTES
from touchline.sources import csv_folder
from touchline.sources.schemas import HEADERS_BY_KIND
from touchline.sources.staged_files import read_files
from touchline.sources.store import Store


@pytest.fixture
def files(data_dir) -> list[dict]:
    files_by_id = {
        file["file_id"]: file for file in read_table_rows(data_dir, "staging_files")
    }
    return [
        file
        | dict(zip(("header", "records", "overlong"), plain.read_csv(file["content"])))
        for file in files_by_id.values()
    ]


@pytest.mark.parametrize(
    "kind, query",
    [("matches", loading.read_fixture_files), ("players", loading.read_player_files)],
)
def test_columns_are_mapped_by_per_file_header(
    spark, data_dir, files, tmp_path, kind, query
):
    matching_files = [file for file in files if file["kind"] == kind]
    expected = [
        (
            file["file_id"],
            file["league"],
            file["season"],
            *map(record.get, HEADERS_BY_KIND[kind].values()),
        )
        for file in matching_files
        for record in file["records"]
    ]
    assert_rows_equal(query(spark, data_dir, str(tmp_path)), expected)
    rejected_df = Store(spark, str(tmp_path)).read("rejected_records").select("file_id")
    assert_rows_equal(
        rejected_df,
        [
            (file["file_id"],)
            for file in matching_files
            for _ in range(file["overlong"])
        ],
    )


def test_rejects_records_with_too_many_fields(spark, data_dir, files):
    rejected_rows = quality.rejected_file_records(spark, data_dir).collect()
    assert Counter(row.file_id for row in rejected_rows) == +Counter(
        {file["file_id"]: file["overlong"] for file in files}
    )
    content_by_file_id = {file["file_id"]: file["content"] for file in files}
    assert all(row.record in content_by_file_id[row.file_id] for row in rejected_rows)


def test_reports_missing_required_columns(spark, data_dir, files):
    expected = [
        (file["file_id"], name)
        for file in files
        for name in get_required_headers().get(file["kind"], [])
        if name not in file["header"]
    ]
    assert_rows_equal(
        quality.files_missing_columns(spark, data_dir).select("file_id", "column_name"),
        expected,
    )


def test_column_profile_matches_reference(spark, data_dir, files):
    expected = []
    for kind, name in {
        (file["kind"], name) for file in files for name in file["header"] if name
    }:
        matching_files = [file for file in files if file["kind"] == kind]
        non_null_counts = [
            sum(record[name] is not None for record in file["records"])
            for file in matching_files
            if name in file["header"]
        ]
        record_count = sum(len(file["records"]) for file in matching_files)
        expected.append(
            (
                kind,
                name,
                len(non_null_counts),
                non_null_counts.count(0),
                record_count - sum(non_null_counts),
                not any(non_null_counts),
            )
        )
    assert_rows_equal(quality.file_column_profile(spark, data_dir), expected)


def test_parses_long_fields_and_unbalanced_quotes(spark):
    # Synthetic data: a 200,000-character field of quotes and newlines, and an unbalanced quote.
    long_name = '"\n' * 100_000
    content = (
        'Player,Team\n"'
        + long_name.replace('"', '""')
        + '",Alder\nDi 5\'10",Birch\n""\n'
    )
    accepted_df, _ = read_files(
        create_df(
            spark,
            "staging_files",
            [{"file_id": 1, "kind": "players", "content": content}],
        ),
        "players",
    )
    assert_rows_equal(
        accepted_df.select("player", "team"),
        [(long_name, "Alder"), ("Di 5'10\"", "Birch"), (None, None)],
    )


@pytest.fixture
def large_file(tmp_path, configure, monkeypatch):
    """Return a CSV path, with size limits lowered so the file counts as large and input splits end mid-field."""
    configure({MAX_FILE_BYTES: "100", "spark.sql.files.maxPartitionBytes": "200"})
    monkeypatch.setattr(csv_folder, "RECORDS_PER_PIECE", 7)
    season_dir = tmp_path / "North 1+2 100%" / "2024-2025"
    season_dir.mkdir(parents=True)
    return season_dir / "players.csv"


def test_large_file_is_split_on_record_boundaries(spark, large_file, tmp_path):
    rng = random.Random(8)
    names = ["Di", 'Cy "Ace" Oke', "two\r\nlines", '"\n\n"', "many\n" * 90, ""]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            [],
            ["Player", "Team"],
            *([rng.choice(names), n] * (n % 9 > 0) for n in range(120)),
        ]
    )
    large_file.write_bytes(buffer.getvalue().encode("utf-8-sig"))
    large_file.with_name("matches.csv").write_text("Team\nAlder\n")

    small_file, *chunks = (
        csv_folder.read_csv_folder(spark, str(tmp_path)).orderBy("file_id").collect()
    )
    assert small_file == (
        1,
        1,
        "matches.csv",
        "matches",
        "North 1+2 100%",
        "2024-2025",
        "Team\nAlder\n",
    )
    assert {chunk.whole_file_id for chunk in chunks} == {2}
    records_by_chunk = [plain.read_csv(chunk.content)[1] for chunk in chunks]
    assert set(map(len, records_by_chunk[:-1])) == {7}
    assert sum(records_by_chunk, []) == plain.read_csv(buffer.getvalue())[1]


def test_unbalanced_quotes_parse_identically_with_and_without_chunking(
    spark, large_file, configure, tmp_path
):
    # Deliberately malformed CSV content.
    rng = random.Random(4)
    contents = [
        'Player,Team,Height"\n' + "Bo,Alder,1\n" * 30,
        "Player,Team\nDi 5'10\",Birch\n" + '"two\nlines",Alder\n' * 30,
        'Player,Team\n"Di,Alder\n' + 'Bo,""\n' * 30,
        *(
            "Player,Team\n" + "".join(rng.choices(['"', ",", "a", "\n", "\r\n"], k=700))
            for _ in range(5)
        ),
    ]
    for index, content in enumerate(contents):
        large_file.with_name(f"players{index}.csv").write_bytes(content.encode())

    def read_records() -> list:
        files_df = csv_folder.read_csv_folder(spark, str(tmp_path))
        accepted_df, rejected_df = (
            df.join(files_df, "file_id") for df in read_files(files_df, "players")
        )
        players_df = accepted_df.select("file_name", "player", "team")
        return to_tuples(
            players_df.union(rejected_df.select("file_name", "record", "reason"))
        )

    chunked_records = read_records()
    configure({MAX_FILE_BYTES: "100000"})
    assert_rows_equal(chunked_records, read_records())
    assert [
        Counter(row[0] for row in chunked_records)[f"players{index}.csv"]
        for index in range(3)
    ] == [30, 31, 31]
    assert ("players2.csv", '"Di,Alder', "unclosed_quote") in chunked_records


def test_flat_folder_requires_league_and_season(spark, tmp_path):
    with pytest.raises(ValueError, match="found no CSV file"):
        csv_folder.read_csv_folder(spark, str(tmp_path))
    (tmp_path / "north_matches.csv").write_text("Team\nAlder\n")
    with pytest.raises(ValueError, match="cannot tell the league and season"):
        csv_folder.read_csv_folder(spark, str(tmp_path), league="North")
    files_df = csv_folder.read_csv_folder(
        spark, f"{tmp_path}/", league="North", season="2024-2025"
    )
    assert_rows_equal(
        files_df,
        [(1, 1, "north_matches.csv", "matches", "North", "2024-2025", "Team\nAlder\n")],
    )
