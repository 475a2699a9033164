"""Tests for store commits, partitions and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from tests.support import assert_rows_equal, read_csv_rows
from touchline.runtime import (
    MAX_BUCKET_BYTES,
    materialize,
    scanned_bytes,
    get_shared_folder,
    short_lived_tables,
)
from touchline.sources.csv_output import CsvStore
from touchline.sources.store import Store

ROWS = [
    (league, season, 1)
    for league in ("a/b=c", "", "Élite", "North")
    for season in ("2020-2021", "2021-2022", "?")
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "league string, season string, value long")


def test_replacing_a_partition_preserves_other_partitions(spark, rows, tmp_path):
    store = Store(spark, str(tmp_path), buckets=4)
    store.commit(replace={"t": store.by_season(rows)})
    folders_before = set(store.folders("t"))

    store = Store(spark, str(tmp_path))
    predicate = "league = 'North' AND season = '2021-2022'"
    partitions = store.season_parts(rows.filter(predicate))
    store.commit(
        replace={
            "t": store.by_season(
                store.read("t", partitions).filter(f"NOT ({predicate})")
            )
        },
        parts=partitions,
    )
    assert (
        len(folders_before) > 3 and len(folders_before - set(store.folders("t"))) == 1
    )
    assert_rows_equal(
        Store(spark, str(tmp_path)).read("t"),
        [row for row in ROWS if row[:2] != ("North", "2021-2022")],
    )


def test_bucket_count_is_set_by_initial_data_size(spark, rows, configure, tmp_path):
    materialized_df = materialize(rows)
    configure({MAX_BUCKET_BYTES: str(scanned_bytes(materialized_df) // 50)})
    store = Store(spark, str(tmp_path))
    store.size_for(rows)
    assert len(store.season_parts(rows)) == 3
    store.size_for(materialized_df)
    store.commit(replace={"t": store.by_season(materialized_df)})
    assert len(store.folders("t")) > 6

    configure({MAX_BUCKET_BYTES: "1"})
    reopened = Store(spark, str(tmp_path))
    reopened.size_for(materialized_df)
    assert_rows_equal(reopened.read("t", reopened.season_parts(rows)), ROWS)


def test_failed_commit_publishes_no_tables(spark, rows, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(append={"good": rows}, progress={"step": 1})
    with pytest.raises(Exception, match="lost on purpose"):
        failing_df = rows.filter(
            assert_true(col("value") < 0, "lost on purpose").isNull()
        )
        store.commit(append={"good": rows, "bad": failing_df}, progress={"step": 2})

    store = Store(spark, str(tmp_path))
    assert "bad" not in store and store.progress == {"step": 1}
    store.commit(append={"good": rows})
    assert_rows_equal(store.read("good"), ROWS * 2)
    assert [Path(folder).exists() for folder in store.unused_folders()] == [True]


def test_compaction_merges_folders_and_preserves_rows(spark, rows, tmp_path):
    store = Store(spark, str(tmp_path))
    for batch in (rows, rows.filter("season = '?'"), rows):
        store.commit(append={"t": store.by_season(batch)})
    expected = store.read("t").toArrow()
    store.compact(most_folders=2)
    assert len(store.folders("t")) == 2 + 2 + 1
    assert_rows_equal(store.read("t"), expected)


def test_stale_writer_is_rejected(spark, rows, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    first_writer.commit(replace={"t": rows})
    with pytest.raises(RuntimeError, match="another job"):
        stale_writer.commit(replace={"t": rows})


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        " padded ",
        "two\nlines",
        "back\\slash\\",
        "Ríos 😀",
        "#1",
        "NA",
        None,
    ]
    store = CsvStore(spark, str(tmp_path))
    store.commit(
        replace={
            "t": spark.createDataFrame(
                [(text, n) for n, text in enumerate(texts)], "x string, X long"
            )
        }
    )
    assert read_csv_rows(store, "t") == [
        ["x", "X"],
        *([text or "", str(n)] for n, text in enumerate(texts)),
    ]
    assert_rows_equal(
        store.read("t").toDF("text", "n"), [(text, n) for n, text in enumerate(texts)]
    )


def test_materialize_writes_to_configured_checkpoint_dir(
    spark, rows, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert all(str(tmp_path) in file for file in materialize(rows).inputFiles())


def test_short_lived_tables_are_deleted_on_context_exit(spark, rows):
    def files_exist(files: list[str]) -> set[bool]:
        return {Path(file.removeprefix("file://")).exists() for file in files}

    retained_files = materialize(rows).inputFiles()
    with short_lived_tables(spark):
        temp_files = materialize(rows).inputFiles()
        assert files_exist(temp_files) == {True}
    assert files_exist(temp_files) == {False} and files_exist(retained_files) == {True}


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
