"""Test that incremental changes to a large model write few rows and appear atomically to readers and catalog views."""

import shutil
import uuid
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.loads import (
    BASE_FIXTURE,
    PLAYER,
    read_model_rows,
    validate_staging_rows,
    interrupt_before_commit,
)
from tests.support import assert_rows_equal, create_df, to_tuples
from touchline.cli import main
from touchline.loading.cleaning import clean_matches
from touchline.plans import append, changes, load, upsert
from touchline.quality.integrity import require_integrity
from touchline.sources import named_tables
from touchline.sources.model import (
    SEASON_TABLES,
    create_model,
    open_model,
    read_stored_model,
)
from touchline.sources.named_tables import publish_model
from touchline.sources.schemas import MODEL_SCHEMAS
from touchline.sources.store import Store
from touchline.sources.view_script import build_view_statements

LEAGUES = [f"League {number}" for number in range(200)]


def generate_fixtures(league: str, rounds: int = 5) -> list[dict]:
    """Return `rounds` valid fixture rows plus one with an unparseable date."""
    dates = ["2024-08-17"] * rounds + ["soon"]
    indexed_dates = enumerate(dates, LEAGUES.index(league) * 10)
    return [
        BASE_FIXTURE
        | {"league": league, "row_id": n, "round": str(n % 10), "match_date": date}
        for n, date in indexed_dates
    ]


@pytest.fixture(scope="module")
def loaded_once(spark, tmp_path_factory) -> str:
    """Load 200 leagues into a single partition and return the model location."""
    store = create_model(spark, str(tmp_path_factory.mktemp("model")))
    players = [
        PLAYER | {"league": league, "row_id": row_id}
        for row_id, league in enumerate(LEAGUES)
    ]
    load.load_model(
        store,
        validate_staging_rows(
            spark,
            [game for league in LEAGUES for game in generate_fixtures(league)],
            players,
        ),
    )
    return store.location


@pytest.fixture
def store(spark, loaded_once, tmp_path) -> Store:
    return Store(spark, str(shutil.copytree(loaded_once, tmp_path / "St Orrin's 100%")))


@pytest.fixture
def namespace() -> str:
    return f"model_{uuid.uuid4().hex}"


def count_rows_on_disk(store: Store) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(store.location).rglob("*.parquet")
    )


def upsert_score_correction(store: Store, goals: int) -> None:
    correction = generate_fixtures(LEAGUES[7])[0] | {"gf": str(goals)}
    upsert.upsert_matches(
        store, clean_matches(create_df(store.spark, "fixture_rows", [correction]))
    )


def read_model_via_catalog(spark, namespace: str) -> dict[str, set]:
    """Read every model table through the catalog in a new Spark session."""
    session = spark.newSession()
    columns = {
        table: ", ".join(schema.names) for table, schema in MODEL_SCHEMAS.items()
    }
    return {
        table: set(
            to_tuples(session.sql(f"SELECT {columns[table]} FROM {namespace}.{table}"))
        )
        for table in columns
    }


def read_model_via_ddl(spark, dialect: str, statements: list[str]) -> dict[str, set]:
    """Run the DDL statements in a new DuckDB or Spark session and read every model table."""
    with duckdb.connect() as connection:
        engine = connection if dialect == "duckdb" else spark.newSession()
        for statement in statements:
            engine.sql(statement)
        tables = {
            name: engine.sql(f"SELECT {', '.join(schema.names)} FROM {name}")
            for name, schema in MODEL_SCHEMAS.items()
        }
        return {
            name: set(table.fetchall() if dialect == "duckdb" else to_tuples(table))
            for name, table in tables.items()
        }


def test_single_score_upsert_writes_three_rows(spark, store, namespace):
    before = read_model_rows(spark, store.location)
    initial_row_count = count_rows_on_disk(store)
    publish_model(spark, store.location, namespace)
    upsert_score_correction(store, 9)
    assert count_rows_on_disk(store) - initial_row_count == 3
    after = read_model_rows(spark, store.location)
    assert read_model_via_catalog(spark, namespace) == after
    old_results = before.pop("resultatmatch")
    new_results = after.pop("resultatmatch")
    assert sorted(row[3:5] for row in old_results - new_results) == [(0, 2), (2, 0)]
    assert sorted(row[3:5] for row in new_results - old_results) == [(0, 9), (9, 0)]
    assert after == before

    for results_df in (
        open_model(spark, store.location)["resultatmatch"],
        spark.table(f"{namespace}.resultatmatch"),
    ):
        plan_sections = (
            results_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("BroadcastExchange")
        )
        assert plan_sections[1] and "Exchange" not in plan_sections[0]


def test_season_reload_writes_only_its_old_and_new_rows(spark, store, namespace):
    publish_model(spark, store.location, namespace)
    initial_row_count = count_rows_on_disk(store)
    load.reload_seasons(
        store, validate_staging_rows(spark, generate_fixtures(LEAGUES[7])[:2], [])
    )
    old_row_count = 2 + 1 + 1 + 5 + 10 + 1
    new_row_count = 2 + 2 + 4
    assert (
        count_rows_on_disk(store) - initial_row_count
        <= old_row_count + new_row_count
        < initial_row_count / 100
    )

    expected_counts = {league: (2, 1, 1, 5, 10, 10) for league in LEAGUES} | {
        LEAGUES[7]: (2, 0, 0, 2, 4, 4)
    }
    assert_rows_equal(
        load.count_rows_by_season(store).drop("season"),
        [(league, *counts) for league, counts in expected_counts.items()],
    )
    assert_rows_equal(
        store.read(load.QUARANTINE).select("league"), zip(set(LEAGUES) - {LEAGUES[7]})
    )
    require_integrity(read_stored_model(store))
    assert read_model_via_catalog(spark, namespace) == read_model_rows(
        spark, store.location
    )

    next_run_rows = [
        game | {"row_id": game["row_id"] + 5000}
        for game in generate_fixtures(LEAGUES[8], rounds=1)
    ]
    append.append_runs(
        store,
        create_df(spark, "fixture_rows", next_run_rows),
        create_df(spark, "player_rows", []),
    )
    assert store.read(load.QUARANTINE).filter(f"league = '{LEAGUES[8]}'").count() == 2
    assert read_model_via_catalog(spark, namespace) == read_model_rows(
        spark, store.location
    )


def test_large_change_rewrites_partition(spark, store):
    load.reload_seasons(
        store,
        validate_staging_rows(
            spark,
            [game for league in LEAGUES[:60] for game in generate_fixtures(league, 1)],
            [],
        ),
    )
    assert [len(store.folders(table)) for table in SEASON_TABLES] == [1] * 5
    assert store.read("rencontre").count() == 60 + 140 * 5


def test_many_small_changes_are_compacted(spark, store, namespace, monkeypatch):
    monkeypatch.setattr(changes, "_MOST_REVISIONS", 2)
    publish_model(spark, store.location, namespace)
    for goals in (8, 9):
        upsert_score_correction(store, goals)
    (compacted_dir,) = store.folders("resultatmatch")
    results_df = spark.table(f"{namespace}.resultatmatch")
    assert_rows_equal(
        results_df.groupBy("butsmarques").count(), [(0, 1000), (2, 999), (9, 1)]
    )
    assert all(compacted_dir.split("/")[-3] in file for file in results_df.inputFiles())


def test_catalog_views_expose_only_committed_data(spark, store, namespace, monkeypatch):
    main(["publish", store.location, namespace])
    before = read_model_via_catalog(spark, namespace)
    catalog_tables = spark.catalog.listTables(namespace)
    assert before == read_model_rows(spark, store.location)
    publish_model(spark, store.location, namespace.upper())
    assert (
        spark.catalog.listTables(namespace) == catalog_tables
        and Store(spark, store.location).version == store.version
    )

    interrupt_before_commit(monkeypatch, lambda: upsert_score_correction(store, 8))
    assert read_model_via_catalog(spark, namespace) == before

    original_register = named_tables._register
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            named_tables,
            "_register",
            lambda *args: original_register(*args) or 1 / (args[2] != "resultatmatch"),
        )
        upsert_score_correction(store, 9)
    assert read_model_via_catalog(spark, namespace) == before
    publish_model(spark, store.location, namespace)
    assert (
        read_model_via_catalog(spark, namespace)
        == read_model_rows(spark, store.location)
        != before
    )


def test_publish_rejects_name_conflicts_invalid_namespace_and_missing_model(
    spark, store, loaded_once, namespace, tmp_path
):
    publish_model(spark, store.location, namespace)
    spark.sql(f"CREATE NAMESPACE other_{namespace} LOCATION '{tmp_path}/other'")
    spark.sql(f"CREATE VIEW other_{namespace}.joueur AS SELECT 1 AS id")
    for location, target_namespace, expected_error in [
        (loaded_once, namespace, "shows the model at"),
        (loaded_once, f"other_{namespace}", "other tables called joueur"),
        (loaded_once, "a`; DROP", "only letters"),
        (str(tmp_path), "unused", "no loaded model"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            publish_model(spark, location, target_namespace)
    assert not list(Path(loaded_once).glob("_namespaces"))


def test_commit_to_copy_of_published_model_leaves_catalog_views_unchanged(
    spark, store, namespace, tmp_path
):
    publish_model(spark, store.location, namespace)
    copied_store = Store(spark, str(shutil.copytree(store.location, tmp_path / "copy")))
    named_tables.commit_model(
        copied_store, replace={"saison": create_df(spark, "saison", [])}
    )
    assert (
        copied_store.read("saison").isEmpty()
        and spark.table(f"{namespace}.saison").count() == 1
    )


def test_view_ddl_is_pinned_to_its_commit(spark, store, capsys):
    def generate_ddl(dialect: str) -> list[str]:
        main(["views", store.location, "--dialect", dialect])
        return capsys.readouterr().out.splitlines()

    before = read_model_rows(spark, store.location)
    old_ddl_by_dialect = {name: generate_ddl(name) for name in ("spark", "duckdb")}
    upsert_score_correction(store, 9)
    load.reload_seasons(
        store, validate_staging_rows(spark, generate_fixtures(LEAGUES[3], 2), [])
    )
    after = read_model_rows(spark, store.location)
    assert (
        len(after["rencontre"]) == len(before["rencontre"]) - 3
        and len(store.folders("resultatmatch")) == 3
    )
    for dialect, old_ddl in old_ddl_by_dialect.items():
        assert read_model_via_ddl(spark, dialect, old_ddl) == before
        assert read_model_via_ddl(spark, dialect, generate_ddl(dialect)) == after


@pytest.mark.parametrize("dialect", ["spark", "duckdb"])
def test_view_ddl_includes_empty_tables(spark, tmp_path, dialect):
    statements = build_view_statements(
        spark, create_model(spark, str(tmp_path)).location, dialect
    )
    assert read_model_via_ddl(spark, dialect, statements) == dict.fromkeys(
        MODEL_SCHEMAS, set()
    )
