"""Tests for repairing foreign key violations and invalid result labels."""

import re

import pytest

from tests.loads import read_model_rows
from tests.support import assert_rows_equal, run_reference_sql, create_df, to_tuples
from touchline.plans import queries as jobs
from touchline.plans.integrity_repair import QUARANTINE_TABLE, repair_integrity
from touchline.quality.integrity import IntegrityError, require_integrity
from touchline.runtime import MAX_BROADCAST_ROWS
from touchline.sources.model import (
    SEASON_TABLES,
    create_model,
    open_model,
    with_seasons,
)
from touchline.sources.schemas import MODEL_SCHEMAS
from touchline.sources.store import Store


def model_of(spark, **rows_by_table) -> dict:
    return {
        table: create_df(spark, table, rows_by_table.get(table, []))
        for table in MODEL_SCHEMAS
    }


def test_repair_changes_only_reported_rows_and_quarantines_originals(
    spark, awkward, as_if_large, tmp_path
):
    report = to_tuples(jobs.repair_model_integrity(spark, awkward, str(tmp_path)))
    assert_rows_equal(report, run_reference_sql(awkward, "repair_model_integrity"))
    before = read_model_rows(spark, awkward)
    after = read_model_rows(spark, tmp_path)
    store = Store(spark, str(tmp_path))
    repaired = open_model(spark, str(tmp_path))
    quarantined = store.read(QUARANTINE_TABLE).toArrow().to_pylist()
    for table, schema in MODEL_SCHEMAS.items():
        originals = {
            tuple(map(row.get, schema.names))
            for row in quarantined
            if row["table_name"] == table
        }
        assert before[table] - after[table] == originals
        relabelled = {
            (key, label)
            for name, key, reason, label in report
            if name == table and "label" in reason
        }
        assert {(row[0], row[-1]) for row in after[table] - before[table]} == relabelled
    for table in SEASON_TABLES:
        assert_rows_equal(
            store.read(table),
            with_seasons(repaired)[table].select(*store.read(table).columns),
        )
    require_integrity(repaired)

    assert repair_integrity(repaired, store).isEmpty()
    assert (
        read_model_rows(spark, tmp_path) == after
        and store.read(QUARANTINE_TABLE).count() == len(report) > 0
    )


def test_repair_cascades_deletes_and_normalizes_labels(spark, tmp_path):
    labels = [" VICTOIRE ", "De\u0301faite", "defaite", "Forfait", "", None, "Nul"]
    model = model_of(
        spark,
        competition=[(1, "North")],
        equipe=[(1, "Alder", 1, None), (2, "Lost", 9, None)],
        joueur=[(1, "Ana", None, None, 2), (2, "Bo", None, None, None)],
        statistiquejoueur=[(1, 1), (2, 2)],
        rencontre=[
            (1, None, None, None, None, 1, 2),
            (2, None, None, None, None, 2, 9),
        ],
        resultatmatch=[
            (1, 1, 1, 0, 0, "nul"),
            *((key, None, 1, 0, 0, label) for key, label in enumerate(labels, 2)),
        ],
    )
    assert_rows_equal(
        repair_integrity(model, create_model(spark, str(tmp_path))),
        [
            ("equipe", 2, "broken_reference", None),
            ("rencontre", 2, "broken_reference", None),
            *(
                (table, 1, "parent_removed", None)
                for table in SEASON_TABLES
                if table != "equipe"
            ),
            ("resultatmatch", 2, "relabelled", "Victoire"),
            *(("resultatmatch", key, "relabelled", "Défaite") for key in (3, 4)),
            *(("resultatmatch", key, "label_cleared", None) for key in (5, 6)),
        ],
    )


def test_repair_fails_on_duplicate_primary_keys(spark, tmp_path):
    store = create_model(spark, str(tmp_path))
    with pytest.raises(IntegrityError, match="primary_key saison"):
        repair_integrity(model_of(spark, saison=[(1, "2021"), (1, "2022")]), store)
    assert Store(spark, str(tmp_path)).read("saison").isEmpty()


def test_parent_tables_over_row_limit_are_not_broadcast_despite_small_files(
    spark, awkward, configure, written_plans
):
    configure({MAX_BROADCAST_ROWS: "1"})
    assert_rows_equal(
        jobs.repair_model_integrity(spark, awkward),
        run_reference_sql(awkward, "repair_model_integrity"),
    )
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", "".join(written_plans))) == {
        "folded"
    }
