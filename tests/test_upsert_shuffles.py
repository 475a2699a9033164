"""Tests for the shuffle behaviour of the match upsert, using synthetic rows."""

from tests.loads import BASE_FIXTURE, validate_staging_rows
from tests.support import assert_rows_equal, create_df
from touchline.loading.cleaning import clean_matches
from touchline.plans.load import load_model
from touchline.plans.upsert import upsert_matches
from touchline.sources.model import create_model


def test_upsert_detects_new_matches_without_a_shuffle(
    spark, as_if_large, written_plans, tmp_path
):
    fixtures = [
        BASE_FIXTURE | {"row_id": row_id, "opponent": f"Club {row_id}"}
        for row_id in range(100)
    ]
    store = create_model(spark, str(tmp_path))
    load_model(store, validate_staging_rows(spark, fixtures[:30], []))
    actions_df = upsert_matches(
        store,
        clean_matches(
            create_df(spark, "fixture_rows", [fixtures[1] | {"gf": "5"}, *fixtures[2:]])
        ),
    )
    unchanged = [(n, n, "same") for n in range(2, 30)]
    inserted = [(None, n, "insert") for n in range(30, 100)]
    assert_rows_equal(
        actions_df.select("stored_id", "row_id", "action"),
        [(0, None, "keep"), (1, 1, "update"), *unchanged, *inserted],
    )
    assert store.read("resultatmatch").count() == 200
    insert_plan = next(plan for plan in written_plans if "AS action" in plan).split(
        "\n   +- "
    )[0]
    assert "LeftAnti" in insert_plan and "Exchange hashpartitioning" not in insert_plan
