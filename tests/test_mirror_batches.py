"""Tests for how micro-batches of the home/away pairing stream join buffered rows. All matches are synthetic."""

import pyarrow.parquet as pq

from tests.loads import BASE_FIXTURE
from tests.support import create_arrow_table, assert_rows_equal, at, to_tuples
from touchline.sources.store import Store
from touchline.streaming import results
from touchline.streaming.plumbing import run_available_now, read_parquet_stream

AWAY_FIXTURE = BASE_FIXTURE | {
    "team": "Birch",
    "opponent": "Alder",
    "venue": "Away",
    "result": "L",
}


def test_micro_batch_joins_only_buffered_rows_for_its_own_matches(
    spark, tmp_path, monkeypatch
):
    joined_row_ids = []
    original_mirror_pairs = results._mirror_pairs

    def spy_mirror_pairs(df, *args):
        joined_row_ids.append(
            sorted(row_id for (row_id,) in to_tuples(df.select("row_id")))
        )
        return original_mirror_pairs(df, *args)

    def create_row(fixture: dict, row_id: int, offset_seconds: int) -> dict:
        return fixture | {"row_id": row_id, "scraped_at": at(offset_seconds)}

    monkeypatch.setattr(results, "_mirror_pairs", spy_mirror_pairs)
    unrelated_rows = [
        create_row(BASE_FIXTURE | {"opponent": f"Club {i}"}, i, 0)
        for i in range(10, 60)
    ]
    first_batch = [
        create_row(BASE_FIXTURE, 1, -300),
        create_row(AWAY_FIXTURE, 2, 300),
        *unrelated_rows,
    ]
    second_batch = [
        create_row(AWAY_FIXTURE, 3, 300),
        create_row(AWAY_FIXTURE, 4, 301),
        create_row(BASE_FIXTURE, 5, -300),
    ]
    (input_dir := tmp_path / "arrivals").mkdir()
    for batch_id, batch in enumerate((first_batch, second_batch)):
        pq.write_table(
            create_arrow_table("fixture_rows", batch), input_dir / f"{batch_id}.parquet"
        )
        run_available_now(
            results.pair_mirrored_lines(
                read_parquet_stream(spark, str(input_dir), "fixture_rows"),
                str(tmp_path / "out"),
            )
        )
    pairs_df = Store(spark, str(tmp_path / "out")).read("mirror_pairs")
    assert_rows_equal(
        pairs_df.select("home_row_id", "away_row_id"), [(1, 2), (1, 3), (5, 2), (5, 3)]
    )
    assert joined_row_ids[1:] == [[1, 2, 3, 4, 5]]
