"""Shared load test utilities: a synthetic match and player, and helpers to validate, inspect and interrupt loads."""

import pytest

from tests.support import at, create_df, to_tuples
from touchline.plans import load
from touchline.sources.model import open_model
from touchline.sources.store import Store

SCRAPE_METADATA = {
    "scrape_id": 1,
    "scraped_at": at(0),
    "league": "North",
    "season": "2024-2025",
    "team": "Alder",
}
BASE_FIXTURE = SCRAPE_METADATA | {
    "row_id": 1,
    "opponent": "Birch",
    "match_date": "2024-08-17",
    "venue": "Home",
    "result": "W",
    "gf": "2",
}
PLAYER = SCRAPE_METADATA | {
    "row_id": 1,
    "player": "Ana",
    "age": "24",
    "gls": "7",
    "ast": "3",
    "mp": "9",
    "crdy": "2",
}


def read_model_rows(spark, model_path) -> dict[str, set]:
    model = open_model(spark, str(model_path))
    return {table: set(to_tuples(model[table])) for table in model}


def validate_staging_rows(spark, fixtures: list[dict], players: list[dict]):
    return load.validate_latest_scrapes(
        create_df(spark, "fixture_rows", fixtures),
        create_df(spark, "player_rows", players),
    )


def interrupt_before_commit(monkeypatch, job) -> None:
    """Run a job and force it to fail after writing all its files but before committing."""
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "_publish", lambda *_, **__: 1 / 0)
        job()
