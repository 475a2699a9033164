"""Registry of built-in queries by name. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "extraction",
    "loading",
    "plans",
    "analyses",
    "quality",
    "streaming",
    "ratings",
    "scouting",
)

Query = Callable[..., DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    module = import_module(f"touchline.{area}.queries")
    local_members = [
        member
        for member in vars(module).values()
        if inspect.getmodule(member) is module
    ]
    return {
        query.__name__: query
        for query in local_members
        if not query.__name__.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
