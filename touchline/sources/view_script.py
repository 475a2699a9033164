"""Generate view DDL for a stored model's seven tables, for tools that do not share a catalog with the load jobs.

The statements reference the folders of a single commit. Later loads write to new folders, so the views
stay pinned to that snapshot until the statements are regenerated and rerun.
"""

import glob
import re
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from touchline.sources.model import REVISION_KEYS, get_storage_schema
from touchline.sources.named_tables import open_loaded_store, sql_literal
from touchline.sources.schemas import MODEL_SCHEMAS
from touchline.sources.store import REMOVED, REVISION, get_delta_folders

Columns = Sequence[tuple[str, str]]
FileView = Callable[[str, Columns, str, Sequence[str]], str]


def build_view_statements(
    spark: SparkSession, location: str, dialect: str = "spark"
) -> list[str]:
    """Build Spark SQL or DuckDB statements that define each model table as a temporary view of the latest commit.

    Running them requires only file access and copies no data. As with ``publish_model``,
    ``<table>_files`` has all rows in the current folders, and ``<table>`` has those that no merge has superseded.
    """
    if dialect not in DIALECTS:
        raise ValueError(
            f"the dialect must be one of {', '.join(DIALECTS)}, not {dialect!r}"
        )
    store = open_loaded_store(spark, location)
    statements = []

    def build_file_view(name: str, columns: Columns, folders: Sequence[str]) -> str:
        relative_paths = [
            folder.removeprefix(f"{store.location}/") for folder in folders
        ]
        return (
            DIALECTS[dialect](name, columns, store.location, relative_paths)
            if relative_paths
            else _create_view_sql(name, _empty_select_sql(columns))
        )

    for table in MODEL_SCHEMAS:
        columns = [
            (field.name, field.dataType.simpleString())
            for field in get_storage_schema(table)
        ]
        columns += [(REMOVED, "boolean"), (REVISION, "int")]
        statements.append(
            build_file_view(f"{table}_files", columns, store.folders(table))
        )
        query = f"SELECT {', '.join(get_storage_schema(table).names)} FROM {table}_files held"
        if table in REVISION_KEYS and (
            delta_folders := get_delta_folders(store.folders(table))
        ):
            statements.append(
                build_file_view(f"{table}_revisions", columns, delta_folders)
            )
            query += f" {_exclude_superseded_sql(table)}"
        statements.append(
            _create_view_sql(table, f"{query} WHERE held.{REMOVED} IS NOT TRUE")
        )
    return statements


def _exclude_superseded_sql(table: str) -> str:
    keys = ", ".join(REVISION_KEYS[table])
    latest_revisions_sql = f"SELECT {keys}, max({REVISION}) AS newest FROM {table}_revisions GROUP BY {keys}"
    join_condition = " AND ".join(
        f"held.{key} IS NOT DISTINCT FROM later.{key}" for key in REVISION_KEYS[table]
    )
    return f"ANTI JOIN ({latest_revisions_sql}) later ON {join_condition} AND coalesce(held.{REVISION}, 0) < later.newest"


def _create_view_sql(name: str, query: str) -> str:
    return f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}"


def _empty_select_sql(columns: Columns) -> str:
    return f"SELECT {', '.join(f'CAST(NULL AS {data_type}) AS {name}' for name, data_type in columns)} WHERE false"


def _spark_file_view_sql(
    name: str, columns: Columns, location: str, folders: Sequence[str]
) -> str:
    escaped_root = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", location)
    pattern = sql_literal(f"{escaped_root}/{{{','.join(folders)}}}")
    columns_ddl = ", ".join(map(" ".join, columns))
    options = f"path {pattern}, recursiveFileLookup 'true'"
    return f"CREATE OR REPLACE TEMPORARY VIEW {name} ({columns_ddl}) USING parquet OPTIONS ({options})"


def _duckdb_file_view_sql(
    name: str, columns: Columns, location: str, folders: Sequence[str]
) -> str:
    patterns = (
        f"{glob.escape(location.removeprefix('file:'))}/{folder}/*.parquet"
        for folder in folders
    )
    patterns_sql = ", ".join(
        "'" + pattern.replace("'", "''") + "'" for pattern in patterns
    )
    scan_sql = f"read_parquet([{patterns_sql}], union_by_name = true, hive_partitioning = false)"
    # The empty SELECT supplies columns that are not yet present in any file.
    return _create_view_sql(
        name, f"{_empty_select_sql(columns)} UNION ALL BY NAME SELECT * FROM {scan_sql}"
    )


DIALECTS: dict[str, FileView] = {
    "spark": _spark_file_view_sql,
    "duckdb": _duckdb_file_view_sql,
}
