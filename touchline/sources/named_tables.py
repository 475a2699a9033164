"""Register a stored model's seven tables in the Spark catalog for SQL-only clients.

Each namespace contains three kinds of object, none of which copies data:

- ``<table>_files``, an external table with one partition for each folder that a load has written;
- ``model_folders``, a single-row view that lists the current folders;
- ``<table>``, a view of the rows in those folders that no later merge has superseded.

After a commit, the new folders are registered and ``model_folders`` is redefined. That single statement
updates all seven views atomically. Spark constant-folds the folder lists, so other partitions are pruned.
"""

import logging
import re
from itertools import batched
from typing import Any

from pyspark.sql import Row, SparkSession

from touchline.runtime import get_file_system, hadoop_path
from touchline.sources.model import REVISION_KEYS, get_storage_schema
from touchline.sources.schemas import MODEL_SCHEMAS
from touchline.sources.store import REMOVED, REVISION, Store, get_delta_folders

log = logging.getLogger(__name__)

# Folder under the store root with one subfolder for each namespace the store is published to.
_NAMESPACES_FOLDER = "_namespaces"
_CURRENT_FOLDERS_TABLE = "model_folders"
_PARTITIONS_PER_STATEMENT = 200


class TableNameConflictError(ValueError):
    """Raised when a namespace already uses the model's table names for other objects."""


def publish_model(spark: SparkSession, location: str, namespace: str) -> None:
    """Publish the model at ``location`` as views, such as ``<namespace>.equipe``, that later loads refresh.

    This is idempotent: the namespace and views are created only if missing. Names already used by other
    objects raise ``TableNameConflictError``. The views last as long as the session's catalog: with a
    shared metastore they are visible to every client and refreshed by loads from any process that uses it.
    If a load fails between its commit and the refresh, the views show the complete previous snapshot
    until this function or the next load runs.
    """
    if not re.fullmatch(r"[A-Za-z0-9_]+", namespace):
        raise ValueError(
            f"a namespace has only letters, digits and underscores, unlike {namespace!r}"
        )
    store = open_loaded_store(spark, location)
    namespace = namespace.lower()
    _refresh_namespace(store, namespace)
    get_file_system(spark, location).mkdirs(
        hadoop_path(spark, _namespace_path(store, namespace))
    )


def commit_model(store: Store, **changes: Any) -> None:
    """Commit the changes with ``Store.commit``, then refresh the model's published namespaces."""
    store.commit(**changes)
    refresh_namespaces(store)


def refresh_namespaces(store: Store) -> None:
    """Update every namespace the store is published to with its latest commit."""
    spark = store.spark
    namespaces_dir = f"{store.location}/{_NAMESPACES_FOLDER}"
    fs = get_file_system(spark, namespaces_dir)
    if fs.exists(hadoop_path(spark, namespaces_dir)):
        for status in fs.listStatus(hadoop_path(spark, namespaces_dir)):
            try:
                _refresh_namespace(
                    _open_qualified_store(spark, store.location),
                    status.getPath().getName(),
                )
            except TableNameConflictError as error:
                # A copied store inherits the original's namespace list. It must not overwrite or fail on them.
                log.warning("no names follow %s: %s", store.location, error)


def open_loaded_store(spark: SparkSession, location: str) -> Store:
    """Open the store of a loaded model by its fully qualified path, which external tools require."""
    store = _open_qualified_store(spark, location)
    if not all(table in store for table in MODEL_SCHEMAS):
        raise ValueError(
            f"{location} holds no loaded model; plain tables must be imported first"
        )
    return store


def _open_qualified_store(spark: SparkSession, location: str) -> Store:
    """Open a store by its fully qualified path, since the catalog resolves relative paths against its warehouse."""
    return Store(
        spark,
        get_file_system(spark, location)
        .makeQualified(hadoop_path(spark, location))
        .toString(),
    )


def _namespace_path(store: Store, namespace: str) -> str:
    return f"{store.location}/{_NAMESPACES_FOLDER}/{namespace}"


def _refresh_namespace(store: Store, namespace: str) -> None:
    spark = store.spark
    published = _get_published_state(store, namespace)
    if published is None:
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {sql_literal(_namespace_path(store, namespace))}"
        )
    if published is None or published.version != store.version:
        select_exprs = [
            f"{sql_literal(store.location)} AS location",
            f"{store.version} AS version",
        ]
        for table in MODEL_SCHEMAS:
            folders = store.folders(table)
            _register(
                store, namespace, table, set(published[table]) if published else set()
            )
            select_exprs += [f"{_folder_labels_sql(store, folders)} AS {table}"]
            select_exprs += [
                f"{_folder_labels_sql(store, get_delta_folders(folders))} AS {table}_revising"
            ]
        # Use ALTER VIEW, because replacing the view would leave it briefly missing.
        spark.sql(
            f"{'ALTER' if published else 'CREATE'} VIEW `{namespace}`.{_CURRENT_FOLDERS_TABLE} AS SELECT {', '.join(select_exprs)}"
        )
    for table in MODEL_SCHEMAS:
        if not spark.catalog.tableExists(f"`{namespace}`.{table}"):
            spark.sql(
                f"CREATE VIEW `{namespace}`.{table} AS {_current_rows_sql(namespace, table)}"
            )


def _get_published_state(store: Store, namespace: str) -> Row | None:
    """Return the namespace's ``model_folders`` row, or None if nothing is published yet. Raise on name conflicts."""
    catalog = store.spark.catalog
    if catalog.tableExists(f"`{namespace}`.{_CURRENT_FOLDERS_TABLE}"):
        published = store.spark.table(f"`{namespace}`.{_CURRENT_FOLDERS_TABLE}").first()
        if published.location != store.location:
            raise TableNameConflictError(
                f"the namespace {namespace} shows the model at {published.location}"
            )
        return published
    if conflicts := [
        table
        for table in MODEL_SCHEMAS
        if catalog.tableExists(f"`{namespace}`.{table}")
    ]:
        raise TableNameConflictError(
            f"the namespace {namespace} has other tables called {', '.join(conflicts)}"
        )
    return None


def _register(store: Store, namespace: str, table: str, known: set[str]) -> None:
    """Register folders not in ``known`` as partitions. The views ignore them until ``model_folders`` lists them."""
    files_table = f"`{namespace}`.{table}_files"
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}"
        for field in get_storage_schema(table)
    )
    store.spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {files_table} ({columns_ddl}, {REMOVED} boolean, {REVISION} int, folder string)
        USING parquet PARTITIONED BY (folder) LOCATION {sql_literal(f"{_namespace_path(store, namespace)}/{table}")}"""
    )
    new_folders = [
        folder
        for folder in store.folders(table)
        if _folder_label(store, folder) not in known
    ]
    for batch in batched(new_folders, _PARTITIONS_PER_STATEMENT):
        partitions = (
            f"PARTITION (folder = '{_folder_label(store, path)}') LOCATION {sql_literal(path)}"
            for path in batch
        )
        store.spark.sql(
            f"ALTER TABLE {files_table} ADD IF NOT EXISTS {' '.join(partitions)}"
        )


def _current_rows_sql(namespace: str, table: str) -> str:
    def build_scan_sql(folders: str) -> str:
        folders_sql = f"(SELECT {folders} FROM `{namespace}`.{_CURRENT_FOLDERS_TABLE})"
        return f"(SELECT * FROM `{namespace}`.{table}_files WHERE array_contains({folders_sql}, folder))"

    query = f"SELECT {', '.join(f'`{name}`' for name in get_storage_schema(table).names)} FROM {build_scan_sql(table)} held"
    if table not in REVISION_KEYS:
        return query
    keys = ", ".join(REVISION_KEYS[table])
    join_condition = " AND ".join(
        f"held.{key} <=> later.{key}" for key in REVISION_KEYS[table]
    )
    return f"""{query}
        LEFT ANTI JOIN (SELECT {keys}, max({REVISION}) newest FROM {build_scan_sql(f"{table}_revising")} GROUP BY {keys}) later
        ON {join_condition} AND coalesce(held.{REVISION}, 0) < later.newest
        WHERE held.{REMOVED} IS NOT TRUE"""


def _folder_label(store: Store, folder: str) -> str:
    return re.sub(r"\W", "_", folder.removeprefix(f"{store.location}/"))


def _folder_labels_sql(store: Store, folders: list[str]) -> str:
    return f"CAST(array({', '.join(sql_literal(_folder_label(store, folder)) for folder in folders)}) AS array<string>)"


def sql_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, escaping it against variable substitution as well."""
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", text) + "'"
