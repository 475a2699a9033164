"""Commit incremental changes to a stored model at a cost proportional to the change, not the model.

Changes that are small relative to their partition use merge-on-read: new rows are appended with a tombstone
for each deleted key, and readers merge those few keys with the partition. Larger changes use copy-on-write:
the partition is rewritten, which costs little more and leaves readers nothing to merge.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from touchline.operators.groups import join_null_safe, union_by_name, sum_by_keys
from touchline.sources.named_tables import commit_model, refresh_namespaces
from touchline.sources.store import PART, REMOVED, Store, Tables

# Rewrite a partition once inserted and deleted rows reach 1 / _REWRITE_RATIO of its row count.
_REWRITE_RATIO = 4
# A partition is also compacted after this many small changes.
_MOST_REVISIONS = 16


class TableChange(NamedTuple):
    """Upserts and deletes for one league-season table, where newer rows supersede older ones with the same ``keys``.

    Stored rows are deleted if they match a row in ``dropped``, whose columns are a subset of the keys.
    """

    keys: Sequence[str]
    added: DataFrame
    dropped: DataFrame | None = None


class AffectedPartitions(NamedTuple):
    """The partitions affected by a change, split into those to rewrite and those to append to."""

    rewritten: set[str]
    revised: set[str]


def plan_partition_writes(
    store: Store, parts: set[str], held: DataFrame, changed: DataFrame
) -> AffectedPartitions:
    """Choose rewrite or append for each of ``parts`` by comparing its existing (``held``) and ``changed`` row counts.

    Only the league and season columns are read, and one row per partition is collected.
    """
    inputs = {"held": held, "changed": changed}
    row_counts = sum_by_keys(
        [PART],
        *(
            store.by_season(inputs[name]).select(PART, lit(1).alias(name))
            for name in inputs
        ),
    )
    below_threshold = row_counts.filter(col("changed") * _REWRITE_RATIO < col("held"))
    append_parts = parts & {row[PART] for row in below_threshold.collect()}
    return AffectedPartitions(parts - append_parts, append_parts)


def commit_changes(
    store: Store,
    changes: Mapping[str, TableChange],
    parts: AffectedPartitions,
    append: Tables | None = None,
    replace: Tables | None = None,
    progress: Mapping | None = None,
) -> None:
    """Apply the changes in a single commit. All changes must fall within ``parts``.

    ``append`` and ``replace`` are for unpartitioned tables; empty appends are skipped.
    """

    def build_rows_to_write(table: str, change: TableChange) -> DataFrame:
        if table not in store:
            return change.added
        retained = store.read(table, parts.rewritten)
        tombstones = []
        if (delete_keys := change.dropped) is not None:
            retained = join_null_safe(
                retained, delete_keys, delete_keys.columns, "left_anti"
            )
            if parts.revised:
                deleted = join_null_safe(
                    store.read(table, parts.revised),
                    delete_keys,
                    delete_keys.columns,
                    "left_semi",
                )
                tombstones = [
                    deleted.select(*change.keys)
                    .distinct()
                    .withColumn(REMOVED, lit(True))
                ]
        return union_by_name([retained, change.added, *tombstones])

    # These rows overwrite the partitions in parts.rewritten and are appended to the other partitions.
    tables = {
        table: store.by_season(build_rows_to_write(table, change))
        for table, change in changes.items()
    }
    commit_model(
        store,
        replace={**tables, **(replace or {})},
        append={table: df for table, df in (append or {}).items() if not df.isEmpty()},
        parts=parts.rewritten,
        keys={table: list(change.keys) for table, change in changes.items()},
        progress=progress,
    )
    store.compact(_MOST_REVISIONS)
    refresh_namespaces(store)
