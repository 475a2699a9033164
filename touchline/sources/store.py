"""A Parquet table store with atomic multi-table commits.

Plain Parquet has no transactions, but a load must never expose a mix of new and old tables.
Every write therefore goes to a new subfolder, and a small manifest, written last, lists the
folders that make up each table::

    <location>/_manifests/00000002.json
    <location>/00000002-5c1e77ab/equipe/part=2021-0/...

A job that fails before writing its manifest has no visible effect, readers get snapshot isolation,
and a change to one season reuses the other folders without reading them. Files are never deleted.
"""

from __future__ import annotations

import copy
import fnmatch
import json
import logging
import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from touchline.operators.groups import join_null_safe, union_by_name, drop_superseded
from touchline.runtime import (
    MAX_BUCKET_BYTES,
    run_concurrently,
    get_file_system,
    hadoop_path,
    scanned_bytes,
    new_scratch_path,
    get_size_limit,
)
from touchline.sources.tables import empty_frame

log = logging.getLogger(__name__)

PART = "part"
# Tombstone flag in keyed tables: marks all rows of a key as deleted.
REMOVED = "_removed"
REVISION = "_revision"
_ATTEMPT_PATTERN = re.compile("[0-9]{8}-[0-9a-f]{8}")
_CORES_PER_BUCKET = 16
_MAX_FOLDERS_PER_PARTITION = 64
_MAX_LEAGUES_PER_FILTER = 100

Tables = Mapping[str, DataFrame]


class Store:
    """A snapshot of the Parquet tables at ``location``, as of when this object was opened or last committed.

    A DataFrame with a ``part`` column is written with one folder per partition, which can be read or
    replaced independently. ``buckets`` is the number of hash buckets per year in ``part_key``. The
    default scales with the cluster size, ``size_for`` increases it for large inputs, and it is fixed
    once the first partition is written. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self._files = get_file_system(spark, self.location)
        manifests = [
            name for name in self._list("_manifests") if name.endswith(".json")
        ]
        if manifests:
            self._manifest = json.loads(self._read_text(f"_manifests/{max(manifests)}"))
        else:
            buckets = buckets or max(
                1, spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET
            )
            self._manifest = {
                "version": 0,
                "buckets": buckets,
                "progress": {},
                "tables": {},
            }

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    @property
    def version(self) -> int:
        return self._manifest["version"]

    @property
    def progress(self) -> Mapping:
        """The writer's progress metadata, committed atomically with its rows."""
        return self._manifest["progress"]

    def size_for(self, *inputs: DataFrame) -> None:
        """Add buckets until each gets at most ``MAX_BUCKET_BYTES`` of input. No-op once a partition is written."""
        if not self._parts():
            required_buckets = math.ceil(
                sum(map(scanned_bytes, inputs))
                / get_size_limit(self.spark, MAX_BUCKET_BYTES)
            )
            self._manifest = {
                **self._manifest,
                "buckets": max(self._manifest["buckets"], required_buckets),
            }

    def part_key(self, period: Column, bucket_key: Column) -> Column:
        """Build a path-safe partition key from the first year in ``period`` and the hash bucket of ``bucket_key``."""
        year = regexp_extract(period.cast("string"), r"\b(19|20)[0-9]{2}\b", 0)
        return concat_ws(
            "-",
            year,
            pmod(xxhash64(bucket_key), lit(self._manifest["buckets"])).cast("string"),
        )

    def by_season(self, df: DataFrame) -> DataFrame:
        """Add the partition column, derived from each row's league and season."""
        return df.withColumn(PART, self.part_key(col("season"), col("league")))

    def folders(self, table: str, parts: Collection[str] | None = None) -> list[str]:
        """List a table's current folders, optionally limited to the given partitions."""
        folder_entries = self._manifest["tables"][table]["folders"]
        return [
            f"{self.location}/{folder}"
            for part, folder in folder_entries
            if parts is None or part in parts
        ]

    def read(
        self,
        table: str,
        parts: Collection[str] | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table without its ``part`` column, optionally limited to ``parts`` or to rows matching ``keys_df``."""
        entry = self._manifest["tables"][table]
        schema = StructType.fromJson(entry["schema"])
        folders = self.folders(table, parts)
        df = self._scan(schema, folders) if folders else empty_frame(self.spark, schema)
        df = (
            _filter_matching_rows(df, keys_df)
            if keys_df is not None and folders
            else df
        )
        if not entry.get("keys"):
            return df
        if delta_folders := get_delta_folders(folders):
            revisions_df = self._scan(schema, delta_folders) if keys_df is None else df
            df = drop_superseded(df, revisions_df, entry["keys"], REVISION)
        return df.filter(~col(REMOVED).eqNullSafe(True)).drop(REVISION, REMOVED)

    def written_after(self, version: int) -> Store:
        """Return a view for incremental reads, containing only the folders added after ``version``."""
        tables = self._manifest["tables"].items()
        new_folders = {
            name: [entry for entry in table["folders"] if int(entry[1][:8]) > version]
            for name, table in tables
        }
        return self._with_tables(
            {name: {**table, "folders": new_folders[name]} for name, table in tables}
        )

    def read_like(
        self,
        table: str,
        batch_df: DataFrame,
        parts: Collection[str],
        on: Sequence[str] = (),
    ) -> DataFrame:
        """Read the target partitions of a merge, optionally limited to rows matching the batch on the ``on`` keys.

        If the table does not exist yet, return an empty DataFrame with the batch's schema.
        """
        return (
            self.read(table, parts, batch_df.select(*on) if on else None)
            if table in self
            else batch_df.limit(0)
        )

    def season_parts(self, df: DataFrame) -> set[str]:
        """Return the partitions for the league seasons in ``df``."""
        return collect_partitions(self.by_season(df))

    def parts_of(self, league: str | None, season: str | None) -> set[str]:
        """Return the partitions that may contain the given league and season. None matches any value."""
        key_df = self.spark.range(1).select(
            lit(league or "").alias("league"), lit(season or "").alias("season")
        )
        year, bucket = self.by_season(key_df).first()[PART].split("-")
        pattern = (
            f"{'*' if season is None else year}-{'*' if league is None else bucket}"
        )
        return set(fnmatch.filter(self._parts(), pattern))

    def commit(
        self,
        *,
        replace: Tables | None = None,
        append: Tables | None = None,
        parts: Collection[str] | None = None,
        keys: Mapping[str, Sequence[str]] | None = None,
        progress: Mapping | None = None,
        verify: Callable[[Store], None] | None = None,
    ) -> None:
        """Write the DataFrames and publish them atomically.

        With ``parts``, a partitioned DataFrame in ``replace`` overwrites only those partitions. Appending to
        a table with ``keys`` is an upsert: new rows supersede all earlier rows with the same key, so a merge
        writes only its changes. ``verify`` receives a view of the pending state and may raise to abort the commit.
        """
        replace, append = replace or {}, append or {}
        tables = dict(self._manifest["tables"])
        keys = {name: entry.get("keys") for name, entry in tables.items()} | dict(
            keys or {}
        )
        dfs = {**replace, **append}
        dfs |= {
            name: self._as_revision(keyed_df)
            for name, keyed_df in dfs.items()
            if keys.get(name)
        }
        attempt_id = f"{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        written_folders = run_concurrently(
            self.spark, lambda name: self._write(dfs[name], f"{attempt_id}/{name}"), dfs
        )
        for (name, df), folders in zip(dfs.items(), written_folders):
            retained_folders = tables[name]["folders"] if name in tables else []
            if name in replace:
                is_partial = parts is not None and PART in df.columns
                retained_folders = [
                    (part, folder)
                    for part, folder in retained_folders
                    if is_partial and part not in parts
                ]
            schema = StructType([field for field in df.schema if field.name != PART])
            tables[name] = {
                "schema": schema.jsonValue(),
                "folders": retained_folders + folders,
                "keys": keys.get(name),
            }
        if verify:
            verify(self._with_tables(tables))
        self._publish(tables=tables, progress={**self.progress, **(progress or {})})
        log.info("published %s in %s/%s", ", ".join(dfs), self.location, attempt_id)

    def create(self, schemas: Mapping[str, StructType]) -> None:
        """Create empty tables with the given schemas, skipping those that already exist."""
        new_tables = {
            name: {"schema": schemas[name].jsonValue(), "folders": []}
            for name in schemas
            if name not in self
        }
        if new_tables:
            self._publish(tables={**self._manifest["tables"], **new_tables})

    def compact(self, most_folders: int = _MAX_FOLDERS_PER_PARTITION) -> None:
        """Rewrite partitions that span more than ``most_folders`` folders, dropping superseded rows."""
        for table, entry in self._manifest["tables"].items():
            folder_counts = Counter(
                part for part, _ in entry["folders"] if part is not None
            )
            if parts := [
                part for part, count in folder_counts.items() if count > most_folders
            ]:
                df = union_by_name(
                    self.read(table, [part]).withColumn(PART, lit(part))
                    for part in parts
                )
                self.commit(replace={table: df.hint("rebalance", PART)}, parts=parts)

    def unused_folders(self) -> list[str]:
        """List folders of superseded or aborted writes, which a retention job can delete once no reader needs them."""
        referenced = {
            folder.split("/")[0]
            for table in self._manifest["tables"].values()
            for _, folder in table["folders"]
        }
        candidates = [
            name
            for name in self._list("")
            if _ATTEMPT_PATTERN.fullmatch(name) and int(name[:8]) <= self.version
        ]
        return [
            f"{self.location}/{name}" for name in candidates if name not in referenced
        ]

    def _parts(self) -> set[str]:
        return {
            part
            for table in self._manifest["tables"].values()
            for part, _ in table["folders"]
            if part
        }

    def _with_tables(self, tables: Mapping) -> Store:
        view = copy.copy(self)
        view._manifest = {**self._manifest, "tables": tables}
        return view

    def _as_revision(self, df: DataFrame) -> DataFrame:
        flagged_df = df if REMOVED in df.columns else df.withColumn(REMOVED, lit(False))
        return flagged_df.withColumn(REVISION, lit(self.version + 1))

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def _write(self, df: DataFrame, folder: str) -> list[tuple[str | None, str]]:
        output_path = f"{self.location}/{folder}"
        if PART not in df.columns:
            df.write.parquet(output_path)
            return [(None, folder)]
        # With one bucket, each task writes one file per year, so a full shuffle is not worthwhile.
        # With more, rebalancing produces well-sized files and splits skewed partitions.
        if self._manifest["buckets"] > 1:
            df = df.hint("rebalance", PART)
        # Sorting lets a reader skip the row groups of other leagues.
        sort_columns = [name for name in (PART, "league") if name in df.columns]
        df.sortWithinPartitions(*sort_columns).write.partitionBy(PART).parquet(
            output_path
        )
        partition_dirs = [
            name for name in self._list(folder) if name.startswith(f"{PART}=")
        ]
        return [
            (name.removeprefix(f"{PART}="), f"{folder}/{name}")
            for name in partition_dirs
        ]

    def _publish(self, **changes) -> None:
        manifest = {**self._manifest, **changes, "version": self.version + 1}
        temp_path = self._path(f"_manifests/{uuid.uuid4().hex}.draft")
        final_path = self._path(f"_manifests/{manifest['version']:08d}.json")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise RuntimeError(
                f"another job has written to {self.location} since it was opened"
            )
        self._manifest = manifest

    def _path(self, relative_path: str):
        return hadoop_path(self.spark, f"{self.location}/{relative_path}")

    def _list(self, relative_path: str) -> list[str]:
        if not self._files.exists(path := self._path(relative_path)):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def _read_text(self, relative_path: str) -> str:
        stream = self._files.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def publish(table: str, df: DataFrame, location: str | None = None) -> DataFrame:
    """Write one table to the store at ``location``, by default a new scratch folder, and read it back."""
    store = Store(df.sparkSession, location or new_scratch_path(df.sparkSession, table))
    store.commit(replace={table: df})
    return store.read(table)


def publish_summary(
    table: str, summary_df: DataFrame, location: str | None = None
) -> None:
    """Publish a small aggregate DataFrame, such as a model's score, and log its rows."""
    for row in publish(table, summary_df, location).collect():
        log.info(
            "%s: %s",
            table,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )


def collect_partitions(df: DataFrame) -> set[str]:
    """Collect the distinct partition values. The result is bounded by years times buckets, regardless of row count."""
    return {row[PART] for row in df.select(PART).distinct().collect()}


def _filter_matching_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join on ``keys_df``. Data is sorted by league, so small batches also filter by league to skip row groups."""
    if "league" in keys_df.columns:
        leagues = [
            league
            for (league,) in keys_df.select("league")
            .distinct()
            .take(_MAX_LEAGUES_PER_FILTER + 1)
        ]
        if len(leagues) <= _MAX_LEAGUES_PER_FILTER and None not in leagues:
            df = df.filter(col("league").isin(leagues))
    return join_null_safe(df, keys_df.distinct(), keys_df.columns, "left_semi")


def get_delta_folders(folders: Sequence[str]) -> list[str]:
    """Return all but the first (base) folder of each partition. Only these can supersede earlier rows."""
    return sorted(
        set(folders)
        - set(
            {folder.rpartition("/")[2]: folder for folder in reversed(folders)}.values()
        )
    )
