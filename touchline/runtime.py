"""Spark session setup, shared scratch storage and configurable size limits."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Config keys and defaults that limit how much data a single task handles. Above a limit, the
# work is distributed across tasks with identical results.
MAX_WINDOW_ROWS = "spark.touchline.maxWindowRows"
MAX_COMPONENT_EDGES = "spark.touchline.maxComponentEdges"
MAX_BROADCAST_ROWS = "spark.touchline.maxBroadcastRows"
MAX_FILTER_BYTES = "spark.touchline.maxFilterBytes"
MAX_FILE_BYTES = "spark.touchline.maxFileBytes"
MAX_BUCKET_BYTES = "spark.touchline.maxBucketBytes"
_DEFAULT_LIMITS = {
    MAX_WINDOW_ROWS: 100_000,
    MAX_COMPONENT_EDGES: 1_000_000,
    MAX_BROADCAST_ROWS: 200_000,
    MAX_FILTER_BYTES: 128_000_000,
    MAX_FILE_BYTES: 4_000_000,
    MAX_BUCKET_BYTES: 16_000_000_000,
}

# Splits skewed join partitions even if that introduces an extra shuffle.
FORCE_OPTIMIZE_SKEWED_JOIN = "spark.sql.adaptive.forceOptimizeSkewedJoin"
# Caps the bytes per Arrow batch sent to Python. A row limit is not enough when each row holds a whole page.
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    FORCE_OPTIMIZE_SKEWED_JOIN: "true",
    # These tables are highly compressed, so a few hundred kilobytes justify a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A load runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_temp_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project's tuned defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("touchline").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> SparkSession:
    """Force skew join optimization, which the jobs rely on, unless the session already configures it."""
    if spark.conf.get(FORCE_OPTIMIZE_SKEWED_JOIN, None) is None:
        spark.conf.set(FORCE_OPTIMIZE_SKEWED_JOIN, "true")
    return spark


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "8m")


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Return the session's value for a ``MAX_`` config key, or its default."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="touchline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop file system for ``path`` (local, HDFS or an object store)."""
    return hadoop_path(spark, path).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


def scanned_bytes(frame: DataFrame) -> int:
    """Return the total size of a DataFrame's file sources, based on Spark's file listing."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    return sum(
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table in the shared folder and read it back for reuse.

    Unlike a cache, the table survives executor loss. It supports column pruning and gives Spark an
    accurate size for broadcast decisions. Its folder is deleted when the enclosing ``short_lived_tables``
    block or the application ends. Pass ``spark`` to read the table back in a different session.
    """
    spark = spark or frame.sparkSession
    folder = new_scratch_path(spark, "working")
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder)
    if (temp_folders := _scoped_temp_folders.get()) is not None:
        temp_folders.append(folder)
    else:
        get_file_system(spark, folder).deleteOnExit(hadoop_path(spark, folder))
    table = spark.read.schema(frame.schema).parquet(folder)
    _materialized_folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete temporary tables that are no longer needed. DataFrames not returned by ``materialize`` are ignored."""
    for table in tables:
        if folder := _materialized_folders.pop(table, None):
            _remove_working_folder(table.sparkSession, folder)


def _remove_working_folder(spark: SparkSession, folder: str) -> None:
    get_file_system(spark, folder).delete(hadoop_path(spark, folder), True)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(frames[0].sparkSession, materialize, frames)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table has at most ``MAX_BROADCAST_ROWS`` rows. The count scans no columns."""
    return table.count() <= get_size_limit(table.sparkSession, MAX_BROADCAST_ROWS)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized table is within the row limit, or a sort-merge join otherwise.

    Without a hint, Spark uses the compressed size, which can make millions of keys look small enough to broadcast.
    """
    return table.hint("broadcast" if fits_broadcast(table) else "merge")


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables materialized in this block on exit, so they do not accumulate across loads and streams.

    Yields a function for materializing results that must outlive the block.
    """
    temp_folders, outer_context = [], copy_context()
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield lambda result: outer_context.run(materialize, result)
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            _remove_working_folder(spark, folder)


def reliable_checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint to shared storage, truncating lineage while preserving partitions and their row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a table that has fewer partitions than cores, to parallelize expensive per-row work."""
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(num_cores)
        if table.rdd.getNumPartitions() < num_cores
        else table
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
