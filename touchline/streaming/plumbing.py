"""Sources and exactly-once sinks shared by the streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from touchline.runtime import materialize, short_lived_tables
from touchline.sources.schemas import SCHEMAS
from touchline.sources.store import PART, Store
from touchline.sources.tables import read_table, table_path

# State store defaults, applied unless already set on the session.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

CommitFn = Callable[..., None]
MergeFn = Callable[[Store, DataFrame, CommitFn], None]


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    staging_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches for a backfill.

    A table with enough files is streamed in place. Otherwise it is repartitioned into
    ``staging_dir``. The copy is written only once, so a restarted stream sees the same files.
    """
    df = read_table(spark, data_dir, table)
    path = table_path(data_dir, table)
    if len(df.inputFiles()) < num_batches:
        staging_store = Store(spark, staging_dir)
        if table not in staging_store:
            staging_store.commit(
                replace={
                    table: df.repartition(
                        max(num_batches, spark.sparkContext.defaultParallelism)
                    )
                }
            )
        df = staging_store.read(table)
        path = staging_store.folders(table)[0]
    return read_parquet_stream(
        spark, path, table, math.ceil(len(df.inputFiles()) / num_batches)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def merge_into_store(
    stream: DataFrame, location: str, merge_fn: MergeFn
) -> DataStreamWriter:
    """Return a writer that calls ``merge_fn(store, batch, commit)`` once per micro-batch.

    ``commit`` records the batch ID along with the tables, which makes the sink idempotent: a batch
    that Spark replays after a restart is detected and skipped.
    """
    spark = stream.sparkSession
    store = Store(spark, location)

    @short_lived_tables(spark)
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Even a skipped batch must be computed, or upstream stateful operators miss its updates.
        # Read it back outside the stream's session, which may have adaptive query execution disabled.
        materialized = materialize(batch, spark)
        last_batch_id = store.progress.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the tables at {location} are ahead of their checkpoint; start at a new location"
            )
        if batch_id > last_batch_id:
            store.size_for(materialized)
            merge_fn(
                store,
                materialized,
                partial(store.commit, progress={"batch_id": batch_id}),
            )
            store.compact()

    return stream.writeStream.option(
        "checkpointLocation", f"{location}/_checkpoint"
    ).foreachBatch(process_batch)


def upsert_aggregate(
    stream: DataFrame, location: str, table: str, keys: Sequence[str], period: str
) -> DataStreamWriter:
    """Upsert a per-league streaming aggregate into ``table``, writing only the rows that changed."""
    conf = stream.sparkSession.conf
    for name, value in _STATE_SETTINGS.items():
        conf.set(name, conf.get(name, value))

    def merge_batch(store: Store, updates: DataFrame, commit: CommitFn) -> None:
        partition_key = store.part_key(col(period), col("league"))
        commit(
            append={table: updates.withColumn(PART, partition_key)}, keys={table: keys}
        )

    return merge_into_store(stream, location, merge_batch).outputMode("update")
