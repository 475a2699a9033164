"""Run queries against a sharded dataset: a task loads one shard and streams its queries through in batches.

Each row is shuffled once regardless of the number of queries, and a task holds one shard and one
batch of queries in memory at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct

from touchline.operators.groups import union_by_name

# Takes a shard's rows and returns a handler for one batch of its queries.
QueryHandlerFactory = Callable[
    [pa.Table], Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
]


def query_shards(
    members: DataFrame,
    queries: DataFrame,
    shard_columns: Sequence[str],
    sort_column: str,
    num_partitions: int,
    handler_factory: QueryHandlerFactory,
    schema: str,
) -> DataFrame:
    """Run each query against its target shard and return the results.

    Both DataFrames identify the shard by the integer ``shard_columns``. ``handler_factory`` receives the
    members sorted by ``sort_column``. A shard with no members or no queries produces no output.
    """

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *shard_columns, struct(*df.drop(*shard_columns).columns).alias(name)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(
            _split_batches_by_shard(batches, shard_columns), key=lambda chunk: chunk[0]
        ):
            member_batches, handler = [], None
            for _, is_member, batch in chunks:
                if is_member:
                    member_batches.append(batch)
                elif member_batches:
                    handler = handler or handler_factory(
                        pa.Table.from_batches(member_batches)
                    )
                    yield from handler(batch)

    combined = union_by_name(
        [pack_as_struct(members, "member"), pack_as_struct(queries, "query")]
    ).repartition(num_partitions, *shard_columns)
    return combined.sortWithinPartitions(
        *shard_columns, isnull("member"), f"member.{sort_column}"
    ).mapInArrow(process_partition, schema)


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch], shard_columns: Sequence[str]
) -> Iterator[tuple[list[int], bool, pa.RecordBatch]]:
    """Split batches at shard boundaries and between each shard's member and query rows."""
    for batch in filter(len, batches):
        is_member = batch["member"].is_valid().to_numpy(zero_copy_only=False)
        keys = np.column_stack(
            [*(batch[name].to_numpy() for name in shard_columns), is_member]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            rows = batch["member" if is_member[start] else "query"][start:stop]
            yield keys[start, :-1].tolist(), is_member[
                start
            ], pa.RecordBatch.from_struct_array(rows)
