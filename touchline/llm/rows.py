"""Helpers for keying rows whose ids may be null or duplicated, and for mapping a function over a text column."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnull, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def row_key(id_column: str, *content_columns: Column | str) -> Column:
    """Build a non-null key that sorts by id with nulls last and is shared only by duplicate rows."""
    digest = xxhash64(*content_columns)
    return struct(
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        digest.alias("digest"),
    )


def pack_rows(df: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and pack all input columns into a ``row`` struct to avoid column name collisions."""
    return df.select(key.alias("key"), struct("*").alias("row"))


def unpack_rows(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, replacing any columns of the same name."""
    row = col("row")
    for name, value in result_columns.items():
        row = row.withField(f"`{name}`", value)
    return df.select(row.alias("row")).select("row.*")


def map_texts(
    function: Callable[[bytes], object], result_type: str, text: Column | str
) -> Column:
    """Apply ``function`` to each text's UTF-8 bytes in a batched Arrow UDF, treating null as empty."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_py() or b"") for text in texts], arrow_type)

    # Mark the UDF non-deterministic so that a downstream filter does not cause it to be evaluated twice.
    return apply.asNondeterministic()(
        (col(text) if isinstance(text, str) else text).cast("binary")
    )


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items of the given sizes into consecutive slices that exceed ``budget`` by at most their last item."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // budget, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i`` into one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )
