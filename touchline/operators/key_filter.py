"""Map-side filtering by key, which avoids shuffling wide rows to join them with a key set.

A small key set is broadcast directly. A large one becomes a blocked Bloom filter (Putze, Sanders and
Singler, 2007): a key hashes to a block of eight 64-bit words and sets one bit in each. The blocks are a
table that Spark builds by aggregation and probes with a broadcast join, at two bytes per key.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from touchline.runtime import (
    MAX_BROADCAST_ROWS,
    MAX_FILTER_BYTES,
    materialize,
    get_size_limit,
)

_WORD_COLUMNS = [f"_word{i}" for i in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)
# Gives a false positive rate of about 0.1%; doubling the keys per block raises it to about 3%.
_KEYS_PER_BLOCK = 32


class KeyFilter:
    """Membership filter for the single-column DataFrame ``keys``. Allows false positives but no false negatives.

    The broadcast size is bounded by ``MAX_BROADCAST_ROWS`` and ``MAX_FILTER_BYTES``. Exceeding the
    filter's capacity only raises the false positive rate. Null keys never match. ``keys`` is read
    more than once, so it should be cheap to evaluate.
    """

    def __init__(self, keys: DataFrame):
        spark = keys.sparkSession
        (self._field,), keys = keys.schema, keys.toDF("_key").dropna()
        self.size = keys.count()
        self._table, self._blocks = keys, None
        if self.size > get_size_limit(spark, MAX_BROADCAST_ROWS):
            max_blocks = max(1, get_size_limit(spark, MAX_FILTER_BYTES) // _BLOCK_BYTES)
            self._blocks = min(math.ceil(self.size / _KEYS_PER_BLOCK), max_blocks)
            block, masks = self._place(col("_key"))
            words = (
                bit_or(mask).alias(word) for word, mask in zip(_WORD_COLUMNS, masks)
            )
            self._table = materialize(keys.groupBy(block.alias("_block")).agg(*words))

    def admitted(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the set. The key column must have the same name as in ``keys``."""
        return df.join(broadcast(self._table), self._matches(), "left_semi")

    def refused(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``admitted``: rows whose key is definitely not in the set."""
        return df.join(broadcast(self._table), self._matches(), "left_anti")

    def _matches(self) -> list[Column]:
        # Cast to the key type, because equal numbers of different types hash differently.
        key = col(self._field.name).try_cast(self._field.dataType)
        if self._blocks is None:
            return [key == col("_key")]
        block, masks = self._place(key)
        bit_checks = [
            col(word).bitwiseAND(mask) != 0 for word, mask in zip(_WORD_COLUMNS, masks)
        ]
        return [block == col("_block"), key.isNotNull(), *bit_checks]

    def _place(self, key: Column) -> tuple[Column, list[Column]]:
        """Return a key's block index and one bit mask per word, each selected by six bits of a second hash."""
        bit_offsets = (
            shiftright(xxhash64(key, lit(1)), 6 * i).bitwiseAND(63)
            for i in range(len(_WORD_COLUMNS))
        )
        masks = [
            call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))
            for offset in bit_offsets
        ]
        return pmod(xxhash64(key), lit(self._blocks)), masks


class CompositeKeyFilter:
    """A ``KeyFilter`` for multi-column ``keys``, based on a hash of all key columns. Nulls match each other."""

    def __init__(self, keys: DataFrame):
        self._digest = xxhash64(
            *(col(field.name).try_cast(field.dataType) for field in keys.schema)
        ).alias("_digest")
        self._digests = KeyFilter(keys.select(self._digest))

    def admitted(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the set. The key columns must have the same names as in ``keys``."""
        return self._digests.admitted(df.select("*", self._digest)).drop("_digest")

    def refused(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``admitted``: rows whose key is definitely not in the set."""
        return self._digests.refused(df.select("*", self._digest)).drop("_digest")
