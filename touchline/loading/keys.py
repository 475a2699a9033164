"""Surrogate primary keys for new model rows.

Hashed keys would need no coordination, but 64 bits start to collide at a few billion rows. Both
schemes here are collision-free and deterministic regardless of input row order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, shiftleft, shiftright

from touchline.operators.groups import explode_variants, union_by_name
from touchline.operators.ordering import assign_range_starts, number_rows
from touchline.runtime import materialize
from touchline.sources.model import Model, read_stored_model
from touchline.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from touchline.sources.store import Store

# Team order within a load: teams with their own fixture list, then those that appear only as opponents.
FIRST_SEEN_ORDER = ("role", "row_id")

# Stored keys are bucketed into ranges of 2 ** _RANGE_BITS values, more than any load needs.
_RANGE_BITS = 48


class KeyGenerator(Protocol):
    def assign(self, df: DataFrame, table: str, load_cols: Sequence[str]) -> DataFrame:
        """Add the table's primary key. Requires a ``row_id`` column, plus ``role`` for teams."""

    def assign_by_slice(
        self, df: DataFrame, table: str, slice_cols: Sequence[str], slices: DataFrame
    ) -> DataFrame:
        """Like ``assign``, without reshuffling rows joined on ``slice_cols``. ``slices`` has row counts in ``lines``."""

    def statistics_key(self, player_key: Column) -> Column:
        """Derive the statistics key from a player key generated by ``assign``."""

    def home_result_key(self, match_key: Column) -> Column:
        """Derive the home result key from a match key generated by ``assign``. The away result uses the next key."""


class RowIdKeyGenerator:
    """Derives keys from the unique ``row_id`` of the staged source row, without a shuffle.

    Each staged row yields two teams and two results, so those keys use the lowest bit to distinguish them.
    """

    def assign(self, df: DataFrame, table: str, load_cols: Sequence[str]) -> DataFrame:
        key = (
            shiftleft("row_id", 1) + col("role") if table == "equipe" else col("row_id")
        )
        return df.withColumn(PRIMARY_KEYS[table], key)

    def assign_by_slice(
        self, df: DataFrame, table: str, slice_cols: Sequence[str], slices: DataFrame
    ) -> DataFrame:
        return self.assign(df, table, slice_cols)

    def statistics_key(self, player_key: Column) -> Column:
        return player_key

    def home_result_key(self, match_key: Column) -> Column:
        return shiftleft(match_key, 1)


@dataclass(frozen=True)
class SequentialKeyGenerator:
    """Generates sequential keys above each table's high-water mark (``highest``), by load and first-seen order."""

    highest: Mapping[str, int]

    @classmethod
    def for_store(cls, store: Store) -> SequentialKeyGenerator:
        """Resume after a store's existing keys, scanning only rows written since the last committed ``note``."""
        key_state = store.progress.get("keys", {"version": 0, "highest": {}})
        return cls.after(
            read_stored_model(store.written_after(key_state["version"])),
            key_state["highest"],
        )

    def note(self, store: Store) -> dict:
        """Return the store version and high-water marks to commit as progress with the new rows."""
        return {"keys": {"version": store.version, "highest": dict(self.highest)}}

    @classmethod
    def after(
        cls, model: Model, at_least: Mapping[str, int] | None = None
    ) -> SequentialKeyGenerator:
        """Resume after the stored primary and foreign keys, so that no new key matches an orphaned foreign key.

        Outlier keys far above the rest are ignored, since continuing from them could overflow.
        """
        used_keys = union_by_name(
            _extract_keys(model[table], table) for table in PRIMARY_KEYS
        ).filter(col("key") > 0)
        lower_bounds = dict.fromkeys(PRIMARY_KEYS, 0) | dict(at_least or {})
        range_maxima = {
            table: {bound >> _RANGE_BITS: bound}
            for table, bound in lower_bounds.items()
        }
        for table, range_id, max_key in (
            used_keys.groupBy("table", shiftright("key", _RANGE_BITS))
            .max("key")
            .collect()
        ):
            if max_key > lower_bounds[table]:
                range_maxima[table][range_id] = max_key
        return cls(
            {
                table: _last_key_before_free_range(maxima)
                for table, maxima in range_maxima.items()
            }
        )

    def assign(self, df: DataFrame, table: str, load_cols: Sequence[str]) -> DataFrame:
        key = PRIMARY_KEYS[table]
        order_cols = FIRST_SEEN_ORDER if table == "equipe" else ["row_id"]
        return number_rows(df.orderBy(*load_cols, *order_cols), key).withColumn(
            key, col(key) + self.highest[table]
        )

    def assign_by_slice(
        self, df: DataFrame, table: str, slice_cols: Sequence[str], slices: DataFrame
    ) -> DataFrame:
        key = PRIMARY_KEYS[table]
        slice_starts = assign_range_starts(
            slices.select(*slice_cols, "lines").orderBy(*slice_cols), "lines", key
        ).drop("lines")
        row_offset = (
            row_number().over(Window.partitionBy(*slice_cols).orderBy("row_id")) - 1
        )
        joined = df.join(slice_starts.hint("merge"), list(slice_cols))
        return materialize(
            joined.withColumn(key, col(key) + row_offset + self.highest[table])
        )

    def statistics_key(self, player_key: Column) -> Column:
        return player_key - self.highest["joueur"] + self.highest["statistiquejoueur"]

    def home_result_key(self, match_key: Column) -> Column:
        return (
            (match_key - self.highest["rencontre"]) * 2
            - 1
            + self.highest["resultatmatch"]
        )


def _extract_keys(df: DataFrame, table: str) -> DataFrame:
    """Return every primary and foreign ``key`` value in ``df``, with the ``table`` it refers to."""
    key_tables = {PRIMARY_KEYS[table]: table} | {
        fk.column: fk.parent for fk in FOREIGN_KEYS if fk.table == table
    }
    return df.select(
        explode_variants(
            *(
                {"table": lit(parent), "key": col(name)}
                for name, parent in key_tables.items()
            )
        )
    )


def _last_key_before_free_range(max_key_by_range: Mapping[int, int]) -> int:
    return min(
        key
        for range_id, key in max_key_by_range.items()
        if range_id + 1 not in max_key_by_range
    )
