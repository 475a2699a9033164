"""Integrity checks for the stored model, needed because Parquet does not enforce constraints."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    shiftright,
    when,
)

from touchline.functions.results import LABELS, score_label
from touchline.functions.values import coalesce_zero
from touchline.operators.groups import explode_variants, union_by_name
from touchline.operators.key_filter import CompositeKeyFilter
from touchline.runtime import materialize
from touchline.sources.model import SEASON_TABLES, Model
from touchline.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS


class IntegrityError(ValueError):
    """Raised when a model violates a key constraint or contains an unknown result label."""


class _KeyColumn(NamedTuple):
    """The primary key of the table at index ``domain`` (``slot`` 0), or a foreign key that references it."""

    domain: int
    slot: int
    table: str
    name: str

    def use(self) -> dict[str, Column]:
        return {
            "domain": lit(self.domain),
            "slot": lit(self.slot),
            "key": col(self.name),
        }

    def violations(self) -> Column:
        """Return an aggregate that counts violating rows from each key value's occurrence counts per slot."""
        if self.slot == 0:
            is_violation = col("key").isNull() | (col("uses_0") > 1)
        else:
            is_violation = col("key").isNotNull() & (col("uses_0") == 0)
        return F.sum(
            when(
                (col("domain") == self.domain) & is_violation, col(f"uses_{self.slot}")
            )
        )


def _iter_key_columns() -> Iterator[_KeyColumn]:
    for domain, (parent, primary_key) in enumerate(PRIMARY_KEYS.items()):
        yield _KeyColumn(domain, 0, parent, primary_key)
        foreign_keys = [fk for fk in FOREIGN_KEYS if fk.parent == parent]
        for slot, fk in enumerate(foreign_keys, 1):
            yield _KeyColumn(domain, slot, fk.table, fk.column)


def _find_candidate_violations(key_occurrences: DataFrame) -> DataFrame:
    """Return all occurrences of null, duplicate or orphaned keys, and of other keys in the same buckets.

    Each bucket of 64 consecutive keys is encoded as a 64-bit bitmap, so only bitmaps are shuffled. A bucket is
    valid if each parent row sets a distinct bit and foreign keys set no additional bits.
    """
    is_primary_key = col("slot") == 0
    bucketed = key_occurrences.withColumn("word", shiftright("key", 6))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), col("key").bitwiseAND(63).cast("int")
    )
    bitmaps = bucketed.groupBy("domain", "word").agg(
        count_if(is_primary_key).alias("parents"),
        coalesce_zero(bit_or(when(is_primary_key, bit))).alias("held"),
        coalesce_zero(bit_or(bit)).alias("used"),
    )
    invalid_buckets = bitmaps.filter(
        (col("parents") != bit_count("held")) | (col("used") != col("held"))
    )
    return (
        CompositeKeyFilter(materialize(invalid_buckets.select("domain", "word")))
        .admitted(bucketed)
        .drop("word")
    )


def table_row_counts(model: Model) -> DataFrame:
    """Return the row count of each of the five main tables."""
    return union_by_name(
        model[table].agg(lit(table).alias("table_name"), count("*").alias("row_count"))
        for table in SEASON_TABLES
    )


def check_integrity(model: Model) -> DataFrame:
    """Count the rows that violate each primary key, foreign key and result label constraint.

    All key columns share one aggregation by key value instead of seven group-bys and ten anti-joins.
    A first pass prunes keys known to be valid, and partial aggregation reduces hot keys before the shuffle.
    """
    columns = list(_iter_key_columns())
    key_occurrences = union_by_name(
        model[table].select(
            explode_variants(
                *(column.use() for column in columns if column.table == table)
            )
        )
        for table in PRIMARY_KEYS
    )
    slots = sorted({column.slot for column in columns})
    count_exprs = [
        count_if(col("slot") == slot).alias(f"uses_{slot}") for slot in slots
    ]
    counts_by_key = (
        _find_candidate_violations(key_occurrences)
        .groupBy("domain", "key")
        .agg(*count_exprs)
    )
    totals = counts_by_key.agg(
        array(*(column.violations() for column in columns)).alias("violations")
    )
    key_rules = [
        _build_rule_columns(
            "foreign_key" if column.slot else "primary_key",
            column.table,
            column.name,
            col("violations")[index],
        )
        for index, column in enumerate(columns)
    ]
    invalid_labels = (
        model["resultatmatch"].filter(~col("resultat").isin(*LABELS)).groupBy().count()
    )
    label_rule = _build_rule_columns("enum", "resultatmatch", "resultat", col("count"))
    return totals.select(explode_variants(*key_rules)).unionByName(
        invalid_labels.select(explode_variants(label_rule))
    )


def _build_rule_columns(
    rule: str, table: str, column: str, violations: Column
) -> dict[str, Column]:
    metadata = {"rule": rule, "table_name": table, "column_name": column}
    return {
        **{name: lit(value) for name, value in metadata.items()},
        "violations": coalesce_zero(violations),
    }


def require_integrity(model: Model) -> None:
    failures = check_integrity(model).filter(col("violations") > 0).collect()
    if failures:
        raise IntegrityError(
            "; ".join(
                f"{r.rule} {r.table_name}.{r.column_name}: {r.violations} rows"
                for r in failures
            )
        )


def check_match_results(model: Model) -> DataFrame:
    """Return matches with missing, duplicate or inconsistent result rows, each with its first failed check.

    Only matches with exactly two result rows need further checks, so comparing the first and last row is enough.
    """
    expected_label = score_label(col("butsmarques"), col("butsconcedes"))
    first_last_exprs = [
        agg_fn(name, "idresultat").alias(f"{prefix}_{name}")
        for prefix, agg_fn in (("first", min_by), ("last", max_by))
        for name in ("idequipe", "butsmarques", "butsconcedes")
    ]
    results_by_match = model["resultatmatch"].groupBy(col("idmatch").alias("idmatch_"))
    summary = results_by_match.agg(
        count("*").alias("result_rows"),
        bool_or(expected_label.isNull() | col("resultat").isNull()).alias("has_gap"),
        bool_or(col("resultat") != expected_label).alias("mislabelled"),
        *first_last_exprs,
    )
    has_expected_teams = expr(
        "idteamhome <> idteam__away AND (first_idequipe = idteamhome AND last_idequipe = idteam__away"
        " OR first_idequipe = idteam__away AND last_idequipe = idteamhome)"
    )
    is_mirrored = expr(
        "first_butsmarques = last_butsconcedes AND first_butsconcedes = last_butsmarques"
    )
    failure_reason = (
        when(col("result_rows") != 2, "result_count")
        .when(~has_expected_teams.eqNullSafe(True), "wrong_teams")
        .when(col("has_gap"), "missing_value")
        .when(~is_mirrored, "not_mirrored")
        .when(col("mislabelled"), "label_against_score")
    )
    matches = (
        model["rencontre"]
        .join(summary, "idmatch_", "left")
        .withColumn("result_rows", coalesce_zero("result_rows"))
    )
    return matches.select(
        "idmatch_", "result_rows", failure_reason.alias("fault")
    ).filter(col("fault").isNotNull())
