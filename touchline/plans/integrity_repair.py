"""Enforce a model's declared foreign keys and result labels, as database constraints would.

Tables are validated parents first. Each table is joined once to each parent's keys and removal flags,
so deletes cascade to any depth in a single pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, when

from touchline.functions.results import LABELS
from touchline.functions.text import normalize_name
from touchline.operators.groups import union_by_name
from touchline.quality.integrity import require_integrity
from touchline.runtime import broadcast_if_small, materialize
from touchline.sources.model import (
    SEASON_TABLES,
    Model,
    to_storage_format,
    read_stored_model,
)
from touchline.sources.named_tables import commit_model
from touchline.sources.schemas import (
    FOREIGN_KEYS,
    LEAGUE_SEASON,
    MODEL_SCHEMAS,
    PRIMARY_KEYS,
)
from touchline.sources.store import Store

QUARANTINE_TABLE = "set_aside"

# The parent tables from which each table inherits its league and season.
_SEASON_PARENT_TABLES = {
    "equipe": ("competition", "saison"),
    "joueur": ("equipe",),
    "statistiquejoueur": ("joueur",),
    "rencontre": ("competition", "saison"),
    "resultatmatch": ("equipe",),
}
_REMOVAL_REASONS = ("broken_reference", "parent_removed")


def repair_integrity(model: Model, target: Store) -> DataFrame:
    """Write ``model`` to ``target``, removing orphaned rows and their dependents and correcting result labels.

    A row is removed if a foreign key has no matching parent (``broken_reference``), or else if its parent is removed
    (``parent_removed``); null foreign keys are valid. An invalid result label is replaced by the label it matches
    ignoring case, accents and surrounding spaces (``relabelled``), or else by null (``label_cleared``). All other
    rows keep their keys and values. Nothing is committed unless the written tables pass every integrity check.
    Duplicate primary keys fail those checks, because references to them are ambiguous.

    The originals of removed and changed rows are appended to the store's ``set_aside`` table, alongside those
    from earlier repairs. Returns their ``table_name``, ``row_key``, ``reason`` and ``new_label``.
    """
    null_reason = lit(None).cast("string")
    validated = {
        "competition": model["competition"].withColumns(
            {"league": col("nomcompetition"), "reason": null_reason}
        ),
        "saison": model["saison"].withColumns(
            {"season": col("annee"), "reason": null_reason}
        ),
    }
    for table in SEASON_TABLES:
        df = _with_removal_reasons(
            model[table].select(*MODEL_SCHEMAS[table].names), table, validated
        )
        validated[table] = materialize(
            _with_corrected_labels(df) if table == "resultatmatch" else df
        )

    def get_violations(table: str) -> DataFrame:
        invalid_rows = validated[table].filter(col("reason").isNotNull())
        return invalid_rows.select(
            lit(table).alias("table_name"),
            col(PRIMARY_KEYS[table]).alias("row_key"),
            "*",
        )

    quarantined = union_by_name(map(get_violations, SEASON_TABLES))
    repaired = {
        table: df.filter(~col("reason").isin(*_REMOVAL_REASONS).eqNullSafe(True))
        for table, df in validated.items()
    }
    label = when(col("reason").isNull(), col("resultat")).otherwise(col("new_label"))
    repaired["resultatmatch"] = repaired["resultatmatch"].withColumn("resultat", label)
    target.size_for(*model.values())
    commit_model(
        target,
        replace=to_storage_format(target, repaired),
        append={QUARANTINE_TABLE: quarantined},
        keys={QUARANTINE_TABLE: ["table_name", "row_key"]},
        verify=lambda written: require_integrity(read_stored_model(written)),
    )
    return quarantined.select("table_name", "row_key", "reason", "new_label")


def _with_removal_reasons(df: DataFrame, table: str, validated: Model) -> DataFrame:
    """Add ``league``, ``season`` and any removal ``reason`` by joining to the already validated parent tables."""
    df = df.withColumns({"broken": lit(False), "bereft": lit(False)})
    for _, fk_col, parent in (
        foreign_key for foreign_key in FOREIGN_KEYS if foreign_key.table == table
    ):
        inherited_cols = [
            name
            for name in LEAGUE_SEASON
            if parent in _SEASON_PARENT_TABLES[table]
            and name in validated[parent].columns
        ]
        is_removed = col("reason").isNotNull().alias("parent_goes")
        parent_df = broadcast_if_small(validated[parent]).select(
            col(PRIMARY_KEYS[parent]).alias(fk_col), is_removed, *inherited_cols
        )
        violation_flags = {
            "broken": col("broken")
            | (col(fk_col).isNotNull() & col("parent_goes").isNull()),
            "bereft": col("bereft") | col("parent_goes").eqNullSafe(True),
        }
        df = (
            df.join(parent_df, fk_col, "left")
            .withColumns(violation_flags)
            .drop("parent_goes")
        )
    reason = when(col("broken"), "broken_reference").when(
        col("bereft"), "parent_removed"
    )
    return df.withColumn("reason", reason).drop("broken", "bereft")


def _with_corrected_labels(results: DataFrame) -> DataFrame:
    """Set ``new_label`` and ``reason`` on retained results whose label is not in ``LABELS``."""
    has_invalid_label = col("reason").isNull() & ~col("resultat").isin(*LABELS)
    valid_labels = results.sparkSession.range(1).select(
        explode(lit(list(LABELS))).alias("new_label")
    )
    label_lookup = valid_labels.withColumn("folded", normalize_name(col("new_label")))
    normalized = results.withColumn(
        "folded", normalize_name(when(has_invalid_label, col("resultat")))
    )
    correction_reason = when(col("new_label").isNull(), "label_cleared").otherwise(
        "relabelled"
    )
    labelled = normalized.join(broadcast(label_lookup), "folded", "left").drop("folded")
    return labelled.withColumn(
        "reason", when(has_invalid_label, correction_reason).otherwise(col("reason"))
    )
