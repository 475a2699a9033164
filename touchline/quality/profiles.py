"""Completeness profiles for raw staged inputs and for a model's published catalog tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    lit,
    posexplode,
    sequence,
    size,
)

from touchline.functions.values import coalesce_zero
from touchline.loading.cleaning import FIXTURE_COLUMNS, REQUIRED_PLAYER_COLUMNS
from touchline.operators.groups import join_null_safe, explode_variants, union_by_name
from touchline.runtime import materialize
from touchline.sources.schemas import HEADERS_BY_KIND, MODEL_SCHEMAS, Headers
from touchline.sources.staged_files import (
    FILE_COLUMNS,
    field_value,
    lookup_names_by_kind,
    split_files,
    split_records,
)


def get_required_headers(headers: Headers = HEADERS_BY_KIND) -> dict[str, list[str]]:
    """Return the header names required to load each kind of file."""
    required_cols = {"matches": FIXTURE_COLUMNS, "players": REQUIRED_PLAYER_COLUMNS}
    return {
        kind: [headers[kind][name] for name in names]
        for kind, names in required_cols.items()
    }


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls in every column of the given tables, in a single pass per table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        counts = df.agg(
            count("*").alias("row_count"),
            array(*map(count, df.columns)).alias("filled"),
        )
        column_stats = [
            {
                "column_name": lit(column),
                "row_count": col("row_count"),
                "null_count": col("row_count") - col("filled")[index],
            }
            for index, column in enumerate(df.columns)
        ]
        return counts.select(
            lit(name).alias("table_name"), explode_variants(*column_stats)
        )

    return union_by_name(profile_table(name, df) for name, df in tables.items())


def profile_published_columns(
    spark: SparkSession, namespace: str, tables: Iterable[str] = MODEL_SCHEMAS
) -> DataFrame:
    """Return the position, type, row count and null count of each declared column, read only through the catalog."""

    def profile_table(table: str) -> DataFrame:
        df = spark.table(f"`{namespace}`.{table}")
        df = df.select(*df.columns[: len(MODEL_SCHEMAS[table])])
        position = array_position(lit(df.columns), col("column_name")).cast("int")
        data_type = element_at(lit([dtype for _, dtype in df.dtypes]), position)
        profile_cols = [
            position.alias("column_no"),
            data_type.alias("data_type"),
            "row_count",
            "null_count",
        ]
        return null_profile({table: df}).select(
            "table_name", "column_name", *profile_cols
        )

    return union_by_name(map(profile_table, tables))


def missing_columns(files: DataFrame, headers: Headers = HEADERS_BY_KIND) -> DataFrame:
    """Return one row for each required column missing from a file's header."""
    missing = array_except(
        lookup_names_by_kind(get_required_headers(headers)), coalesce("header", array())
    )
    return split_files(files).select(
        *FILE_COLUMNS, explode(missing).alias("column_name")
    )


def file_column_profile(files: DataFrame) -> DataFrame:
    """Return file counts, a null count and a ``droppable`` flag for each file kind and column name."""
    parsed_files = materialize(split_files(files.select("file_id", "kind", "content")))
    headers = parsed_files.select(
        "file_id", "kind", posexplode("header").alias("place", "column_name")
    )
    non_empty_headers = headers.filter(col("column_name") != "")
    columns = non_empty_headers.groupBy("file_id", "kind", "column_name").agg(
        F.min("place").alias("place")
    )

    # Every record gets a sentinel position of -1, so records are counted in the same pass.
    accepted = split_records(parsed_files).filter("accepted")
    positions = accepted.withColumn(
        "place", explode(sequence(lit(-1), size("fields") - 1))
    )
    non_null_fields = positions.filter(
        (col("place") == -1) | field_value(col("place")).isNotNull()
    )
    field_counts = materialize(
        non_null_fields.groupBy("file_id", "kind", "place").count()
    )
    record_counts = (
        field_counts.filter(col("place") == -1)
        .groupBy("kind")
        .agg(F.sum("count").alias("records"))
    )

    per_file = columns.join(field_counts, ["file_id", "kind", "place"], "left")
    per_column = per_file.groupBy("kind", "column_name").agg(
        count("*").alias("files"),
        count_if(col("count").isNull()).alias("empty_files"),
        coalesce_zero(F.sum("count")).alias("values"),
    )
    return join_null_safe(per_column, record_counts, ["kind"], "left").select(
        "kind",
        "column_name",
        "files",
        "empty_files",
        (coalesce_zero("records") - col("values")).alias("null_count"),
        (col("values") == 0).alias("droppable"),
    )


def frequent_player_names(player_rows: DataFrame, one_in_n: int = 2000) -> DataFrame:
    """Return player names that make up at least ``1 / one_in_n`` of the non-null names.

    These are typically repeated header rows or shared names, which make matching by name unreliable.
    Counts are exact. Partial aggregation reduces frequent names before the shuffle.
    """
    named_players = player_rows.filter(col("player").isNotNull())
    counts = named_players.groupBy("player").agg(count("*").alias("lines"))
    return counts.filter(
        col("lines") * one_in_n >= named_players.groupBy().count().scalar()
    )
