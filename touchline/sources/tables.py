"""Read tables from a data folder with one Parquet file or folder per table, named ``<table>.parquet``.

Any table may have skewed keys, so reading one applies ``enable_skew_join_optimization`` to the session.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from touchline.runtime import enable_skew_join_optimization, repartition_if_small
from touchline.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids scanning file footers for schema inference."""
    return (
        enable_skew_join_optimization(spark)
        .read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched pages, repartitioning small inputs across all cores as parsing costs far more than reading."""
    return repartition_if_small(read_table(spark, data_dir, "site_pages"))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files, repartitioning small inputs across all cores to parallelize parsing."""
    return repartition_if_small(read_table(spark, data_dir, "staging_files"))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with its inferred schema, so that missing columns can be detected instead of read as null."""
    return enable_skew_join_optimization(spark).read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )
