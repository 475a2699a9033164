"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ka lo mi ne su ta ver on is ba dre".split()

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMNS = """
    key row id line lines cuts rank position end size mass count copies target fingerprint variant cell node
    component_id score label host path vector shard digest rows first matches language token_ids
""".split()


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(rng: random.Random, num_words: int, syllables=SYLLABLES) -> str:
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(num_words)
        ).capitalize()
        + "."
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
