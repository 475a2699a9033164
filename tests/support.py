"""Helpers shared by the tests: building small tables, running DuckDB and comparing rows."""

import csv
import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.sources.csv_output import CsvStore
from touchline.sources.schemas import SCHEMAS
from touchline.sql_text import load_sql


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2024, 9, 1, tzinfo=dt.UTC) + dt.timedelta(seconds=seconds)


def create_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from dicts (missing columns become null) or tuples in column order."""
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def create_df(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])


def write_data_dir(folder: Path, **tables) -> str:
    """Write one Parquet file per table and return the directory path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_csv_rows(store: CsvStore, table: str) -> list[list[str]]:
    """Return the header of a stored CSV table followed by all its data rows, in file order."""
    rows_by_file = []
    for path in sorted(
        Path(store.folders(table)[0].removeprefix("file:")).glob("*.csv")
    ):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows_by_file.append(list(csv.reader(csv_file)))
    return rows_by_file[0][:1] + [row for rows in rows_by_file for row in rows[1:]]


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(load_sql(name)))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_tuples(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares floats last, so rounding errors do not change the row order."""
    values = [
        value.timestamp() if isinstance(value, dt.datetime) else value for value in row
    ]
    return repr([value for value in values if not isinstance(value, float)]), [
        v for v in values if isinstance(v, float)
    ]


def assert_rows_equal(
    actual, expected, ordered: bool = False, tolerance: float = 1e-9
) -> None:
    actual = to_tuples(actual)
    expected = to_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)
