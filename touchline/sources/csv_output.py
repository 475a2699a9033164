"""CSV output for staged rows and exported analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from touchline.sources.store import Store

# Follow RFC 4180 rather than Spark's defaults: escape quotes by doubling them, preserve leading and
# trailing whitespace, and write missing values as empty fields.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files with headers to a new folder. For a sorted DataFrame, file names follow the sort order."""
    df.write.csv(folder, emptyValue="", **_CSV_WRITE_OPTIONS)


class CsvStore(Store):
    """A store that saves each table as a folder of CSV files."""

    def _write(self, df: DataFrame, folder: str) -> list[tuple[str | None, str]]:
        write_csv(df, f"{self.location}/{folder}")
        return [(None, folder)]

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        # Scraped headers may be duplicated or differ only in case; read such tables with positional column names.
        read_schema = schema
        if len({name.lower() for name in schema.names}) < len(schema):
            read_schema = StructType(
                [
                    StructField(f"_{index}", field.dataType)
                    for index, field in enumerate(schema)
                ]
            )
        df = self.spark.read.csv(
            folders,
            schema=read_schema,
            multiLine=True,
            maxColumns=2 * len(schema),
            **_CSV_WRITE_OPTIONS,
        )
        return df.toDF(*schema.names)
