from pathlib import Path

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def unread_tables(configure, tmp_path_factory):
    """Return a function that lists this test's leftover intermediate tables not read by the given DataFrames."""
    checkpoint_dir = tmp_path_factory.mktemp("shared")
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(checkpoint_dir),
        }
    )

    def find_unreferenced_tables(*dfs: DataFrame) -> set[str]:
        referenced_tables = {
            Path(file).parent.name for df in dfs for file in df.inputFiles()
        }
        return {
            table_dir.name for table_dir in checkpoint_dir.glob("working-*")
        } - referenced_tables

    return find_unreferenced_tables
