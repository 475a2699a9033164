"""Export the dashboard's analyses as CSV and build their chart series."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchline.analyses.dashboard import (
    CHARTS,
    Dashboard,
    analysis_name,
    get_chart_columns,
)
from touchline.operators.groups import union_by_name
from touchline.operators.ordering import number_rows
from touchline.runtime import run_concurrently
from touchline.sources.csv_output import CsvStore


def export_dashboard(
    dashboard: Dashboard, export_store: CsvStore, analyses: Iterable[str] = CHARTS
) -> DataFrame:
    """Export the analyses, given by name or title, and return their chart series with row numbers.

    Each analysis is computed and sorted once for both outputs. Its CSV folder is ``export_store.folders(name)``.
    """
    names = list(dict.fromkeys(map(analysis_name, analyses)))
    if len(names) > 1:
        dashboard.share_inputs()
    numbered = run_concurrently(
        export_store.spark,
        lambda name: number_rows(dashboard.run(name), "row_no"),
        names,
    )
    results = dict(zip(names, numbered))
    export_store.commit(
        replace={name: result.drop("row_no") for name, result in results.items()}
    )
    return union_by_name(
        result.select(lit(name).alias("analysis"), "row_no", *get_chart_columns(name))
        for name, result in results.items()
    )
