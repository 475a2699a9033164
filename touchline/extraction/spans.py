"""Column expressions over a grid's cell runs, which store spans as intervals until individual cells are needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    col,
    concat,
    explode,
    flatten,
    floor,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

# Intervals are expanded in chunks of this many columns, so array sizes stay bounded for any span.
_COLUMN_CHUNK_SIZE = 4096


def get_run_stop(run: Column) -> Column:
    """Return the exclusive end column index of a run."""
    return run["start"] + run["width"] * size(run["texts"])


def get_run_text(run: Column, col_idx: Column) -> Column:
    """Return a run's text at ``col_idx``, or null if the run does not cover that column."""
    return get(
        run["texts"],
        floor((col_idx.cast("long") - run["start"]) / run["width"]).cast("int"),
    )


def get_cell_text(runs: Column, col_idx: Column) -> Column:
    """Return the text at ``col_idx`` in the row covered by ``runs``. Runs never overlap, so at most one matches."""
    return array_max(transform(runs, lambda run: get_run_text(run, col_idx)))


def get_rowspan_runs(rows: Column) -> Column:
    """Return the runs that span more than one row."""
    return F.filter(flatten(rows), lambda run: run["height"] > 1)


def get_covering_runs(
    row_runs: Column, rowspan_runs: Column, row_idx: Column
) -> Column:
    """Return all runs covering ``row_idx``: its ``row_runs`` plus any ``rowspan_runs`` that extend into it from above."""
    return concat(
        row_runs,
        F.filter(
            rowspan_runs,
            lambda run: (run["top"] < row_idx) & (row_idx < run["top"] + run["height"]),
        ),
    )


def split_into_bands(runs: Column, width: Column) -> Column:
    """Split the first ``width`` columns into ``start``/``stop`` intervals at every cell boundary in ``runs``."""

    def to_intervals(boundaries: Column) -> Column:
        stops = F.slice(boundaries, 2, size(boundaries))
        return transform(
            stops,
            lambda stop, index: struct(
                boundaries[index].alias("start"), stop.alias("stop")
            ),
        )

    cell_boundaries = flatten(
        transform(
            runs, lambda run: sequence(run["start"], get_run_stop(run), run["width"])
        )
    )
    boundaries = sort_array(array_union(cell_boundaries, array(lit(0), width)))
    # Bind the boundaries to a lambda argument so they are evaluated once rather than at every reference.
    return transform(array(boundaries), to_intervals)[0]


def explode_column_chunks(
    df: DataFrame, start: Column, stop: Column, num_partitions: int | None = None
) -> DataFrame:
    """Explode each row into one row per chunk of ``[start, stop)``, with the chunk's column indices in ``stretch``.

    If ``num_partitions`` is set, the rows are repartitioned before the index arrays are generated.
    """
    chunk_start = explode(sequence(start, stop - 1, lit(_COLUMN_CHUNK_SIZE)))
    chunks_df = df.filter(start < stop).withColumn("stretch", chunk_start)
    chunk_end = col("stretch") + (
        least(stop - col("stretch"), lit(_COLUMN_CHUNK_SIZE)) - 1
    )
    return (
        chunks_df.repartition(num_partitions) if num_partitions else chunks_df
    ).withColumn("stretch", sequence("stretch", chunk_end))


def explode_column_range(
    df: DataFrame, start: Column, stop: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per column index in ``[start, stop)``, with the index in ``output_col``."""
    return (
        explode_column_chunks(df, start, stop)
        .withColumn(output_col, explode("stretch"))
        .drop("stretch")
    )
