"""Approximate archive-wide statistics from mergeable sketches whose size is independent of the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from touchline.functions.values import to_number
from touchline.loading.cleaning import get_latest_players

# 2 ** 14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_MEASURES = ["mins", "gls", "xg", "age"]
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_players(player_rows: DataFrame) -> DataFrame:
    """Estimate the number of distinct player names per season and nation, per season, and overall.

    HyperLogLog sketches are built once at the finest grain, then merged for the coarser grains.
    """
    by_season_nation = player_rows.filter(col("player").isNotNull()).groupBy(
        "season", "nation"
    )
    sketch = hll_sketch_agg(xxhash64("player"), _SKETCH_BITS)
    sketches_df = by_season_nation.agg(
        count("*").alias("lines"), sketch.alias("sketch")
    )
    grain = get(
        lit(["season_nation", "season", "all"]), grouping("season") + grouping("nation")
    )
    rollup_df = sketches_df.rollup("season", "nation").agg(
        grain.alias("grain"),
        F.sum("lines").alias("lines"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("players"),
    )
    return rollup_df.select("grain", "season", "nation", "lines", "players")


def approx_player_quantiles(player_rows: DataFrame) -> DataFrame:
    """Estimate quantiles of the latest minutes, goals, expected goals and ages per season and position."""
    numeric_df = get_latest_players(player_rows).withColumns(
        {name: to_number(name) for name in _MEASURES}
    )
    unpivoted_df = numeric_df.unpivot(["season", "pos"], _MEASURES, "measure", "value")
    value = col("value")
    quantiles = percentile_approx(value, list(QUANTILES.values()), _QUANTILE_ACCURACY)
    quantiles_df = unpivoted_df.groupBy("season", "pos", "measure").agg(
        count(value).alias("n"), quantiles.alias("found")
    )
    quantile_columns = {
        name: col("found")[index] for index, name in enumerate(QUANTILES)
    }
    return quantiles_df.filter(col("n") > 0).withColumns(quantile_columns).drop("found")
