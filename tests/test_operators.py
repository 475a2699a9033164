"""Tests comparing the generic operators with brute-force results on skewed data."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lead
from tests.support import assert_rows_equal
from touchline.operators.components import connected_components
from touchline.operators.groups import with_rank
from touchline.operators.neighbours import nearest_neighbours
from touchline.operators.ordering import (
    OrderedGroups,
    apply_to_ordered_groups,
    assign_sparse_ids,
    number_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "b", None, f"lone {n}"]), n, rng.randint(0, 9))
        for n in rng.sample(range(999), 120)
    ]
    return spark.createDataFrame(rows, "key string, turn long, value long")


def test_rows_are_numbered_across_partitions(skewed):
    numbered_df = number_rows(skewed.orderBy(desc("turn")), "n")
    assert numbered_df.rdd.getNumPartitions() > 1
    turns = sorted((row.turn for row in skewed.collect()), reverse=True)
    assert_rows_equal(
        numbered_df.select("n", "turn"), enumerate(turns, 1), ordered=True
    )


def test_blockwise_windows_match_standard_windows(skewed):
    def build_window_columns(window):
        return {
            "back": F.sum("value").over(window.rowsBetween(-5, -1)),
            "ahead": lead("value", 4).over(window),
        }

    block_sizes = set()

    def transform(df, groups):
        block_sizes.add(groups.block_rows)
        return groups.slide(
            groups.number(df, ["turn"], "n"), ["turn"], 5, build_window_columns
        )

    assert_rows_equal(
        apply_to_ordered_groups(skewed, ["key"], transform),
        transform(skewed, OrderedGroups(("key",))),
    )
    assert block_sizes == {None, 3}


def test_with_rank_matches_window_rank(skewed):
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc("value")))
    assert_rows_equal(
        with_rank(skewed, ["key"], "value"), skewed.withColumn("place", rank)
    )


def test_connected_components_finds_chain_cycle_and_star_with_random_ids(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-5000, 5000), 1501)
    chain = nodes[:1000]
    cycle = nodes[1000:1100]
    star = nodes[1100:1500]
    singleton = nodes[1500:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((leaf, star[0]) for leaf in star),
    ]
    edges += [(singleton[0], singleton[0]), (None, 9999), *edges[:50]]
    rng.shuffle(edges)
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, cycle, star, singleton])
    )


def test_nearest_neighbours_are_exact(spark):
    rng = random.Random(5)

    def sample_point() -> tuple:
        return rng.choice(
            [
                (0.0, 0.0, 0.0),
                (0.0, rng.random(), 0.0),
                tuple(rng.gauss(0, 1) for _ in range(3)),
            ]
        )

    points = (
        [("big", sample_point()) for _ in range(700)]
        + [("big", (1e8, -1e8, 0.0))]
        + [("few", sample_point()) for _ in range(4)]
    )
    points.append(("alone", sample_point()))
    points_df = spark.createDataFrame(
        [(n, group, *coords) for n, (group, coords) in enumerate(points)],
        "id long, key string, x double, y double, w double",
    )
    neighbours = defaultdict(list)
    for row in (
        nearest_neighbours(points_df, "id", "key", ["x", "y", "w"], 5)
        .orderBy("place")
        .collect()
    ):
        neighbours[row.id].append(row)

    for n, (group, coords) in enumerate(points):
        distances = {
            m: math.dist(coords, other)
            for m, (g, other) in enumerate(points)
            if g == group and m != n
        }
        assert [row.distance for row in neighbours[n]] == pytest.approx(
            sorted(distances.values())[:5]
        )
        assert [row.distance for row in neighbours[n]] == pytest.approx(
            [distances.pop(row.neighbour) for row in neighbours[n]]
        )
        assert [row.place for row in neighbours[n]] == list(
            range(1, len(neighbours[n]) + 1)
        )


@pytest.mark.parametrize("files", [[-3, 0, 40], [-(2**63), 5, 2**63 - 1]])
def test_sparse_ids_increase_with_key_and_position(spark, files):
    rows = [(file, position) for file in files for position in (0, 1, 7)]
    ids_df = assign_sparse_ids(
        spark.createDataFrame(rows[::-1], "file long, place int"),
        ["file"],
        "place",
        "n",
    )
    ids = [row.n for row in sorted(ids_df.collect())]
    assert ids[0] == 1 and ids == sorted(set(ids)) and len(ids) == len(rows)
