"""Test sketch estimates against exact values and models against held-out rows."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    at,
    run_reference_sql,
    to_tuples,
    write_data_dir,
)
from touchline.operators.learning import fit_regression
from touchline.scouting import queries
from touchline.scouting.gaps import POSITIONS


def test_approx_distinct_players_is_within_tolerance(spark, data_dir):
    exact = {
        row[:4]: row[4]
        for row in to_tuples(run_reference_sql(data_dir, "exact_distinct_players"))
    }
    estimated = {
        row[:4]: row[4]
        for row in to_tuples(queries.approx_distinct_players(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


def load_regular_player_rates(data_dir: str):
    players_pdf = (
        run_reference_sql(data_dir, "regular_players").to_pandas().set_index("row_id")
    )
    return (
        players_pdf[["gls", "ast", "crdy"]].mul(90).div(players_pdf["mins"], axis=0),
        players_pdf["season"],
    )


def load_labels_by_subset(data_dir: str, get_label) -> dict[str, dict]:
    """Return a mapping from row ID to label for each of the train, test and missing subsets."""
    rows = run_reference_sql(data_dir, "newest_player_rows").to_pylist()
    eligible_rows = [
        row
        for row in rows
        if row["team"] is not None
        and row["player"] is not None
        and (row["mins_value"] or 0) > 0
    ]
    latest_season = max(row["season"] for row in eligible_rows)
    subsets = defaultdict(dict)
    for row in eligible_rows:
        subsets[
            (
                "missing"
                if get_label(row) is None
                else "test" if row["season"] == latest_season else "train"
            )
        ][row["row_id"]] = get_label(row)
    return subsets


def assert_covers_subsets(rows: list, subsets: dict) -> None:
    expected = [
        (row_id, name, label)
        for name in ("test", "missing")
        for row_id, label in subsets[name].items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)


def collect_player_clusters(spark, data_dir: str) -> list[list]:
    clusters = defaultdict(list)
    for row in queries.resolve_player_identities(spark, data_dir).collect():
        clusters[row.person_id].append(row)
    return list(clusters.values())


def test_identity_resolution_clusters_handwritten_cases(spark, tmp_path):
    # Synthetic data: each inner list holds one person's records, including misspellings.
    careers = [
        [
            ("Ana Ríos Vega", "Alder", 2021, "es", "FW", "20"),
            ("Ana Ríos Vega", "Alder", 2022, "es", "MF", "21-100"),
            ("Anna Ríos Vega", "Alder", 2023, "es", "FW", "22"),
            ("ana rios  vega ", "Birch", 2024, "es", "FW", "23.0"),
            ("Ana Ríos Vega", "Birch", 2025, None, None, None),
        ],
        [("Ana Ríos Vega", "Cedar", 2021, "mx", "FW", "20")],
        [
            ("Bo Lindqvist", "Alder", 2021, "se", "DF", "19"),
            ("Bo Lindqvist", "Dune", 2022, "se", "DF", "20"),
        ],
        [("Bo Lindqvist", "Alder", 2021, "se", "DF", "33")],
        [("Bo Lindqvist", "Elm", 2021, "se", "GK", "19")],
        [("Jon Okafor", "Alder", 2021, "ng", "MF", "18")],
        [("Jan Okafor", "Alder", 2021, "ng", "MF", "30")],
    ]
    records = [record for career in careers for record in career] + [
        ("Player", "Alder", 2021, "Nation", "Pos", "Age")
    ]
    rows = [
        dict(zip(("player", "team", "season", "nation", "pos", "age"), record))
        for record in records
    ]
    input_dir = write_data_dir(
        tmp_path,
        player_rows=[
            row | {"row_id": n, "season": f"{row['season']}-{row['season'] + 1}"}
            for n, row in enumerate(rows)
        ],
        saison=[(1, "2019-2020")],
        equipe=[(1, "Fir", 1, 1)],
        joueur=[(100, "Ana Ríos Vega", "FW", "es", 1), (101, None, "FW", "es", 1)],
    )
    expected = [[records.index(record) for record in career] for career in careers]
    expected[0].append(100)
    clusters = collect_player_clusters(spark, input_dir)
    assert (
        sorted(sorted(row.entry_id for row in cluster) for cluster in clusters)
        == expected
    )
    assert {row.person_name for row in max(clusters, key=len)} == {"Ana Ríos Vega"}


def test_identity_resolution_does_not_merge_same_player_and_team_names_across_leagues(
    spark, tmp_path
):
    base_row = {
        "player": "Silva Santos",
        "team": "St Orrin's",
        "nation": "br",
        "age": "24",
        "season": "2021-2022",
    }
    rows = [
        base_row | {"row_id": n, "league": f"League {n}", "pos": POSITIONS[1 + n % 3]}
        for n in range(30)
    ]
    rows.append(
        rows[0] | {"row_id": 30, "team": "Alder", "age": "25", "season": "2022-2023"}
    )
    rows += [
        rows[0] | {"row_id": 31 + n, "player": name}
        for n, name in enumerate(["Bo Oke", "Bo Oke", "Bo Okke"])
    ]
    input_dir = write_data_dir(tmp_path, player_rows=rows)
    clusters = [
        {row.entry_id for row in cluster}
        for cluster in collect_player_clusters(spark, input_dir)
    ]
    assert len(clusters) == 31 and {0, 30} in clusters and {31, 32, 33} in clusters


def test_regression_is_robust_to_outliers(spark):
    inliers = [(x, 2 * x + 1) for x in range(20)] * 100
    df = spark.createDataFrame([*inliers, (3, 10**9), (10**9, 0)], "x long, y long")
    prediction = fit_regression(df, ["x"], "y")
    assert df.where("x = 10").select(prediction).first()[0] == pytest.approx(
        21, abs=0.05
    )


def test_identity_resolution_has_high_pairwise_precision_and_recall(spark, tmp_path):
    rng = random.Random(6)

    def generate_name() -> str:
        return "".join(
            rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(3)
        ).title()

    rows, true_ids = [], []
    for person_id in range(600):
        name = (
            "Silva Santos"
            if person_id % 10 == 0
            else f"{generate_name()} {generate_name()}"
        )
        attributes = {"nation": rng.choice("abcdefgh"), "pos": rng.choice(POSITIONS)}
        birth_year = rng.randint(1988, 2003)
        club = rng.randrange(60)
        for year in range(2020, 2024):
            club = rng.randrange(60) if rng.random() < 0.15 else club
            name_variant = rng.choice([name] * 30 + [name.lower(), name[:2] + name[1:]])
            record = {
                "row_id": len(rows),
                "scraped_at": at(0),
                "season": f"{year}-{year + 1}",
            }
            record |= {"league": f"League {club // 10}", "team": f"Club {club % 10}"}
            rows.append(
                record
                | attributes
                | {
                    "player": name_variant,
                    "age": rng.choice([str(year - birth_year)] * 15 + [None]),
                }
            )
            true_ids.append(person_id)

    def count_pairs(cluster_sizes) -> int:
        return sum(math.comb(size, 2) for size in cluster_sizes)

    clusters = collect_player_clusters(
        spark, write_data_dir(tmp_path, player_rows=rows)
    )
    true_positives = sum(
        count_pairs(Counter(true_ids[row.entry_id] for row in cluster).values())
        for cluster in clusters
    )
    assert true_positives > 0.97 * count_pairs(
        map(len, clusters)
    ) and true_positives > 0.97 * count_pairs(Counter(true_ids).values())
