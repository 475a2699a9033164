"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from tests.loads import BASE_FIXTURE, PLAYER, validate_staging_rows
from tests.support import assert_rows_equal, run_reference_sql, get_physical_plan
from touchline.analyses.dashboard import CHARTS
from touchline.catalog import get_all_queries
from touchline.extraction.links import team_links
from touchline.extraction.visits import parse_team_pages
from touchline.operators.groups import rows_at_max
from touchline.runtime import MAX_BROADCAST_ROWS, FORCE_OPTIMIZE_SKEWED_JOIN
from touchline.sources.model import open_model, with_seasons
from touchline.sources.staged_files import deduplicate_files
from touchline.sources.tables import read_table

QUERIES = get_all_queries()


@pytest.fixture
def plan_of(spark, sample, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(name: str, **options) -> str:
        QUERIES[name](spark, sample, **options).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        *CHARTS,
        "clean_fixtures",
        "clean_players",
        "head_to_head",
        "mirror_reconciliation",
    ],
)
def test_core_queries_avoid_forced_broadcasts_and_expensive_operators(plan_of, name):
    assert not re.search(
        "Python|Arrow|Broadcast|Cartesian|SinglePartition|Window", plan_of(name)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("team_goals", team="Alder")
    assert "ReadSchema: struct<idequipe:bigint,butsmarques:int>" in plan
    assert "EqualTo(nomequipe,Alder)" in plan


def test_ranking_limits_are_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_scorers")
    for name in ("team_leaderboards", "per_90_leaders"):
        assert re.search(r"WindowGroupLimit.*Partial", plan_of(name))


def test_selects_latest_fetch_without_scanning_html(plan_of):
    scans = re.findall("ReadSchema: .*", plan_of("team_links"))
    assert sorted("html" in scan for scan in scans) == [False, True]


def shuffled_columns(rows) -> list[str]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    plan = rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize("most_broadcast", ["0", "100000"])
def test_page_html_is_not_shuffled(spark, sample, plan_of, configure, most_broadcast):
    configure({MAX_BROADCAST_ROWS: most_broadcast})
    pages_df = read_table(spark, sample, "site_pages")
    for shuffles in map(
        shuffled_columns, (team_links(pages_df), parse_team_pages(pages_df))
    ):
        assert shuffles and not any("html#" in columns for columns in shuffles)


@pytest.mark.parametrize("most_broadcast", ["0", "100000"])
def test_only_duplicate_files_are_shuffled(
    spark, sample, plan_of, configure, most_broadcast
):
    configure({MAX_BROADCAST_ROWS: most_broadcast})
    files_df = read_table(spark, sample, "staging_files")
    deduplicated_df = deduplicate_files(files_df)
    unique_branch, duplicate_branch = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n   +- ")
    )
    assert (
        "LeftAnti" in unique_branch and "Exchange hashpartitioning" not in unique_branch
    )
    assert re.search(
        r"(?s)first\(content.*Exchange hashpartitioning.*BroadcastHashJoin[^\n]*LeftSemi",
        duplicate_branch,
    )
    assert not re.search(r"INSET| IN \(", unique_branch + duplicate_branch)
    assert_rows_equal(
        deduplicated_df, files_df.select(*deduplicated_df.columns).distinct()
    )
    assert shuffled_columns(deduplicate_files(files_df.limit(0))) == []


def test_pages_are_parsed_once(plan_of):
    assert plan_of("extract_table_cells").count("MapInArrow") == 1
    assert plan_of("team_links").count("ArrowEvalPython") == 1


def test_skewed_partition_is_split_when_aggregate_is_joined_back(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    team = when(col("id") < 20_000, 0).when(col("id") < 59_999, col("id"))
    df = spark.range(0, 60_000, 1, 12).select(
        "id", team.alias("team"), lit(1).alias("scrape")
    )
    latest_df = rows_at_max(df, ["team"], "scrape")
    assert len(latest_df.collect()) == 60_000
    latest_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("most_broadcast", ["0", "1000"])
def test_reading_validated_rows_requires_no_shuffle(
    spark, configure, capsys, most_broadcast
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            MAX_BROADCAST_ROWS: most_broadcast,
        }
    )
    fixtures = [BASE_FIXTURE | {"row_id": 1}, BASE_FIXTURE | {"row_id": 2}]
    players = [PLAYER | {"row_id": 3}, PLAYER | {"row_id": 4, "team": "Nowhere"}]
    quarantine_df = validate_staging_rows(spark, fixtures, players).quarantine()
    assert_rows_equal(
        quarantine_df.select("row_id", "reason"),
        [(2, "repeated_match"), (4, "unknown_team")],
    )
    quarantine_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning" not in plan and (
        "BroadcastExchange" in plan
    ) == (most_broadcast != "0")


def test_team_seasons_are_materialized_once_for_all_dependent_tables(spark, awkward):
    model = open_model(spark, awkward)
    lazy = with_seasons(model)
    materialized = with_seasons(model, write_teams=True)
    for table in ("equipe", "joueur", "statistiquejoueur", "resultatmatch"):
        assert not any(
            file.endswith(("equipe.parquet", "saison.parquet"))
            for file in materialized[table].inputFiles()
        )
        assert_rows_equal(materialized[table], lazy[table])


@pytest.mark.parametrize("choice", [None, "false"])
def test_caller_session_optimizes_skewed_join_unless_disabled(
    spark, sample, capsys, choice
):
    session = spark.newSession()
    session.conf.unset(FORCE_OPTIMIZE_SKEWED_JOIN)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    for name, value in (
        settings | ({FORCE_OPTIMIZE_SKEWED_JOIN: choice} if choice else {})
    ).items():
        session.conf.set(name, value)
    teams_df = read_table(session, sample, "equipe")
    team_id = when(col("id") % 3 == 0, teams_df.first().idequipe).otherwise(col("id"))
    joined_df = (
        session.range(0, 60_000, 1, 12)
        .withColumn("idequipe", team_id)
        .join(teams_df, "idequipe")
    )
    totals_df = joined_df.groupBy("idequipe").sum("id")
    totals_df.collect()
    totals_df.explain()
    assert ("skew=true" in capsys.readouterr().out) == (choice is None)


def test_many_players_are_repartitioned_before_exploding_into_leaderboards(
    spark, awkward, monkeypatch
):
    num_players = read_table(spark, awkward, "joueur").count()
    monkeypatch.setattr(
        "touchline.analyses.dashboard._RANKED_PLAYERS_PER_TASK", num_players // 7 + 1
    )
    leaderboards_df = QUERIES["team_leaderboards"](spark, awkward)
    assert re.search(
        r"(?s)Partial.*Generate.*Exchange hashpartitioning\([^)]*idjoueur#\d+L, 7\)",
        get_physical_plan(leaderboards_df),
    )
    assert_rows_equal(leaderboards_df, run_reference_sql(awkward, "team_leaderboards"))
