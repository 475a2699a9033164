"""End-to-end tests of CSV ingestion, analyses, exports, SQL and the CLI on a league small enough to verify by hand."""

import pytest

from tests.support import assert_rows_equal, read_csv_rows, to_tuples
from touchline.analyses.dashboard import ALL_TEAMS, CHARTS, Dashboard
from touchline.analyses.matches import match_sheet
from touchline.cli import main
from touchline.plans.export import export_dashboard
from touchline.plans.file_load import load_csv_folder
from touchline.quality.integrity import table_row_counts
from touchline.sources.csv_output import CsvStore
from touchline.sources.model import open_model, run_sql
from touchline.sources.schemas import MODEL_SCHEMAS

# Synthetic data covering a match listed by both teams, a missing score, an away-only row and an unplayed match.
MATCHES_CSV = """Date,Time,Comp,Round,Venue,Result,GF,GA,Opponent,Team
2024-08-17,15:00,North,Matchweek 1,Home,W,2,0,Birch,Alder
2024-08-17,15:00,North,Matchweek 1,Away,L,0,2,Alder,Birch
2024-08-24,15:00,North,Matchweek 2,Home,D,1.0,1.0,St Mary's,Birch
2024-08-31,,North,Matchweek 3,Home,L,,3,Alder,St Mary's
2024-09-07,17:30,North,Matchweek 4,Away,W,4,1,Dune,Alder
2024-09-14,15:00,North,Matchweek 5,Home,,,,Elm,Birch
"""
# Synthetic data covering a whitespace-padded header, invalid stats, an invalid age, a missing name,
# a repeated header and a record with too many fields.
PLAYERS_CSV = """Player,Nation,Pos, Age ,Performance_Gls,Performance_Ast,Performance_CrdY,Performance_CrdR,Team
Ana Ríos,es ESP,"FW,MF",24,2,1,1,0,Alder
Bo Lind,es ESP,FW,30,2,0,0,0,Alder
Cy Oke,,DF,19,1,x,2,1,Alder
Di Vale,eng ENG,MF,27.0,1,0,,0,Birch
Ed Wren,eng ENG,GK,25-123,0,0,0,0,Birch
Flo Yu,eng ENG,FW,22,1,3,1,0,St Mary's
,fr FRA,DF,21,0,0,0,0,St Mary's
Player,Nation,Pos,Age,Gls,Ast,CrdY,CrdR,Birch
Gus Ott,de GER,FW,MF,20,9,0,0,0,Birch
"""


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    season_dir = tmp_path_factory.mktemp("files") / "North League" / "2024-2025"
    season_dir.mkdir(parents=True)
    for name, content in {
        "matches": MATCHES_CSV,
        "players": PLAYERS_CSV,
        "more_players": "Player,Team\n",
        "notes": "x",
    }.items():
        (season_dir / f"{name}.csv").write_text(content, encoding="utf-8")
    return str(season_dir.parents[1])


@pytest.fixture(scope="module")
def store(spark, folder, tmp_path_factory):
    return load_csv_folder(
        spark, folder, str(tmp_path_factory.mktemp("model")), on_fault="fail"
    )


@pytest.fixture(scope="module")
def model(spark, store):
    return open_model(spark, store.location)


def test_model_has_expected_schemas_and_row_counts(model):
    assert {table: model[table].schema for table in model} == MODEL_SCHEMAS
    expected_counts = {
        "equipe": 4,
        "joueur": 5,
        "statistiquejoueur": 5,
        "rencontre": 3,
        "resultatmatch": 6,
    }
    assert_rows_equal(table_row_counts(model), expected_counts.items())
    assert_rows_equal(
        model["competition"].select("nomcompetition"), [("North League",)]
    )
    assert_rows_equal(
        model["statistiquejoueur"].select("nbmatchesplayed").distinct(), [(1,)]
    )


def test_load_reports_data_quality_issues(store):
    expected_reasons = [
        ("fixture_rows", "incomplete"),
        ("player_rows", "incomplete"),
        *[("player_rows", "bad_age")] * 2,
    ]
    assert_rows_equal(
        store.read("quarantine").select("source_table", "reason"), expected_reasons
    )
    assert_rows_equal(
        store.read("rejected_records").select("record"),
        [(PLAYERS_CSV.splitlines()[-1],)],
    )
    assert store.read("missing_columns").count() == 5
    assert ("matches", "gf", 6, 2) in to_tuples(store.read("null_profile"))


def test_load_is_idempotent(spark, folder, store, model):
    reloaded_model = open_model(
        spark, load_csv_folder(spark, folder, store.location).location
    )
    for table in model:
        assert_rows_equal(reloaded_model[table], model[table])


@pytest.mark.parametrize(
    "name, expected",
    {
        "top_scorers": [
            ("Ana Ríos", 2),
            ("Bo Lind", 2),
            ("Cy Oke", 1),
            ("Di Vale", 1),
            ("Flo Yu", 1),
        ],
        "most_decisive_players": [
            ("Flo Yu", 4),
            ("Ana Ríos", 3),
            ("Bo Lind", 2),
            ("Cy Oke", 1),
            ("Di Vale", 1),
        ],
        "most_disciplined_players": [
            ("Bo Lind", 0),
            ("Di Vale", 0),
            ("Ana Ríos", 1),
            ("Flo Yu", 1),
            ("Cy Oke", 3),
        ],
        "nationalities_by_team": [
            ("es ESP", 2),
            (None, 1),
            ("eng ENG", 1),
            ("eng ENG", 1),
        ],
        "team_goals": [("Alder", 5), ("Birch", 1), ("St Mary's", 1)],
        "team_goal_averages": [("Alder", 2.5), ("Birch", 0.5), ("St Mary's", 0.5)],
        "league_standings": [("Alder", 6), ("Birch", 1), ("St Mary's", 1)],
        "best_defences": [("Alder", 0), ("Birch", 3), ("St Mary's", 4)],
        "top_scorers_per_team": [
            ("Alder", 2),
            ("Alder", 2),
            ("Birch", 1),
            ("St Mary's", 1),
        ],
        "matches_played": [("Alder", 2), ("Birch", 2), ("St Mary's", 2)],
    }.items(),
)
def test_analysis_run_by_title_returns_expected_rows(model, name, expected):
    chart = CHARTS[name]
    assert_rows_equal(
        Dashboard(model, ALL_TEAMS).run(chart.title).select(chart.label, chart.value),
        expected,
        ordered=True,
    )


def test_team_filter_applies_before_limit_and_treats_input_as_literal(model):
    assert_rows_equal(
        Dashboard(model, "St Mary's", top=1).top_scorers(),
        [("Flo Yu", "FW", "eng ENG", "St Mary's", 1)],
    )
    assert_rows_equal(
        Dashboard(model, "St Mary's").top_scorers_per_team(),
        [("St Mary's", "Flo Yu", 1)],
    )
    # Simulated SQL injection attempt.
    assert Dashboard(model, "x' OR '1'='1").league_standings().isEmpty()


def test_unknown_analysis_raises_error(model):
    with pytest.raises(ValueError, match="unknown analysis"):
        Dashboard(model).run("share_inputs")


def test_csv_exports_include_all_columns_in_order(spark, model, as_if_large, tmp_path):
    csv_store = CsvStore(spark, str(tmp_path))
    export_dashboard(
        Dashboard(model), csv_store, ["top_scorers", "Classement des équipes"]
    )
    assert read_csv_rows(csv_store, "top_scorers")[:4] == [
        ["nomjoueur", "position", "nationalite", "nomequipe", "total_buts"],
        ["Ana Ríos", "FW,MF", "es ESP", "Alder", "2"],
        ["Bo Lind", "FW", "es ESP", "Alder", "2"],
        ["Cy Oke", "DF", "", "Alder", "1"],
    ]
    assert [row[0] for row in read_csv_rows(csv_store, "league_standings")] == [
        "nomequipe",
        "Alder",
        "Birch",
        "St Mary's",
    ]
    assert (
        "".join(
            path.read_text(encoding="utf-8") for path in tmp_path.rglob("*.csv")
        ).count('"')
        == 2
    )


def test_custom_sql_binds_parameters(spark, model):
    statement = "SELECT nomjoueur FROM joueur WHERE nationalite = :nation AND nomjoueur RLIKE '^.{2} ' ORDER BY 1 DESC;"
    assert_rows_equal(run_sql(model, statement, {"nation": "es ESP"}), [("Bo Lind",)])
    match_sheet_df = match_sheet(model, "St Mary's").select(
        "home_team", "away_team", "home_goals", "away_goals"
    )
    assert_rows_equal(
        match_sheet_df, [("Birch", "St Mary's", 1, 1), ("St Mary's", "Alder", 0, 3)]
    )
    assert not spark.catalog.tableExists("joueur")


def test_cli_commands_produce_expected_output(store, capsys, tmp_path):
    main(["list"])
    assert "league_standings" in capsys.readouterr().out
    main(
        [
            "analysis",
            store.location,
            "Meilleurs buteurs par équipe",
            "--team",
            "Birch",
            "--season",
            "2024-2025",
        ]
    )
    assert "Di Vale" in capsys.readouterr().out
    main(
        [
            "sql",
            store.location,
            "SELECT upper(nomequipe) FROM equipe WHERE nomequipe = :name",
            "--bind",
            "name",
            "Dune",
        ]
    )
    assert "DUNE" in capsys.readouterr().out
    main(
        [
            "run",
            "team_goals",
            store.location,
            "--team",
            "Alder",
            "--csv",
            str(tmp_path / "goals"),
        ]
    )
    assert [path.read_text() for path in tmp_path.rglob("*.csv")] == [
        "nomequipe,buts_marques\nAlder,5\n"
    ]
