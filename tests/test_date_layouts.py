"""Tests for parsing and inferring date layouts other than yyyy-MM-dd. All input files are synthetic."""

import datetime as dt
import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tests import plain
from tests.loads import BASE_FIXTURE, PLAYER
from tests.support import (
    assert_rows_equal,
    at,
    run_reference_sql,
    create_df,
    read_table_rows,
    to_tuples,
    write_data_dir,
)
from touchline.cli import main
from touchline.functions.dates import COMMON_LAYOUTS, infer_date_candidates, parse_date
from touchline.loading.date_layouts import ANY_LAYOUT
from touchline.plans import file_load, load, scrape
from touchline.quality.queries import (
    file_date_layouts,
    scrape_date_layouts,
    stray_dates,
)
from touchline.runtime import MAX_FILE_BYTES
from touchline.sources import csv_folder
from touchline.sources.store import Store

SQUAD_CSV = "Player,Nation,Pos,Age,Performance_CrdY,Performance_CrdR,Team\nAna,qb QAB,FW,24,1,0,Alder\n"

# Layouts outside the predefined candidates, mapped to their strftime formats.
UNCOMMON_LAYOUTS = {
    "d/M/yy": "%d/%m/%y",
    "M-d-yyyy H:mm": "%m-%d-%Y 9:05",
    "d. M. yyyy": "%d. %m. %Y",
    "d-MMM-yyyy": "%d-%b-%Y",
    "EEE, d MMM yyyy": "%a, %d %b %Y",
    "EEEE MMMM d, yyyy": "%A %B %d, %Y",
    "yyyy-M-d H:mm:ss": "%Y-%m-%d 00:00:00",
    "yyyy-M-d'T'H:mm": "%Y-%m-%dT23:59",
    "yyyyMMdd": "%Y%m%d",
}


def build_match_csv(*dates: str) -> str:
    lines = (f'"{date}",15:00,1,Home,W,1,0,Birch,Alder\n' for date in dates)
    return "Date,Time,Round,Venue,Result,GF,GA,Opponent,Team\n" + "".join(lines)


def write_input_files(tmp_path, **files: str) -> str:
    (season_dir := tmp_path / "files" / "North" / "2024-2025").mkdir(parents=True)
    for name, content in files.items():
        (season_dir / f"{name}.csv").write_text(content)
    return f"{tmp_path}/files"


def test_parse_date_requires_valid_date_and_exact_layout(spark, configure):
    configure({"spark.sql.legacy.timeParserPolicy": "EXCEPTION"})
    rng = random.Random(1)
    parts = [
        "2024",
        "2023",
        "0000",
        "0001",
        "24",
        "02",
        "2",
        "12",
        "13",
        "29",
        "30",
        "00",
        "٠٢",
    ]
    texts = [rng.choice("-/.").join(rng.choices(parts, k=3)) for _ in range(6000)]
    texts += [
        None,
        "",
        " 2024-02-12",
        "2024-02-12\n",
        "12x02x2024",
        "2024-02-12 15:00",
        "12/02.2024",
    ]
    date_columns = {
        f"date{index}": parse_date(col("text"), layout)
        for index, layout in enumerate(COMMON_LAYOUTS)
    }
    parsed_df = spark.createDataFrame(zip(texts), "text string").withColumns(
        date_columns
    )
    assert_rows_equal(
        parsed_df,
        [
            (
                text,
                *(plain.parse_date_strict(text, layout) for layout in COMMON_LAYOUTS),
            )
            for text in texts
        ],
    )


@pytest.mark.parametrize(
    "layout, fitting, unfitting",
    [
        ("d MMM yyyy", "7 Sep 2024", "7 Sept 2024"),
        ("MMMM d, yyyy", "September 07, 2024", "September 31, 2024"),
        ("M/d/yyyy", "9/7/2024", "9/7/24"),
        ("yyyyMMdd", "20240907", "2024907"),
        ("dd/MM/yy", "07/09/24", "07/09/2024"),
        ("EEE d MMM 'yy", "Sat 7 Sep '24", "Sun 7 Sep '24"),
        ("yyyy-MM-dd'T'HH:mm:ss", "2024-09-07T23:59:59", "2024-09-07T24:00:00"),
        ("yyyy年M月d日", "2024年9月7日", "2024年9月7"),
    ],
)
def test_parse_date_supports_custom_layouts(spark, layout, fitting, unfitting):
    parsed_df = spark.range(1).select(
        *(parse_date(lit(text), layout) for text in (fitting, unfitting))
    )
    assert parsed_df.first() == (dt.date(2024, 9, 7), None)


@pytest.mark.parametrize(
    "layout",
    ["dd/mm/yyyy", "dd/MM/yyy", "MM/yyyy", "dd/dd/MM/yyyy", "yyyy-MM-ddTHH", ""],
)
def test_parse_date_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError, match="one year, month and day"):
        parse_date(lit(""), layout)


def test_layout_report_matches_reference(spark, data_dir):
    expected = []
    for file in {
        file["file_id"]: file for file in read_table_rows(data_dir, "staging_files")
    }.values():
        dates = [
            record["Date"]
            for record in plain.read_csv(file["content"])[1]
            if record.get("Date")
        ]
        layout, tied_layout, *_ = *plain.find_best_date_layouts(dates), None, None
        parsed_count = (
            sum(plain.parse_date_strict(date, layout) is not None for date in dates)
            if layout
            else 0
        )
        expected += [
            (file["file_id"], layout, tied_layout, len(dates), parsed_count)
        ] * (file["kind"] == "matches")
    assert_rows_equal(
        file_date_layouts(spark, data_dir).drop("league", "season"), expected
    )


def test_infers_layout_per_file(spark, tmp_path):
    input_dir = write_input_files(
        tmp_path,
        a_matches=build_match_csv(
            "03/04/2024", "25/04/2024", "2024-04-30", "04/26/2024", "27/04/2024", ""
        ),
        b_matches=build_match_csv("03/04/2024", "04/03/2024", "04/28/2024"),
        c_matches=build_match_csv("05/06/2024"),
        d_matches=build_match_csv("soon"),
        e_matches=build_match_csv(),
        players=SQUAD_CSV,
    )
    main(["load-csv", input_dir, f"{tmp_path}/model", "--infer-dates"])
    store = Store(spark, f"{tmp_path}/model")
    expected_layouts = [
        ("dd/MM/yyyy", None, 5, 3),
        ("MM/dd/yyyy", None, 3, 3),
        ("MM/dd/yyyy", "dd/MM/yyyy", 1, 1),
    ]
    expected_layouts += [(None, None, 1, 0), (None, None, 0, 0)]
    assert_rows_equal(
        store.read("date_layouts")
        .orderBy("file_id")
        .drop("file_id", "league", "season"),
        expected_layouts,
        True,
    )

    # The second file duplicates the first file's 3 April match in a different date layout.
    expected_dates = [
        (1, 4, 3),
        (1, 4, 25),
        (1, 4, 27),
        (2, 3, 4),
        (2, 4, 28),
        (3, 5, 6),
    ]
    matches_df = file_load.read_matches_with_source(store).select(
        "file_id", "date_match"
    )
    assert_rows_equal(
        matches_df,
        [
            (file_id, dt.date(2024, month, day))
            for file_id, month, day in expected_dates
        ],
    )
    expected_quarantine = [
        (1, "2024-04-30", "bad_date"),
        (1, "04/26/2024", "bad_date"),
        (1, None, "incomplete"),
    ]
    expected_quarantine += [
        (2, "04/03/2024", "repeated_match"),
        (4, "soon", "bad_date"),
    ]
    assert_rows_equal(
        store.read("quarantine").select("file_id", "match_date", "reason"),
        expected_quarantine,
    )
    assert_rows_equal(store.read("joueur").select("nomjoueur"), [("Ana",)])


def test_accepts_explicit_layout_and_does_not_infer_by_default(spark, tmp_path):
    command = [
        "load-csv",
        write_input_files(tmp_path, matches=build_match_csv("05/06/2024")),
        f"{tmp_path}/model",
    ]
    main(command)
    assert Store(spark, f"{tmp_path}/model").read("rencontre").isEmpty()
    main([*command, "--date-layouts", "dd/MM/yyyy"])
    assert_rows_equal(
        Store(spark, f"{tmp_path}/model").read("rencontre").select("date_match"),
        [(dt.date(2024, 6, 5),)],
    )


def test_infers_one_layout_across_chunks_of_large_file(
    spark, as_if_large, configure, monkeypatch, tmp_path
):
    configure({MAX_FILE_BYTES: "100"})
    monkeypatch.setattr(csv_folder, "RECORDS_PER_PIECE", 4)
    input_dir = write_input_files(
        tmp_path,
        matches=build_match_csv(*(f"{day:02}/03/2024" for day in range(1, 14))),
    )
    store = file_load.load_csv_folder(
        spark, input_dir, f"{tmp_path}/model", date_layouts=COMMON_LAYOUTS
    )
    assert store.read("files").count() == 4
    assert_rows_equal(
        store.read("date_layouts").select("file_id", "date_layout", "fitting"),
        [(1, "dd/MM/yyyy", 13)],
    )
    assert_rows_equal(
        store.read("rencontre").select("date_match"),
        [(dt.date(2024, 3, day),) for day in range(1, 14)],
    )


@pytest.mark.parametrize("candidates", [COMMON_LAYOUTS, ANY_LAYOUT])
def test_infers_layout_per_scrape_for_staged_rows(spark, candidates):
    dates = [
        (1, "Alder", "01/02/2024"),
        (1, "Cedar", "13/02/2024"),
        (2, "Dune", "01/02/2024"),
        (2, "Dune", "1/2/24"),
    ]
    fixture_rows = [
        BASE_FIXTURE | dict(zip(("scrape_id", "team", "match_date"), row), row_id=n)
        for n, row in enumerate(dates)
    ]
    staged_dfs = [
        create_df(spark, "fixture_rows", fixture_rows),
        create_df(spark, "player_rows", [PLAYER]),
    ]
    fixtures_df = load.validate_latest_scrapes(
        *staged_dfs, date_layouts=candidates
    ).fixtures.orderBy("row_id")
    expected = [
        (dt.date(2024, 2, 1), None),
        (dt.date(2024, 2, 13), None),
        (dt.date(2024, 1, 2), None),
    ]
    assert_rows_equal(
        fixtures_df.select("read_date", "reason"),
        [*expected, (None, "bad_date")],
        ordered=True,
    )


def test_scrapes_and_loads_dates_with_month_names(spark, tmp_path):
    fixtures_html = "<table><tr><th>Date<th>Comp<th>Venue<th>Result<th>Opponent<tr><td>7 Sep 2024<td>North<td>Home<td>W<td>B"
    html_by_url = {
        "comps/1": '<a href="/squads/2024-2025/a">Alder</a>',
        "squads/2024-2025/a": fixtures_html,
    }
    pages = [
        (n, f"http://x.example/{url}", "North", "2024-2025", at(n), html_by_url[url])
        for n, url in enumerate(html_by_url)
    ]
    scrape.scrape_to_staging(
        create_df(spark, "site_pages", pages), f"{tmp_path}/staging"
    )
    store = file_load.load_csv_folder(
        spark, f"{tmp_path}/staging", f"{tmp_path}/model", date_layouts=["d MMM yyyy"]
    )
    assert_rows_equal(
        store.read("rencontre").select("date_match"), [(dt.date(2024, 9, 7),)]
    )


def test_infers_candidate_layouts_and_dates(spark):
    expected = {
        "03/04/24": [
            ("M/d/yy", "2024-03-04"),
            ("d/M/yy", "2024-04-03"),
            ("yy/M/d", "2003-04-24"),
        ],
        "3.4.2024": [("d.M.yyyy", "2024-04-03")],
        "1 May 69": [("d MMM yy", "1969-05-01"), ("d MMMM yy", "1969-05-01")],
        "31/12/68": [("d/M/yy", "2068-12-31")],
        "Wed 03/04/2024": [("EEE d/M/yyyy", "2024-04-03")],
        **dict.fromkeys(
            [
                None,
                "",
                "soon",
                "Tue 03/04/2024",
                "30/02/2024",
                "1/2/024",
                "0000-01-01",
                "9" * 9000,
            ],
            [],
        ),
        **dict.fromkeys(
            ["2024-04-03\n", "2024-04-03 24:00", "3 Mai 2024", "20241301", "3|4|2024"],
            [],
        ),
    }
    candidates_df = spark.createDataFrame(zip(expected), "text string").select(
        "text", infer_date_candidates(col("text"))
    )
    assert {
        text: [(candidate.layout, str(candidate.date)) for candidate in candidates]
        for text, candidates in candidates_df.collect()
    } == expected


def test_dates_round_trip_with_inferred_and_explicit_layouts(spark):
    days = [
        dt.date(1969, 1, 1) + dt.timedelta(days=offset)
        for offset in range(0, 36_500, 97)
    ]
    rows = [
        (layout, day.strftime(UNCOMMON_LAYOUTS[layout]), day)
        for layout, day in product(UNCOMMON_LAYOUTS, days)
    ]
    df = spark.createDataFrame(rows, "layout string, text string, day date")
    text = col("text")
    inferred_dates = F.filter(
        infer_date_candidates(text),
        lambda candidate: candidate["layout"] == col("layout"),
    )["date"]
    parsed_date = coalesce(
        *(
            when(col("layout") == layout, parse_date(text, layout))
            for layout in UNCOMMON_LAYOUTS
        )
    )
    assert_rows_equal(
        df.select(text, inferred_dates, parsed_date),
        [(text, [day], day) for _, text, day in rows],
    )


def test_uncommon_scrape_layouts_and_nonconforming_dates_match_reference_sql(
    spark, as_if_large, tmp_path
):
    rng = random.Random(4)
    formats = list(UNCOMMON_LAYOUTS.values())

    def generate_date_text(scrape_id: int) -> str | None:
        day = dt.date(2024, 8, 1) + dt.timedelta(days=rng.randrange(280))
        texts = [
            day.strftime(formats[scrape_id % len(formats)]),
            day.strftime(rng.choice(formats)),
            "soon",
            None,
        ]
        return rng.choices(texts, [20, 4, 1, 1])[0]

    rows = [
        (scrape_id, generate_date_text(scrape_id))
        for scrape_id in [*range(len(formats))] * 200 + [*range(20, 200)] * 2
    ]
    rows += [(200, None), (201, "soon")]
    input_dir = write_data_dir(
        tmp_path,
        fixture_rows=[
            {"scrape_id": scrape_id, "match_date": text} for scrape_id, text in rows
        ],
    )
    layouts = sorted(to_tuples(scrape_date_layouts(spark, input_dir)))
    # The two-digit years 24 and 25 are also valid days in every month, so these layouts tie.
    tied_layouts = {"d/M/yy": "yy/M/d"}
    assert [row[1:3] for row in layouts[: len(formats)]] == [
        (layout, tied_layouts.get(layout)) for layout in UNCOMMON_LAYOUTS
    ]
    assert_rows_equal(layouts, run_reference_sql(input_dir, "scrape_date_layouts"))
    assert_rows_equal(
        stray_dates(spark, input_dir), run_reference_sql(input_dir, "stray_dates")
    )


def test_suggests_correction_only_if_one_candidate_date_is_in_scrape_range(
    spark, tmp_path
):
    valid_dates = ["2024-08-01", "2024-10-31"] * 3
    corrections = {
        "03/09/2024": dt.date(2024, 9, 3),
        "09/10/2024": None,
        "09/09/2024": dt.date(2024, 9, 9),
    }
    corrections |= {"25/12/2024": None, "postponed": None}
    input_dir = write_data_dir(
        tmp_path,
        fixture_rows=[
            {"scrape_id": 1, "match_date": text}
            for text in (*valid_dates, *corrections)
        ],
    )
    assert_rows_equal(
        stray_dates(spark, input_dir),
        [(1, text, 1, "yyyy-M-d", day) for text, day in corrections.items()],
    )


def test_discover_dates_flag_loads_files_with_uncommon_layouts(spark, tmp_path):
    input_dir = write_input_files(
        tmp_path,
        a_matches=build_match_csv(
            "Sat, 7 Sep 2024", "Sun, 15 Sep 2024", "Mon, 15 Sep 2024"
        ),
        b_matches=build_match_csv("2024-09-07 00:00:00", "2024-09-21 00:00:00"),
        c_matches=build_match_csv(),
    )
    main(["load-csv", input_dir, f"{tmp_path}/model", "--discover-dates"])
    store = Store(spark, f"{tmp_path}/model")
    expected_layouts = [
        (1, "EEE, d MMM yyyy", None, 3, 2),
        (2, "yyyy-M-d H:mm:ss", None, 2, 2),
        (3, None, None, 0, 0),
    ]
    assert_rows_equal(
        store.read("date_layouts").drop("league", "season"), expected_layouts
    )
    assert_rows_equal(
        store.read("rencontre").select("date_match"),
        [(dt.date(2024, 9, day),) for day in (7, 15, 21)],
    )
    expected_quarantine = [
        ("Mon, 15 Sep 2024", "bad_date"),
        ("2024-09-07 00:00:00", "repeated_match"),
    ]
    assert_rows_equal(
        store.read("quarantine").select("match_date", "reason"), expected_quarantine
    )
