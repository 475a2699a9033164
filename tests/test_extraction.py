"""Tests for extracting links, table cells and staged CSV from pages. All pages are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    regexp_replace,
    spark_partition_id,
)

from tests import plain
from tests.support import (
    assert_rows_equal,
    at,
    run_reference_sql,
    read_csv_rows,
    create_df,
    read_table_rows,
    to_tuples,
    write_data_dir,
)
from touchline.cli import main
from touchline.extraction import links, queries, tables, visits
from touchline.extraction.rules import SiteRules
from touchline.plans import chain, file_load, scrape
from touchline.plans import queries as jobs
from touchline.runtime import materialize
from touchline.sources.csv_output import CsvStore
from touchline.sources.schemas import MODEL_SCHEMAS
from touchline.sources.store import Store

LEAGUE_PAGE = """
<a href="/squads/a1/2024-2025/Alder"> Alder </a> <a href="/squads/a1/2024-2025/Alder">Alder</a>
<a href="/squads/a1/2024-2025/Alder">Alder Town</a> <a href="/squads/b2/2023-2024/Birch">Birch</a>
<a href="/squads/c3/2024-2025/Cedar"><img src="crest.png"></a> <a href="/squads/d4/2024-2025/Dune">Dune</a>
"""
TEAM_PAGE = """
<!-- <table><tr><th>Player</th></tr><tr><td>Hidden</td></tr></table> -->
<table>
  <thead>
    <tr><th rowspan="2">Player</th><th></th><th>Playing Time</th><th colspan="2">Performance</th></tr>
    <tr><th>Age</th><th>Min</th><th>Gls</th><th>CrdY</th></tr>
  </thead>
  <tbody><tr><th><a href="/p/1">Ana R&iacute;os</a></th><td>24</td><td>1,260</td><td>2</td><td></td></tr></tbody>
  <tfoot><tr><th>Squad Total</th><td>24.0</td><td>1,260</td><td>2</td><td>0</td></tr></tfoot>
</table>
<table>
  <tr><th>Date</th><th>Comp</th><th>Venue</th><th>Result</th><th>Opponent</th><th>Notes</th></tr>
  <tr><td>2024-08-17</td><td>North</td><td rowspan="2">Home</td><td>W</td><td>None</td><td>Opener</td></tr>
  <tr><td>2024-08-20</td><td>Shield</td></tr>
  <tr><td></td><td></td><td></td><td></td></tr>
</table>
"""
# Deliberately malformed: a colspan that overflows the column index, and a character reference too long to parse.
MALFORMED_PAGE = "<table><tr><td colspan=99999999999>x</td></tr></table>"
MALFORMED_ENTITY = f"&#{'9' * 5000};"


def create_site_pages_df(spark, league_page: str, alder_page: str, dune_page: str):
    bodies = {
        "comps/1": league_page,
        "squads/a1/2024-2025/Alder": alder_page,
        "squads/d4/2024-2025/Dune": dune_page,
    }
    pages = [
        (n, f"https://x.example/{path}", "North", "2024-2025", at(n), bodies[path])
        for n, path in enumerate(bodies)
    ]
    return create_df(spark, "site_pages", pages)


def extract_cells_from_html(spark, html: str):
    return tables.extract_table_cells(
        create_df(spark, "site_pages", [{"page_id": 1, "html": html}])
    ).drop("page_id")


@pytest.fixture(scope="module")
def site(spark):
    return create_site_pages_df(spark, LEAGUE_PAGE, TEAM_PAGE, MALFORMED_PAGE)


@pytest.fixture(scope="module")
def visited(site):
    return materialize(visits.parse_team_pages(site))


@pytest.fixture
def pages(data_dir):
    return read_table_rows(data_dir, "site_pages")


def get_team_key(link: dict) -> tuple:
    return link["league"], link["season"], link["team"]


def test_links_match_reference(spark, data_dir, pages):
    expected = [
        (page["page_id"], pos, *link)
        for page in pages
        for pos, link in enumerate(plain.links(page))
    ]
    assert_rows_equal(queries.extract_links(spark, data_dir), expected)


def test_team_links_match_reference(spark, data_dir, pages):
    assert_rows_equal(
        queries.team_links(spark, data_dir),
        [link.values() for link in plain.team_links(pages)],
    )


def test_cells_match_reference(spark, data_dir, pages):
    assert_rows_equal(queries.extract_table_cells(spark, data_dir), plain.cells(pages))
    assert_rows_equal(
        queries.extract_two_level_cells(spark, data_dir),
        plain.cells(pages, header_rows=2),
    )


def test_table_sizes_match_reference(spark, data_dir, pages):
    cell_counts = Counter(cell[:2] for cell in plain.cells(pages))
    expected = [
        (
            page["page_id"],
            idx,
            header_rows,
            len(rows) - header_rows,
            max(map(len, rows), default=0),
            cell_counts[page["page_id"], idx],
        )
        for page in pages
        for idx, (header_rows, rows) in enumerate(plain.grids(page))
    ]
    assert_rows_equal(
        queries.table_sizes(spark, data_dir).drop("spanning_cells"), expected
    )


def test_table_sizes_counts_billions_of_cells_without_expanding_spans(spark):
    html = (
        "<table><tr><th rowspan=3>A<tr><td colspan=2000000000 rowspan=3>x<td>y<tr><tr>"
    )
    sizes_df = tables.table_sizes(
        create_df(spark, "site_pages", [{"page_id": 1, "html": html}])
    )
    assert_rows_equal(
        sizes_df, [(1, 0, 1, 3, 2_000_000_002, 6_000_000_003, 6_000_000_002)]
    )


def test_two_level_headers_match_reference(spark, data_dir, pages):
    expected = [
        (*pos, *labels, name, is_key)
        for *pos, labels, name, is_key in plain.reference_headers(pages, 2)
    ]
    assert_rows_equal(queries.extract_two_level_headers(spark, data_dir), expected)


def test_staged_players_match_reference(spark, data_dir, pages, tmp_path):
    players = [
        (*get_team_key(link), *player)
        for link, page in plain.visits(pages)
        if page
        for player in plain.squad(page)
    ]
    expected = [(*player, *cell) for *player, cells in players for cell in cells]
    assert_rows_equal(
        jobs.scrape_players_to_staging(spark, data_dir, str(tmp_path)), expected
    )

    header, *rows = read_csv_rows(CsvStore(spark, str(tmp_path)), "players")
    team_idx = header.index("Team")
    actual = [(row[team_idx], sorted(filter(None, row[:team_idx]))) for row in rows]
    assert sorted(actual) == sorted(
        (player[2], sorted(value for _, value in cells)) for *player, cells in players
    )


def test_staged_fixtures_match_reference(spark, data_dir, pages):
    team_fixtures = [
        (link, plain.fixtures(page, link["league"]))
        for link, page in plain.visits(pages)
        if page
    ]
    expected = [
        (*get_team_key(link), *row.values())
        for link, rows in team_fixtures
        for row in rows
    ]
    assert_rows_equal(jobs.scrape_fixtures_to_staging(spark, data_dir), expected)


def test_report_and_refetch_list_match_reference(spark, data_dir, pages):
    expected, failed_pages = [], set()
    for link, page in plain.visits(pages):
        num_players, num_fixtures = (
            (len(plain.squad(page)), len(plain.fixtures(page, link["league"])))
            if page
            else (0, 0)
        )
        parse_status = [["nothing_found", "no_players"], ["no_fixtures", "ok"]][
            num_players > 0
        ][num_fixtures > 0]
        status = (
            "not_fetched"
            if not page
            else "no_body" if page["html"] is None else parse_status
        )
        expected.append(
            (
                link["page_id"],
                link["link_pos"],
                link["league"],
                link["team"],
                status,
                num_players,
                num_fixtures,
            )
        )
        if status != "ok":
            failed_pages.add((link["href"], link["league"], link["season"], status))
    assert_rows_equal(jobs.extraction_report(spark, data_dir), expected)
    assert_rows_equal(queries.pages_to_refetch(spark, data_dir), failed_pages)


def test_pipeline_standings_match_reference(spark, data_dir, pages, tmp_path):
    fixtures = [
        link | row
        for link, page in plain.visits(pages)
        if page
        for row in plain.fixtures(page, link["league"])
    ]
    staging_dir = write_data_dir(
        tmp_path,
        fixture_rows=[
            row | {"row_id": n, "scraped_at": at(0)} for n, row in enumerate(fixtures)
        ],
    )
    assert_rows_equal(
        jobs.pages_to_standings(spark, data_dir),
        run_reference_sql(staging_dir, "standings_with_aliases"),
    )


def test_alternate_team_name_is_aliased_and_not_followed(site):
    links_df = links.team_links(site).select("link_text", "team", "followed")
    assert_rows_equal(
        links_df,
        [
            ("Alder", "Alder", True),
            ("Alder Town", "Alder", False),
            ("Dune", "Dune", True),
        ],
    )
    assert_rows_equal(
        links.scraped_aliases(site), [("Alder Town", "Alder", at(0).date())]
    )


def test_extract_links_handles_anchor_edge_cases(spark):
    cases = {
        '<a data-href="no" title=" href=no" HREF = " yes ">x</a>': (
            "https://x.example/d/yes",
            "x",
        ),
        "<a href>&Zcaron;&#x61;<br>b &amp;amp;</a>": (
            "https://x.example/d/p?q",
            "Žab &amp;",
        ),
        '<a href="?a=1&section=2&amp;b=3"><img alt="a > b">1 < 2</a>': (
            "https://x.example/d/p?a=1&section=2&b=3",
            "1 < 2",
        ),
        '<a hreflang="en"><!-- </a> -->kept<script>"</a>"</script></a>': (None, "kept"),
        f"<a href='x'>{'<b>y</b>' * 50_000}</a>": (
            "https://x.example/d/x",
            "y" * 50_000,
        ),
    }
    page_df = create_df(
        spark,
        "site_pages",
        [{"page_id": 1, "url": "https://x.example/d/p?q#f", "html": "".join(cases)}],
    )
    assert_rows_equal(
        links.extract_links(page_df).select("href", "link_text"),
        cases.values(),
        ordered=True,
    )


def test_parses_unclosed_and_nested_tables(spark):
    html = "<table><tr><th>A<th>B<tr><td>1<td><table><td>inner</table>2</td><td>4<tr><td colspan=x>3"
    outer_cells = [
        (0, 0, 0, "A", "1"),
        (0, 0, 1, "B", "2"),
        (0, 0, 2, None, "4"),
        (0, 1, 0, "A", "3"),
    ]
    assert_rows_equal(
        extract_cells_from_html(spark, html), [*outer_cells, (1, 0, 0, None, "inner")]
    )


def test_write_staging_drops_empty_columns_and_skips_empty_crawl(
    spark, visited, tmp_path
):
    staging = CsvStore(spark, str(tmp_path))
    for crawl_df in (visited, visited, visited.filter("false")):
        scrape.write_staging(crawl_df, staging)
    assert staging.version == 2
    assert [row[:5] for row in read_csv_rows(staging, "players")] == [
        ["Player_Player", "Age", "Playing Time_Min", "Performance_Gls", "Team"],
        ["Ana Ríos", "24", "1260", "2", "Alder"],
    ]
    assert [row[:6] for row in read_csv_rows(staging, "matches")] == [
        ["Date", "Comp", "Venue", "Result", "Opponent", "Team"],
        ["2024-08-17", "North", "Home", "W", "None", "Alder"],
    ]


def test_wide_table_does_not_affect_other_teams(spark, tmp_path):
    extra_columns = [f"xg{i}" for i in range(520)]
    wide_html = (
        "<table><tr><th>Player<th>"
        + "<th>".join(extra_columns)
        + ("<tr><td>Bo" + "<td>1" * len(extra_columns)) * 2
    )
    chain.run_standings_pipeline(
        create_site_pages_df(spark, LEAGUE_PAGE, TEAM_PAGE, wide_html), str(tmp_path)
    )
    assert {*extra_columns, "Age"} <= set(
        read_csv_rows(CsvStore(spark, f"{tmp_path}/staging"), "players")[0]
    )
    # No page has an appearances column, so the value defaults to 1, as it does for an input file without that column.
    players_df = file_load.read_stored_players(Store(spark, f"{tmp_path}/model"))
    assert_rows_equal(
        players_df.select("nomequipe", "nomjoueur", "buts", "nbmatchesplayed"),
        [("Alder", "Ana Ríos", 2, 1)],
    )


def test_wide_spans_are_fully_expanded(spark):
    html = '<table><tr><td colspan="1200">wide<td rowspan=99999999999>next'
    cells_df = extract_cells_from_html(spark, html).select("col_idx", "cell_value")
    assert_rows_equal(cells_df, enumerate(["wide"] * 1200 + ["next"]))


def test_empty_span_of_any_size_emits_no_cells(spark):
    html = """<table><tr><th>A<th colspan=2000000000><th>Z<tr><td>good<td colspan="2000001">
        <tr><td><td colspan=2000000000 rowspan=9><td>far<tr><td>near<td>below</table>"""
    last_col_idx = 2_000_000_001
    expected = [
        (0, 0, "A", "good"),
        (1, last_col_idx, "Z", "far"),
        (2, 0, "A", "near"),
        (2, last_col_idx, "Z", "below"),
    ]
    assert_rows_equal(extract_cells_from_html(spark, html).drop("table_idx"), expected)


def test_large_non_empty_span_is_expanded_across_partitions(spark):
    html = "<table><tr><th>A<th colspan=5>B<tr><td colspan=1100000 rowspan=2>x<tr>"
    cells_df = tables.extract_table_cells(
        create_df(spark, "site_pages", [{"page_id": 1, "html": html}]), tasks=4
    )
    partition_stats_df = cells_df.groupBy(spark_partition_id()).agg(
        count("*"), F.sum("col_idx"), count("column_name")
    )
    _, counts, col_idx_sums, named_counts = zip(*partition_stats_df.collect())
    assert (sum(counts), sum(col_idx_sums), sum(named_counts)) == (
        2_200_000,
        2 * sum(range(1_100_000)),
        12,
    )
    assert max(counts) < 600_000


def test_headers_cover_every_column_of_wide_empty_span(spark):
    page_df = create_df(
        spark,
        "site_pages",
        [{"page_id": 1, "html": '<table><tr><th>A<tr><td>1<td colspan="2000001">'}],
    )
    stats_df = tables.extract_two_level_headers(page_df).agg(
        count("*"), F.max("col_idx"), collect_list("column_name")
    )
    assert_rows_equal(stats_df, [(2_000_002, 2_000_001, ["A_1"])])


def test_scrape_keeps_tables_with_huge_spans(spark, tmp_path):
    squad_html = "<table><tr><th>Player<th colspan=900000000>Age<tr><td>Bo<td colspan=899999999><td>31</table>"
    fixtures_html = "<table><tr><th colspan=5000000>Notes<th>Date<th>Comp<tr><td colspan=5000000>x<td>2024-09-01<td>North"
    parsed_df = visits.parse_team_pages(
        create_site_pages_df(spark, LEAGUE_PAGE, "", squad_html + fixtures_html)
    )
    scrape.write_staging(
        materialize(parsed_df), staging := CsvStore(spark, str(tmp_path))
    )
    assert [row[:2] for row in read_csv_rows(staging, "players")] == [
        ["Player", "Age.899999999"],
        ["Bo", "31"],
    ]
    assert read_csv_rows(staging, "matches")[1][:3] == ["2024-09-01", "North", "Dune"]


def test_squad_header_rows_can_be_set_for_tables_without_header_tags(spark):
    html = "<table><tr><td><td>Performance<tr><td>Player<td>Gls<tr><td>Bo<td>4</table>"
    pages_df = create_site_pages_df(spark, LEAGUE_PAGE, "", html)
    cells_df = visits.explode_player_cells(
        visits.parse_team_pages(pages_df, SiteRules(squad_header_rows=2))
    )
    assert_rows_equal(
        cells_df.select("column_name", "cell_value"),
        [("Player", "Bo"), ("Performance_Gls", "4")],
    )


def test_ignores_colspan_and_style_text_inside_attribute_values(spark):
    html = """<table><tr><td title="was colspan=3">a<td data-tip="<i style='display:none'>x</i>">b</td><td>c"""
    assert_rows_equal(
        extract_cells_from_html(spark, html).select("col_idx", "cell_value"),
        enumerate("abc"),
    )


def test_malformed_entity_does_not_affect_other_content(spark, site, visited):
    malformed_df = create_site_pages_df(
        spark,
        f'{LEAGUE_PAGE}<a href="/{MALFORMED_ENTITY}">{MALFORMED_ENTITY}</a>',
        TEAM_PAGE,
        MALFORMED_PAGE,
    )
    added_links_df = links.extract_links(malformed_df).exceptAll(
        links.extract_links(site)
    )
    assert_rows_equal(
        added_links_df.select("href", "link_text"),
        [("https://x.example/\ufffd", "\ufffd")],
    )
    assert_rows_equal(visits.parse_team_pages(malformed_df), visited)
    assert_rows_equal(
        extract_cells_from_html(
            spark, f"<table><td>{MALFORMED_ENTITY}&#{'0' * 5000}65;"
        ).select("cell_value"),
        [("\ufffdA",)],
    )


def test_applies_custom_site_rules(site):
    other_site_df = site.withColumns(
        {
            name: regexp_replace(
                regexp_replace(name, "squads", "clubs"), "comps", "cups"
            )
            for name in ("url", "html")
        }
    )
    rules = SiteRules(
        league_path="/cups/",
        team_path="/clubs/",
        total_row="^Ana",
        player_keywords=("gls",),
    )
    cells_df = visits.explode_player_cells(
        visits.parse_team_pages(other_site_df, rules)
    )
    assert_rows_equal(
        cells_df.select("player", "column_name", "cell_value"),
        [("Squad Total", "Performance_Gls", "2")],
    )


def test_cli_runs_scrape_and_load_as_separate_steps(spark, site, tmp_path):
    input_dir = write_data_dir(tmp_path / "data", site_pages=to_tuples(site))
    main(["scrape", input_dir, f"{tmp_path}/staging"])
    command = ["load-csv", f"{tmp_path}/staging", f"{tmp_path}/model"]
    main([*command, "--header", "Playing Time_MP", "Playing Time_Min"])
    # Without --as-scraped, the opponent "None" is parsed as null and "Player_Player" is not a recognised column.
    quarantine_df = Store(spark, f"{tmp_path}/model").read("quarantine")
    assert_rows_equal(
        quarantine_df.select("reason", "mp"),
        [("incomplete", None), ("incomplete", "1260")],
    )
    main([*command, "--as-scraped"])
    assert_rows_equal(
        Store(spark, f"{tmp_path}/model").read("joueur").select("nomjoueur"),
        [("Ana Ríos",)],
    )


def test_pipeline_rerun_after_failure_is_idempotent(spark, site, tmp_path, monkeypatch):
    def read_model_snapshot() -> dict:
        return {
            table: sorted(to_tuples(Store(spark, f"{tmp_path}/model").read(table)))
            for table in MODEL_SCHEMAS
        }

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(chain, "standings_by_season", lambda model: 1 / 0)
        chain.run_standings_pipeline(site, str(tmp_path))
    before = read_model_snapshot()
    chain.run_standings_pipeline(site, str(tmp_path))
    assert read_model_snapshot() == before
    assert [player[1] for player in before["joueur"]] == ["Ana Ríos"]
    assert read_csv_rows(CsvStore(spark, f"{tmp_path}/exports"), "standings")[1:] == [
        ["North", "2024-2025", "Alder", "1", "0", "0", "3"],
        ["North", "2024-2025", "None", "0", "0", "1", "0"],
    ]
