"""Naive reference implementations of page, file and name parsing, used to verify the Spark versions."""

import csv
import datetime as dt
import io
import re
import unicodedata
from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, TreeBuilder

from touchline.extraction.rules import DEFAULT_RULES
from touchline.extraction.tables import LISTED_FIXTURE_HEADERS
from touchline.functions.dates import COMMON_LAYOUTS
from touchline.sources.staged_files import MISSING_VALUES


class _HTMLTreeParser(HTMLParser):
    def __init__(self, markup: str):
        super().__init__()
        self.builder = TreeBuilder()
        self.feed(f"<page>{markup}</page>")

    def handle_starttag(self, tag, attributes):
        self.builder.start(tag, dict(attributes))
        if tag in ("img", "meta", "br"):
            self.builder.end(tag)

    def handle_endtag(self, tag):
        self.builder.end(tag)

    def handle_data(self, data):
        self.builder.data(data)


def _extract_text(element: Element) -> str:
    return " ".join("".join(element.itertext()).split())


def links(page: dict) -> list[tuple]:
    anchors = _HTMLTreeParser(page["html"] or "").builder.close().iter("a")
    return [
        (
            (
                None
                if a.get("href") is None
                else urljoin(page["url"], a.get("href").strip())
            ),
            _extract_text(a),
        )
        for a in anchors
    ]


def grids(page: dict) -> list[tuple[int, list[list]]]:
    """Return (header row count, all rows) for each visible table."""
    root = _HTMLTreeParser(page["html"] or "").builder.close()
    for element in list(root.iter()):
        if "display:none" in element.get("style", "").replace(" ", "").lower():
            element.tag, element.text, element[:] = "hidden", None, []
    return [_parse_table_grid(table) for table in root.iter("table")]


def _parse_table_grid(table: Element) -> tuple[int, list[list]]:
    header = table.findall("thead/tr")
    footer = table.findall("tfoot/tr")
    body = [row for row in table.iter("tr") if row not in header + footer]
    if not header:
        while body and body[0].find("td") is None:
            header.append(body.pop(0))
    rows = header + body + footer
    grid = {}
    for y, row in enumerate(rows):
        x = 0
        for cell in (cell for cell in row if cell.tag in ("td", "th")):
            for _ in range(int(cell.get("colspan", 1))):
                while (y, x) in grid:
                    x += 1
                grid.update(
                    {
                        (y + row_offset, x): _extract_text(cell) or None
                        for row_offset in range(int(cell.get("rowspan", 1)))
                    }
                )
    widths = [
        max((x + 1 for row, x in grid if row == y), default=0) for y in range(len(rows))
    ]
    return len(header), [
        [grid.get((y, x)) for x in range(width)] for y, width in enumerate(widths)
    ]


def item(row: list, index: int):
    return row[index] if index < len(row) else None


def column_names(header: list[list]) -> list:
    column_levels = [
        [item(row, x) for row in header if item(row, x)]
        for x in range(max(map(len, header), default=0))
    ]
    return ["_".join(levels).strip("_") if levels else None for levels in column_levels]


def find_key_column_index(names: list) -> int | None:
    return next(
        (
            x
            for x, name in enumerate(names)
            if name and name.lower().split("_")[0] == "player"
        ),
        None,
    )


def tables(page: dict, header_rows: int | None = None) -> list[tuple[list, list[list]]]:
    def strip_thousands_separators(text):
        return (
            text.replace(",", "")
            if text and re.fullmatch(r"-?\d{1,3}(,\d{3})+(\.\d+)?", text)
            else text
        )

    table_grids = [
        (header_rows or detected_header_rows, rows)
        for detected_header_rows, rows in grids(page)
    ]
    return [
        (
            column_names(rows[:n]),
            [list(map(strip_thousands_separators, row)) for row in rows[n:]],
        )
        for n, rows in table_grids
    ]


def cells(pages: list[dict], header_rows: int | None = None) -> list[tuple]:
    return [
        (page["page_id"], table_index, y, x, item(names, x), value)
        for page in pages
        for table_index, (names, rows) in enumerate(tables(page, header_rows))
        for y, row in enumerate(rows)
        for x, value in enumerate(row)
        if value
    ]


def reference_headers(pages: list[dict], depth: int) -> list[tuple]:
    return [
        (
            page["page_id"],
            table_index,
            x,
            [item(row, x) for row in rows[:depth]],
            name,
            x == find_key_column_index(names),
        )
        for page in pages
        for table_index, (_, rows) in enumerate(grids(page))
        for names in [column_names(rows[:depth]) if len(rows) >= depth else []]
        for x, name in enumerate(names)
    ]


def squad(page: dict) -> list[tuple[str, list[tuple]]]:
    """Return each player with the (column name, value) pairs of the columns matching the player keywords."""
    for names, rows in tables(page):
        key_index = find_key_column_index(names)
        if key_index is None or not any("Player" in name for name in names if name):
            continue
        keywords = DEFAULT_RULES.player_keywords
        selected_indices = [
            x
            for x, name in enumerate(names)
            if name and any(word in name.lower() for word in keywords)
        ]
        players = [
            row
            for row in rows
            if item(row, key_index) and "total" not in row[key_index].lower()
        ]
        if players:
            return [
                (
                    row[key_index],
                    [(names[x], row[x]) for x in selected_indices if item(row, x)],
                )
                for row in players
            ]
    return []


def fixtures(page: dict, league: str) -> list[dict]:
    for names, rows in tables(page):
        if rows and all(
            any(word in name for name in names if name) for word in ("Date", "Comp")
        ):
            records = [
                {
                    name: item(row, names.index(label)) if label in names else None
                    for name, label in LISTED_FIXTURE_HEADERS.items()
                }
                for row in rows
            ]
            dated_records = [row for row in records if row["match_date"]]
            if any(row["comp"] for row in dated_records):
                return [
                    row
                    for row in dated_records
                    if row["comp"] and league in row["comp"]
                ]
            return dated_records
    return []


def get_latest_pages_by_url(pages: list[dict]) -> dict[str, dict]:
    return {
        page["url"]: page
        for page in sorted(
            pages, key=lambda page: (page["fetched_at"], page["page_id"])
        )
    }


def team_links(pages: list[dict]) -> list[dict]:
    records = []
    for page in (
        page for url, page in get_latest_pages_by_url(pages).items() if "/comps/" in url
    ):
        seen_texts, team_by_href = set(), {}
        for link_pos, (href, text) in enumerate(links(page)):
            if (
                text
                and text not in seen_texts
                and href
                and "/squads/" in href
                and page["season"] in href
            ):
                seen_texts.add(text)
                team = team_by_href.setdefault(href, text)
                source_metadata = {
                    "page_id": page["page_id"],
                    "link_pos": link_pos,
                    "league": page["league"],
                    "season": page["season"],
                }
                records.append(
                    source_metadata
                    | {
                        "href": href,
                        "link_text": text,
                        "team": team,
                        "followed": team == text,
                    }
                )
    return records


def visits(pages: list[dict]) -> list[tuple[dict, dict | None]]:
    latest_pages = get_latest_pages_by_url(pages)
    followed_links = [link for link in team_links(pages) if link["followed"]]
    return [
        (link, latest_pages.get(link["href"]))
        for link in sorted(followed_links, key=lambda k: (k["page_id"], k["link_pos"]))
    ]


def read_csv(content: str | None) -> tuple[list[str], list[dict], int]:
    """Return the CSV header, the valid records as dicts, and the number of records with too many fields."""
    text = (content or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    header = [name.strip() for name in header]
    record_dicts = [
        {name: item(record, header.index(name)) for name in header}
        for record in records
        if len(record) <= len(header)
    ]
    valid_records = [
        {
            name: None if text in MISSING_VALUES else text
            for name, text in record.items()
        }
        for record in record_dicts
    ]
    return header, valid_records, len(records) - len(valid_records)


def parse_date_strict(text: str | None, layout: str) -> dt.date | None:
    """Parse a date, returning None unless formatting it with the same layout reproduces the text exactly."""
    pattern = layout.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d")
    try:
        date = dt.datetime.strptime(text or "", pattern).date()
    except ValueError:
        return None
    return date if format_date(date, layout) == text else None


def format_date(date: dt.date, layout: str) -> str:
    return (
        layout.replace("yyyy", f"{date.year:04}")
        .replace("MM", f"{date.month:02}")
        .replace("dd", f"{date.day:02}")
    )


def find_best_date_layouts(texts: list[str | None]) -> list[str]:
    """Return the common layouts that parse the most values, or an empty list if none match."""
    match_counts = {
        layout: sum(parse_date_strict(text, layout) is not None for text in texts)
        for layout in COMMON_LAYOUTS
    }
    return [
        layout
        for layout in match_counts
        if match_counts[layout] == max(match_counts.values()) > 0
    ]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for y, source_char in enumerate(source, 1):
        prev_row, row = row, [y]
        for x, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[x] + 1,
                    row[-1] + 1,
                    prev_row[x - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def folded(name: str) -> str:
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", name)
        if unicodedata.category(char) != "Mn"
    )
    return " ".join(unaccented.lower().split())
