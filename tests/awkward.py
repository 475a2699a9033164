"""Generate small random tables of edge cases. All data, including the malformed text, is synthetic.

Values are sampled from small pools so that ties, duplicates and key collisions are frequent.
"""

import csv
import datetime as dt
import io
import random

from tests.support import at
from touchline.sources.schemas import HEADERS_BY_KIND

LEAGUE_NAMES = ["North", 'Sud, "Élite"', "", "a/b=c%"]
SEASONS = ["2020-2021", "2021-2022", "?"]
TEAMS = [
    "Alder",
    "alder",
    "Aldér",
    "Alders",
    "St Orrin's",
    "All Teams",
    " Birch ",
    "",
    "Ｚ",
    "😀 FC",
    "a:b",
    None,
]
PLAYERS = [
    "Ana Ríos",
    "Bo, Jr.",
    'Cy "Ace" Oke',
    "Di",
    "di",
    "Player",
    "Éd",
    "",
    "NA",
    None,
]
NUMBERS = ["0", "0", "1", "1", "2", "2.0", " 3 ", "2.9", "-1.5", "999999999"] * 3
INVALID_NUMBERS = [
    None,
    None,
    "",
    "1d",
    "NaN",
    "1 (5)",
    "1e2",
    "1.",
    "+1",
    "2\n",
    "\t2",
    "1234567890",
    "٣",
]
DATES = ["2021-08-14", "2021-08-21", "2022-02-28"] * 8
DATES += ["2021-02-30", "2021-8-14", "2021-08-14 ", "1500-01-01", "soon", None]
ROUNDS = [
    "Matchweek 1",
    "Matchweek 2",
    "Matchweek 007",
    "Matchweek 1000",
    "Matchweek 3\n",
    "Final",
    None,
]
COUNTS = [0, 0, 1, 1, 2, 3, 5, -1, 2**31 - 1, None]
RESULT_LABELS = [
    "Victoire",
    "Victoire",
    "Victoire",
    "Nul",
    "Défaite",
    "De\N{COMBINING ACUTE ACCENT}faite",
    "victoire",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        **_generate_model_tables(rng),
        **_generate_staging_rows(rng),
        "staging_files": _files(rng),
        "site_pages": _generate_pages(rng),
    }


def _generate_unique_keys(rng: random.Random, count: int) -> list[int]:
    """Return unique keys, including negative values and values too large to represent exactly as doubles."""
    return [
        key + 2**55 * (key % 5 == 0)
        for key in rng.sample(range(-count, 2 * count), count)
    ]


def _generate_model_tables(rng: random.Random) -> dict[str, list]:
    pick = rng.choice

    def pick_foreign_key(keys: list[int]) -> int | None:
        return pick(keys) if rng.random() < 0.9 else pick([None, 10**6])

    league_ids, season_ids, team_ids, player_ids, match_ids = (
        _generate_unique_keys(rng, count) for count in (4, 4, 30, 200, 160)
    )
    dates = [
        dt.date(2021, 8, 14),
        dt.date(2021, 8, 21),
        dt.date(2022, 2, 28),
        dt.date(1960, 1, 1),
        None,
    ]
    match_rows = [
        (
            key,
            pick(dates),
            pick(["15:00", None]),
            pick(ROUNDS),
            "Home",
            pick_foreign_key(team_ids),
            pick_foreign_key(team_ids),
            pick_foreign_key(league_ids),
            pick_foreign_key(season_ids),
        )
        for key in match_ids
    ]
    match_teams = [
        (row[0], team_id)
        for row in match_rows
        for team_id in row[5:7]
        for _ in range(pick([1] * 6 + [0, 2]))
    ]
    match_teams += [
        (pick_foreign_key(match_ids), pick_foreign_key(team_ids)) for _ in range(20)
    ]
    return {
        "competition": list(
            zip(league_ids, [LEAGUE_NAMES[0], LEAGUE_NAMES[0], LEAGUE_NAMES[2], None])
        ),
        "saison": list(zip(season_ids, [SEASONS[0], SEASONS[1], SEASONS[1], None])),
        "equipe": [
            (
                key,
                pick(TEAMS),
                pick_foreign_key(league_ids),
                pick_foreign_key(season_ids),
            )
            for key in team_ids
        ],
        "joueur": [
            (
                key,
                pick(PLAYERS),
                pick(["GK", "FW,MF", None]),
                pick(["es", "", None]),
                pick_foreign_key(team_ids),
            )
            for key in player_ids
        ],
        "statistiquejoueur": [
            (key, pick_foreign_key(player_ids), *(pick(COUNTS) for _ in range(5)))
            for key in _generate_unique_keys(rng, 240)
        ],
        "rencontre": match_rows,
        "resultatmatch": [
            (key, *match_team, pick(COUNTS), pick(COUNTS), pick(RESULT_LABELS))
            for key, match_team in zip(
                _generate_unique_keys(rng, len(match_teams)), match_teams
            )
        ],
        "team_aliases": [(pick(TEAMS), pick(TEAMS), pick(dates)) for _ in range(12)],
    }


def _random_numeric_string(rng: random.Random) -> str | None:
    return rng.choice(NUMBERS if rng.random() < 0.88 else INVALID_NUMBERS)


def _generate_fixture_row(rng: random.Random) -> dict:
    teams = TEAMS if rng.random() < 0.5 else TEAMS[:2]
    return {
        "team": rng.choice(teams),
        "opponent": rng.choice(teams),
        "match_date": rng.choice(DATES),
        "kick_off": rng.choice(["15:00", "15:00 (16:00)", None]),
        "comp": rng.choice([*LEAGUE_NAMES, "North Cup", "Shield", None]),
        "round": rng.choice(ROUNDS[:2] + [None]),
        "venue": rng.choice(["Home"] * 5 + ["Away"] * 4 + ["Neutral", "home", None]),
        "result": rng.choice(["W", "D", "L"] * 5 + ["w", "WL", "", None]),
        **{
            name: _random_numeric_string(rng)
            for name in ("gf", "ga", "xg", "xga", "poss")
        },
    }


def _generate_player_row(rng: random.Random) -> dict:
    return {
        "team": rng.choice([*TEAMS, "Nowhere"]),
        "player": rng.choice(PLAYERS),
        "nation": rng.choice(["es ESP", "fr FRA", None]),
        "pos": rng.choice(["GK", "DF", "FW,MF", "MF, MF,", " , ", "fw", "", None]),
        "age": rng.choice(["19", "24.0", "30.5", " 27 "] * 3 + ["25-123", "Age", None]),
        "mins": rng.choice(["449.9", "450", "900", "900.0", "1350", "0", "?", None]),
        **{
            name: _random_numeric_string(rng)
            for name in ("mp", "starts", "gls", "ast", "crdy", "crdr", "xg")
        },
    }


def _generate_staging_rows(rng: random.Random) -> dict[str, list]:
    def generate_scrape_metadata(row_id: int) -> dict:
        scraped_at = rng.choice(
            [at(-2 * 10**9), at(-1), at(-0.000001), at(0)] + [at(600)] * 8
        )
        league = rng.choice(LEAGUE_NAMES)
        season = rng.choice(SEASONS)
        return {
            "row_id": row_id,
            "scrape_id": rng.randint(-1, 1),
            "scraped_at": scraped_at,
            "league": league,
            "season": season,
        }

    valid_row = {
        "scrape_id": 9,
        "scraped_at": at(0),
        "league": "Tidy",
        "season": "2021-2022",
        "team": "Alder",
    }
    match_fields = {
        "opponent": "Birch",
        "match_date": "2021-08-14",
        "venue": "Home",
        "result": "W",
        "gf": "1",
    }
    fixtures = [
        generate_scrape_metadata(key) | _generate_fixture_row(rng)
        for key in _generate_unique_keys(rng, 700)
    ]
    players = [
        generate_scrape_metadata(key) | _generate_player_row(rng)
        for key in _generate_unique_keys(rng, 600)
    ]
    fixtures.append(valid_row | match_fields | {"row_id": 10**7})
    players.append(valid_row | {"row_id": 10**7, "player": "Di", "age": "20"})
    players.append(valid_row | {"row_id": 10**8, "league": "Bare"})
    return {"fixture_rows": fixtures, "player_rows": players}


def _files(rng: random.Random) -> list:
    files = []
    for file_id in _generate_unique_keys(rng, 24):
        kind = rng.choice(["matches", "players"] * 5 + ["notes"])
        headers = HEADERS_BY_KIND.get(kind, {"team": "Team", "note": "Note"})
        columns = [name for name in headers if rng.random() < 0.95]
        columns += rng.sample(["team", "extra", "blank"], rng.randint(0, 2))
        rng.shuffle(columns)
        labels = [
            rng.choice(["{}", "{}", " {} "]).format(
                {"blank": "", **headers}.get(name, name)
            )
            for name in columns
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows([[]] * rng.randint(0, 1) + [labels])
        for row_index in range(rng.choice([0, 15, 30, 30])):
            row = (
                _generate_fixture_row if kind == "matches" else _generate_player_row
            )(rng)
            row |= {
                "round": f"{file_id}/{row_index}",
                "extra": rng.choice(['two\r\n\nlines, "quoted"', "n/a", " NA"]),
            }
            fields = [row.get(name) for name in columns]
            writer.writerow(
                rng.choice([fields] * 12 + [fields[:-2], [*fields, ""], []])
            )
        content = rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"]) + buffer.getvalue()
        content = rng.choice([content] * 6 + [content.rstrip("\r\n")] * 4 + ["", None])
        files.append(
            (
                file_id,
                f"{kind}.csv",
                kind,
                rng.choice(LEAGUE_NAMES[:2]),
                SEASONS[0],
                at(0),
                content,
            )
        )
    return files + rng.sample(files, 5)


def _render_html_cell(rng: random.Random, tag: str, text: str | None) -> str:
    escaped = (
        (text or "")
        .replace("&", "&amp;")
        .replace("é", "&eacute;")
        .replace("'", "&apos;")
    )
    template = rng.choice(
        ["{}"] * 5
        + [
            " <b>{}</b>&nbsp;",
            '<i style="color:red; DISPLAY : none"><i>9</i>9</i>{}',
            "{}<!-- <td>x -->",
        ]
    )
    attributes = rng.choice(
        [""] * 40
        + [' rowspan="2"', " colspan=2", " title='a > <td> b'", ' data-colspan="3"']
    )
    return f"<{tag}{attributes}>{template.format(escaped)}</{tag}>"


def _table(rng: random.Random, kind: str) -> str:
    headers = {
        name: label
        for name, label in HEADERS_BY_KIND[kind].items()
        if name != "team" and rng.random() < 0.96
    }
    columns = [
        *headers.items(),
        *rng.sample(
            [
                ("age", "Age"),
                ("age", "AGE"),
                ("xg", "xG.1"),
                ("pos", "Notes"),
                ("mp", ""),
            ],
            2,
        ),
    ]

    def render_row(tag: str, values: list) -> str:
        style = rng.choice([""] * 15 + [" style='display:none'"]) if tag == "td" else ""
        return f"<tr{style}>{''.join(_render_html_cell(rng, tag, value) for value in values)}</tr>\n"

    header_levels = [
        [label.rpartition("_")[part_index] for _, label in columns]
        for part_index in ((0, 2) if kind == "players" else (2,))
    ]
    header = "".join(
        f"<tr>{''.join(f'<TH>{text}</TH>' for text in level)}</tr>"
        for level in header_levels
    )
    rows = [
        (_generate_fixture_row if kind == "matches" else _generate_player_row)(rng)
        | {"mins": rng.choice(["1,260", "1,4"])}
        for _ in range(12)
    ]
    body = "".join(
        render_row("td", [row.get(name) for name, _ in columns])
        for row in rows[: rng.choice([0, 12, 12, 12])]
    )
    footer = (
        "<tfoot><tr><th>Squad TOTAL</th><td>9</td></tr></tfoot>"
        if kind == "players"
        else ""
    )
    return f"<table>{rng.choice(['<thead>{}</thead>', '{}']).format(header)}{footer}<tbody>{body}</tbody></table>"


def _generate_pages(rng: random.Random) -> list:
    noise_html = [
        "<script>let s = '<a href=\"/squads/0/2020-2021\">Stub</a><table><tr><td>1</td></tr></table>';</script>",
        '<div style="display:none"><div></div><table><tr><th>Player</th></tr><tr><td>Hidden</td></tr></table></div>',
        "<table><tr><th>Best Player</th></tr><tr><td>Di</td></tr></table>",
        "<img alt=\"<a href='/squads/9/2020-2021'>\"><a name=top></a><abbr>x</abbr>",
    ]
    pages = []
    for league_index, league in enumerate(LEAGUE_NAMES):
        base_url, season = f"https://s{league_index}.example", SEASONS[0]
        links = []
        for team in rng.sample(TEAMS[:-1], 9) * 2:
            quote = rng.choice(["'", '"', ""])
            url_prefix = rng.choice([base_url, "", "../.."])
            links.append(
                f"<A class='x' HREF={quote}{url_prefix}/squads/{rng.randint(0, 5)}/{season}{quote}>{team}</A>"
            )
        pages += [
            (f"{base_url}/comps/1/index", league, season, "".join(links + noise_html))
            for _ in range(rng.randint(1, 2))
        ]
        for team in [*range(5), *rng.choices(range(5), k=4)]:
            fragments = [
                *rng.sample(noise_html, 2),
                _table(rng, "players"),
                _table(rng, "matches"),
                _table(rng, "players"),
            ]
            body = rng.choice(["".join(fragments)] * 8 + [None, "<p>Refused</p>"])
            pages.append((f"{base_url}/squads/{team}/{season}", league, season, body))
    timestamps = [at(seconds) for seconds in (-61, 0, 59, 60, 120, 180.000001, 500)]
    return [
        (key, *page[:3], rng.choice(timestamps), page[3])
        for key, page in zip(_generate_unique_keys(rng, len(pages)), pages)
    ]
