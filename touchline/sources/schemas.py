"""Declared schemas of the input tables and of the seven-table model."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
INSTANT = TimestampType()

# Composite key of a league season, the unit that is scraped, loaded and replaced.
LEAGUE_SEASON = ("league", "season")
# Composite key of a team within a league season. Each has one page per scrape.
SQUAD = (*LEAGUE_SEASON, "team")

# Staged string columns, mapped to their header names in the staged CSV files.
FIXTURE_HEADERS = {
    "team": "Team",
    "match_date": "Date",
    "kick_off": "Time",
    "comp": "Comp",
    "round": "Round",
    "venue": "Venue",
    "result": "Result",
    "gf": "GF",
    "ga": "GA",
    "opponent": "Opponent",
    "xg": "xG",
    "xga": "xGA",
    "poss": "Poss",
}
PLAYER_HEADERS = {
    "team": "Team",
    "player": "Player",
    "nation": "Nation",
    "pos": "Pos",
    "age": "Age",
    "mp": "Playing Time_MP",
    "starts": "Playing Time_Starts",
    "mins": "Playing Time_Min",
    "gls": "Performance_Gls",
    "ast": "Performance_Ast",
    "crdy": "Performance_CrdY",
    "crdr": "Performance_CrdR",
    "xg": "Expected_xG",
}
Headers = Mapping[str, Mapping[str, str]]
HEADERS_BY_KIND: Headers = {"matches": FIXTURE_HEADERS, "players": PLAYER_HEADERS}
STAGED_TABLES = {"matches": "fixture_rows", "players": "player_rows"}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_staged_schema(headers: dict[str, str]) -> StructType:
    return _build_schema(
        row_id=ID,
        scrape_id=ID,
        scraped_at=INSTANT,
        **dict.fromkeys([*LEAGUE_SEASON, *headers], TEXT)
    )


# The first column of each table is its primary key. The French names must not change, because
# existing SQL depends on them; the match table is "rencontre" since MATCH is an SQL keyword.
MODEL_SCHEMAS = {
    "competition": _build_schema(idcompetition=ID, nomcompetition=TEXT),
    "saison": _build_schema(id_saison=ID, annee=TEXT),
    "equipe": _build_schema(idequipe=ID, nomequipe=TEXT, idcompetition=ID, idsaison=ID),
    "joueur": _build_schema(
        idjoueur=ID, nomjoueur=TEXT, position=TEXT, nationalite=TEXT, id_equipe=ID
    ),
    "statistiquejoueur": _build_schema(
        idstats=ID,
        idjoueur=ID,
        buts=INT,
        passesdecisives=INT,
        nbmatchesplayed=INT,
        cartonsjaunes=INT,
        cartonsrouges=INT,
    ),
    "rencontre": _build_schema(
        idmatch_=ID,
        date_match=DATE,
        heure=TEXT,
        round=TEXT,
        venue=TEXT,
        idteamhome=ID,
        idteam__away=ID,
        id_competition=ID,
        id_saison=ID,
    ),
    "resultatmatch": _build_schema(
        idresultat=ID,
        idmatch=ID,
        idequipe=ID,
        butsmarques=INT,
        butsconcedes=INT,
        resultat=TEXT,
    ),
}

SCHEMAS = {
    "site_pages": _build_schema(
        page_id=ID, url=TEXT, league=TEXT, season=TEXT, fetched_at=INSTANT, html=TEXT
    ),
    "staging_files": _build_schema(
        file_id=ID,
        file_name=TEXT,
        kind=TEXT,
        league=TEXT,
        season=TEXT,
        written_at=INSTANT,
        content=TEXT,
    ),
    "fixture_rows": _build_staged_schema(FIXTURE_HEADERS),
    "player_rows": _build_staged_schema(PLAYER_HEADERS),
    "team_aliases": _build_schema(spelling=TEXT, stands_for=TEXT, noted_on=DATE),
    **MODEL_SCHEMAS,
}

PRIMARY_KEYS = {table: schema.names[0] for table, schema in MODEL_SCHEMAS.items()}


class ForeignKey(NamedTuple):
    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("equipe", "idcompetition", "competition"),
    ForeignKey("equipe", "idsaison", "saison"),
    ForeignKey("joueur", "id_equipe", "equipe"),
    ForeignKey("statistiquejoueur", "idjoueur", "joueur"),
    ForeignKey("rencontre", "idteamhome", "equipe"),
    ForeignKey("rencontre", "idteam__away", "equipe"),
    ForeignKey("rencontre", "id_competition", "competition"),
    ForeignKey("rencontre", "id_saison", "saison"),
    ForeignKey("resultatmatch", "idmatch", "rencontre"),
    ForeignKey("resultatmatch", "idequipe", "equipe"),
)
