"""Site-specific rules for identifying league pages, team pages, total rows and relevant columns."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteRules:
    # URL substrings that identify league pages and team pages.
    league_path: str = "/comps/"
    team_path: str = "/squads/"
    # A squad row is dropped if this regex matches anywhere in the player name.
    total_row: str = "(?i)total"
    # A squad table's column is kept if its lower-cased name contains one of these.
    player_keywords: tuple[str, ...] = tuple(
        "player nation pos age mp starts min gls ast xg crd".split()
    )
    # Number of leading squad table rows to treat as the header regardless of tags, for sites without header markup.
    squad_header_rows: int | None = None


DEFAULT_RULES = SiteRules()
