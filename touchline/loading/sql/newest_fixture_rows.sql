SELECT * FROM ${parsed_fixture_rows}
QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY league, season, team)
