WITH scrapes AS (
    SELECT league, season, team, scraped_at, count(DISTINCT (opponent, match_date)) FILTER (fault IS NULL) AS games,
           row_number() OVER (PARTITION BY league, season, team ORDER BY scraped_at DESC) AS by_time,
           row_number() OVER (PARTITION BY league, season, team ORDER BY games DESC, scraped_at DESC) AS by_size
    FROM ${parsed_fixture_rows}
    GROUP BY league, season, team, scraped_at
)
SELECT league, season, team, n.scraped_at AS newest_scrape, n.games AS newest_games,
       f.scraped_at AS fullest_scrape, f.games AS fullest_games
FROM scrapes n JOIN scrapes f USING (league, season, team)
WHERE n.by_time = 1 AND f.by_size = 1 AND n.games < f.games
