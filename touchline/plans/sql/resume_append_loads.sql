WITH fixtures AS (
    SELECT * FROM ${parsed_fixture_rows}
    QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY scrape_id, league, season, team) AND fault IS NULL
),
squads AS (
    SELECT * FROM ${parsed_player_rows}
    QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY scrape_id, league, season, team)
        AND player IS NOT NULL AND age_value IS NOT NULL
),
named AS (SELECT DISTINCT scrape_id, league, season, unnest([team, opponent]) AS team FROM fixtures),
played AS (SELECT DISTINCT scrape_id, league, season, team, opponent, match_date, round
    FROM fixtures WHERE venue = 'Home'),
stored AS (
    SELECT scrape_id, league, season, 'teams' AS kind FROM named
    UNION ALL SELECT scrape_id, league, season, 'players' FROM squads JOIN named USING (scrape_id, league, season, team)
    UNION ALL SELECT scrape_id, league, season, 'matches' FROM played
    UNION ALL SELECT scrape_id, league, season, NULL FROM fixture_rows
    UNION ALL SELECT scrape_id, league, season, NULL FROM player_rows
),
runs AS (
    SELECT scrape_id, league, season, count(*) FILTER (kind = 'teams') AS teams,
           count(*) FILTER (kind = 'players') AS players, count(*) FILTER (kind = 'matches') AS matches,
           CASE WHEN teams > 0
               THEN CAST(sum(teams) OVER (ORDER BY scrape_id, league, season) AS BIGINT) END AS last_team_id
    FROM stored
    GROUP BY scrape_id, league, season
)
SELECT scrape_id, league, season, teams, players, matches, last_team_id - teams + 1 AS first_team_id, last_team_id
FROM runs
