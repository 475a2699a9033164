SELECT ['season_nation', 'season', NULL, 'all'][grouping(season, nation) + 1] AS grain, season, nation,
       count(*) AS lines, count(DISTINCT player) AS players
FROM player_rows
WHERE player IS NOT NULL
GROUP BY ROLLUP (season, nation)
HAVING lines > 0
