WITH t AS (SELECT league, season, count(*) AS teams FROM ${teams_without_keys} GROUP BY ALL),
p AS (SELECT league, season, count(*) AS n FROM ${players_without_keys} GROUP BY ALL),
m AS (SELECT league, season, count(*) AS n, sum(gf + ga) AS goals
    FROM ${clean_fixtures} WHERE venue = 'Home' GROUP BY ALL)
SELECT league, season, teams, coalesce(p.n, 0) AS players, coalesce(p.n, 0) AS statistics,
       coalesce(m.n, 0) AS matches, 2 * coalesce(m.n, 0) AS results, CAST(coalesce(goals, 0) AS BIGINT) AS goals
FROM t LEFT JOIN p USING (league, season) LEFT JOIN m USING (league, season)
