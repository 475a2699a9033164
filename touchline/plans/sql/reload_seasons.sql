WITH stored AS (
    SELECT nomcompetition AS league, annee AS season,
           count(*) FILTER (kind = 'teams') AS teams,
           count(*) FILTER (kind = 'players') AS players,
           count(*) FILTER (kind = 'statistics') AS statistics,
           count(*) FILTER (kind = 'matches') AS matches,
           count(*) FILTER (kind = 'results') AS results
    FROM ${stored_rows_by_load}
    GROUP BY nomcompetition, annee
    HAVING teams > 0
),
loaded AS ${load_league_model}
SELECT league AS nomcompetition, season AS annee, CASE WHEN s.teams > 0 THEN 'replaced' ELSE 'added' END AS origin,
       l.teams, l.players, l.statistics, l.matches, l.results
FROM loaded l LEFT JOIN stored s USING (league, season)
UNION ALL
SELECT league, season, 'kept', teams, players, statistics, matches, results
FROM stored ANTI JOIN loaded USING (league, season)
