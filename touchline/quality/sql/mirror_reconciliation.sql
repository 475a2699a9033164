WITH firsts AS (
    SELECT * FROM ${clean_fixtures}
    QUALIFY row_id = min(row_id) OVER (PARTITION BY league, season, match_date, team, opponent, venue)
),
h AS (SELECT *, team AS home_team, opponent AS away_team FROM firsts WHERE venue = 'Home'),
a AS (SELECT *, opponent AS home_team, team AS away_team FROM firsts WHERE venue = 'Away')
SELECT league, season, match_date, home_team, away_team, h.row_id AS home_row_id, a.row_id AS away_row_id,
       CASE WHEN a.row_id IS NULL THEN 'home_only'
            WHEN h.row_id IS NULL THEN 'away_only'
            WHEN h.gf <> a.ga OR h.ga <> a.gf THEN 'score_differs'
            WHEN h.result || a.result NOT IN ('WL', 'LW', 'DD') THEN 'result_differs'
            ELSE 'agree' END AS status
FROM h FULL JOIN a USING (league, season, match_date, home_team, away_team)
