WITH clean AS ${clean_fixtures},
mentions AS (
    SELECT league, season, team AS nomequipe, (0, row_id) AS seen FROM clean
    UNION ALL
    SELECT league, season, opponent, (1, row_id) FROM clean
)
SELECT league, season, nomequipe, row_number() OVER (PARTITION BY league, season ORDER BY min(seen)) AS team_no
FROM mentions
GROUP BY league, season, nomequipe
