WITH alias AS ${current_aliases},
renamed AS (
    SELECT row_id, league, season, match_date, round, result,
           coalesce(h.stands_for, team) AS team, coalesce(a.stands_for, opponent) AS opponent
    FROM ${clean_fixtures}
    LEFT JOIN alias h ON h.spelling = team
    LEFT JOIN alias a ON a.spelling = opponent
    WHERE venue = 'Home'
),
unified AS (
    SELECT * FROM renamed
    QUALIFY row_id = min(row_id) OVER (PARTITION BY league, season, team, opponent, match_date, round)
),
sides AS (
    SELECT league, season, team AS nomequipe, result FROM unified
    UNION ALL
    SELECT league, season, opponent, translate(result, 'WL', 'LW') FROM unified
)
SELECT league, season, nomequipe,
       count(*) FILTER (result = 'W') AS victoires,
       count(*) FILTER (result = 'D') AS nuls,
       count(*) FILTER (result = 'L') AS defaites,
       3 * victoires + nuls AS points
FROM sides
GROUP BY league, season, nomequipe
