WITH deciding AS (
    SELECT * FROM ${played_home_lines}
    QUALIFY row_number() OVER (
        PARTITION BY league, season, team, opponent, match_date, round ORDER BY scraped_at DESC, row_id) = 1
),
sides AS (
    SELECT league, season, team AS nomequipe, result FROM deciding
    UNION ALL
    SELECT league, season, opponent, translate(result, 'WL', 'LW') FROM deciding
)
SELECT league, season, nomequipe,
       count(*) FILTER (result = 'W') AS victoires,
       count(*) FILTER (result = 'D') AS nuls,
       count(*) FILTER (result = 'L') AS defaites,
       3 * victoires + nuls AS points
FROM sides
GROUP BY league, season, nomequipe
