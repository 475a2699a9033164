WITH sides AS (
    SELECT nomequipe, idequipe IS NOT DISTINCT FROM idteamhome AS home, butsmarques,
           CASE resultat WHEN 'Victoire' THEN 3 WHEN 'Nul' THEN 1 ELSE 0 END AS earned
    FROM resultatmatch JOIN equipe USING (idequipe) JOIN rencontre ON idmatch_ = idmatch
    WHERE idequipe IN (idteamhome, idteam__away)
)
SELECT nomequipe,
       count(*) FILTER (home) AS home_played,
       CAST(coalesce(sum(earned) FILTER (home), 0) AS BIGINT) AS home_points,
       CAST(coalesce(sum(butsmarques) FILTER (home), 0) AS BIGINT) AS home_goals,
       count(*) FILTER (NOT home) AS away_played,
       CAST(coalesce(sum(earned) FILTER (NOT home), 0) AS BIGINT) AS away_points,
       CAST(coalesce(sum(butsmarques) FILTER (NOT home), 0) AS BIGINT) AS away_goals,
       home_points / nullif(home_points + away_points, 0) AS home_point_share
FROM sides
GROUP BY nomequipe
