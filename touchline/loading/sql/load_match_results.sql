WITH home AS (SELECT * FROM ${clean_fixtures} WHERE venue = 'Home')
SELECT row_id, 'home' AS side, league, season, team AS nomequipe, gf AS butsmarques, ga AS butsconcedes,
       CASE result WHEN 'W' THEN 'Victoire' WHEN 'D' THEN 'Nul' ELSE 'Défaite' END AS resultat
FROM home
UNION ALL
SELECT row_id, 'away', league, season, opponent, ga, gf,
       CASE result WHEN 'L' THEN 'Victoire' WHEN 'D' THEN 'Nul' ELSE 'Défaite' END
FROM home
