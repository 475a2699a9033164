SELECT idmatch_, count(idresultat) AS result_rows,
       CASE WHEN result_rows <> 2 THEN 'result_count'
            WHEN count(*) FILTER (idequipe = idteamhome) <> 1
              OR count(*) FILTER (idequipe = idteam__away AND idequipe <> idteamhome) <> 1 THEN 'wrong_teams'
            WHEN count(butsmarques) + count(butsconcedes) + count(resultat) < 6 THEN 'missing_value'
            WHEN list(butsmarques ORDER BY idresultat) <> list(butsconcedes ORDER BY idresultat DESC)
                THEN 'not_mirrored'
            WHEN bool_or(resultat <> CASE WHEN butsmarques > butsconcedes THEN 'Victoire'
                                          WHEN butsmarques = butsconcedes THEN 'Nul'
                                          ELSE 'Défaite' END) THEN 'label_against_score' END AS fault
FROM rencontre LEFT JOIN resultatmatch ON idmatch = idmatch_
GROUP BY idmatch_
HAVING fault IS NOT NULL
