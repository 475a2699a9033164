SELECT nomequipe,
       CAST(sum(butsmarques) AS BIGINT) AS buts_marques,
       CAST(sum(butsconcedes) AS BIGINT) AS buts_concedes,
       CAST(sign(sum(butsmarques))
           * ((200 * abs(sum(butsmarques)) + count(butsmarques)) // (2 * count(butsmarques))) AS DOUBLE)
           / 100 AS moyenne_buts_marques,
       CAST(sign(sum(butsconcedes))
           * ((200 * abs(sum(butsconcedes)) + count(butsconcedes)) // (2 * count(butsconcedes))) AS DOUBLE)
           / 100 AS moyenne_buts_concedes,
       count(*) FILTER (resultat = 'Victoire') AS victoires,
       count(*) FILTER (resultat = 'Nul') AS nuls,
       count(*) FILTER (resultat = 'Défaite') AS defaites,
       count(DISTINCT idmatch) AS total_matchs
FROM resultatmatch JOIN equipe USING (idequipe)
GROUP BY nomequipe
