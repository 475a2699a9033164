SELECT e.idequipe, nomcompetition, annee, nomequipe, count(*) AS played,
       CAST(sum(coalesce(butsmarques, 0)) AS BIGINT) AS goals_for,
       CAST(sum(coalesce(butsconcedes, 0)) AS BIGINT) AS goals_against,
       goals_for - goals_against AS goal_difference,
       CAST(sum(CASE resultat WHEN 'Victoire' THEN 3 WHEN 'Nul' THEN 1 ELSE 0 END) AS BIGINT) AS points,
       rank() OVER (PARTITION BY e.idcompetition, idsaison ORDER BY points DESC) AS place
FROM equipe e
JOIN resultatmatch USING (idequipe)
JOIN competition USING (idcompetition)
JOIN saison ON id_saison = idsaison
GROUP BY e.idequipe, e.idcompetition, idsaison, nomcompetition, annee, nomequipe
