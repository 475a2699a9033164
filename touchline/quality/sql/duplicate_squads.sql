WITH squads AS (
    SELECT idequipe, nomequipe, idcompetition, idsaison, nomjoueur, count(*) OVER (PARTITION BY idequipe) AS size
    FROM equipe
    JOIN (SELECT DISTINCT id_equipe, nomjoueur FROM joueur WHERE nomjoueur IS NOT NULL) ON id_equipe = idequipe
)
SELECT a.idequipe AS id_a, b.idequipe AS id_b, a.nomequipe AS name_a, b.nomequipe AS name_b,
       count(*) AS shared_players, count(*) / (a.size + b.size - count(*)) AS overlap
FROM squads a JOIN squads b USING (idcompetition, idsaison, nomjoueur)
WHERE a.idequipe < b.idequipe
GROUP BY a.idequipe, b.idequipe, a.nomequipe, b.nomequipe, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
