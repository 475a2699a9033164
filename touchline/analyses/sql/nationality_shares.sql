SELECT *, nombre_joueurs / sum(nombre_joueurs) OVER (PARTITION BY nomequipe) AS share
FROM ${nationalities_by_team}
