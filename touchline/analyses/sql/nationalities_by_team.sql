SELECT nomequipe, nationalite, count(*) AS nombre_joueurs
FROM joueur JOIN equipe ON idequipe = id_equipe
GROUP BY ALL
ORDER BY nomequipe NULLS FIRST, nombre_joueurs DESC, nationalite NULLS FIRST
