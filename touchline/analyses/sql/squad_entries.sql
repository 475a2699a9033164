SELECT idjoueur, nomjoueur, nationalite, nomequipe, annee
FROM joueur JOIN equipe ON idequipe = id_equipe JOIN saison ON id_saison = idsaison
WHERE nomjoueur IS NOT NULL AND nomequipe IS NOT NULL AND annee IS NOT NULL
