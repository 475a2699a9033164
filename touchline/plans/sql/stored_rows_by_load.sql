WITH owned AS (
    SELECT 'teams' AS kind, idcompetition, idsaison FROM equipe
    UNION ALL SELECT 'matches', id_competition, id_saison FROM rencontre
    UNION ALL SELECT 'results', idcompetition, idsaison FROM resultatmatch JOIN equipe USING (idequipe)
    UNION ALL SELECT 'players', idcompetition, idsaison FROM joueur JOIN equipe ON idequipe = id_equipe
    UNION ALL SELECT 'statistics', idcompetition, idsaison
              FROM statistiquejoueur JOIN joueur USING (idjoueur) JOIN equipe ON idequipe = id_equipe
)
SELECT kind, idcompetition, idsaison, nomcompetition, annee
FROM owned JOIN competition USING (idcompetition) JOIN saison ON id_saison = idsaison
WHERE nomcompetition IS NOT NULL AND annee IS NOT NULL
