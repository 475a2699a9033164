SELECT 'equipe' AS table_name, count(*) AS row_count FROM equipe
UNION ALL SELECT 'joueur', count(*) FROM joueur
UNION ALL SELECT 'statistiquejoueur', count(*) FROM statistiquejoueur
UNION ALL SELECT 'rencontre', count(*) FROM rencontre
UNION ALL SELECT 'resultatmatch', count(*) FROM resultatmatch
