SELECT 'enum' AS rule, 'resultatmatch' AS table_name, 'resultat' AS column_name, count(*) AS violations
FROM resultatmatch WHERE resultat NOT IN ('Victoire', 'Nul', 'Défaite')
UNION ALL SELECT 'primary_key', 'competition', 'idcompetition', count(*) FROM competition
WHERE idcompetition IS NULL OR idcompetition IN (SELECT idcompetition FROM competition GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'primary_key', 'saison', 'id_saison', count(*) FROM saison
WHERE id_saison IS NULL OR id_saison IN (SELECT id_saison FROM saison GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'primary_key', 'equipe', 'idequipe', count(*) FROM equipe
WHERE idequipe IS NULL OR idequipe IN (SELECT idequipe FROM equipe GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'primary_key', 'joueur', 'idjoueur', count(*) FROM joueur
WHERE idjoueur IS NULL OR idjoueur IN (SELECT idjoueur FROM joueur GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'primary_key', 'statistiquejoueur', 'idstats', count(*) FROM statistiquejoueur
WHERE idstats IS NULL OR idstats IN (SELECT idstats FROM statistiquejoueur GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'primary_key', 'rencontre', 'idmatch_', count(*) FROM rencontre
WHERE idmatch_ IS NULL OR idmatch_ IN (SELECT idmatch_ FROM rencontre GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'primary_key', 'resultatmatch', 'idresultat', count(*) FROM resultatmatch
WHERE idresultat IS NULL OR idresultat IN (SELECT idresultat FROM resultatmatch GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'foreign_key', 'equipe', 'idcompetition', count(c.idcompetition)
FROM equipe c ANTI JOIN competition p ON p.idcompetition = c.idcompetition
UNION ALL SELECT 'foreign_key', 'equipe', 'idsaison', count(c.idsaison)
FROM equipe c ANTI JOIN saison p ON p.id_saison = c.idsaison
UNION ALL SELECT 'foreign_key', 'joueur', 'id_equipe', count(c.id_equipe)
FROM joueur c ANTI JOIN equipe p ON p.idequipe = c.id_equipe
UNION ALL SELECT 'foreign_key', 'statistiquejoueur', 'idjoueur', count(c.idjoueur)
FROM statistiquejoueur c ANTI JOIN joueur p ON p.idjoueur = c.idjoueur
UNION ALL SELECT 'foreign_key', 'rencontre', 'idteamhome', count(c.idteamhome)
FROM rencontre c ANTI JOIN equipe p ON p.idequipe = c.idteamhome
UNION ALL SELECT 'foreign_key', 'rencontre', 'idteam__away', count(c.idteam__away)
FROM rencontre c ANTI JOIN equipe p ON p.idequipe = c.idteam__away
UNION ALL SELECT 'foreign_key', 'rencontre', 'id_competition', count(c.id_competition)
FROM rencontre c ANTI JOIN competition p ON p.idcompetition = c.id_competition
UNION ALL SELECT 'foreign_key', 'rencontre', 'id_saison', count(c.id_saison)
FROM rencontre c ANTI JOIN saison p ON p.id_saison = c.id_saison
UNION ALL SELECT 'foreign_key', 'resultatmatch', 'idmatch', count(c.idmatch)
FROM resultatmatch c ANTI JOIN rencontre p ON p.idmatch_ = c.idmatch
UNION ALL SELECT 'foreign_key', 'resultatmatch', 'idequipe', count(c.idequipe)
FROM resultatmatch c ANTI JOIN equipe p ON p.idequipe = c.idequipe
