WITH teams AS (
    SELECT idequipe AS row_key, 'broken_reference' AS reason FROM equipe
    WHERE idcompetition IS NOT NULL AND idcompetition NOT IN (SELECT idcompetition FROM competition)
       OR idsaison IS NOT NULL AND idsaison NOT IN (SELECT id_saison FROM saison)
), players AS (
    SELECT idjoueur AS row_key, CASE
        WHEN id_equipe IS NOT NULL AND id_equipe NOT IN (SELECT idequipe FROM equipe) THEN 'broken_reference'
        WHEN id_equipe IN (SELECT row_key FROM teams) THEN 'parent_removed' END AS reason
    FROM joueur WHERE reason IS NOT NULL
), statistics AS (
    SELECT idstats AS row_key, CASE
        WHEN idjoueur IS NOT NULL AND idjoueur NOT IN (SELECT idjoueur FROM joueur) THEN 'broken_reference'
        WHEN idjoueur IN (SELECT row_key FROM players) THEN 'parent_removed' END AS reason
    FROM statistiquejoueur WHERE reason IS NOT NULL
), matches AS (
    SELECT idmatch_ AS row_key, CASE
        WHEN idteamhome IS NOT NULL AND idteamhome NOT IN (SELECT idequipe FROM equipe)
          OR idteam__away IS NOT NULL AND idteam__away NOT IN (SELECT idequipe FROM equipe)
          OR id_competition IS NOT NULL AND id_competition NOT IN (SELECT idcompetition FROM competition)
          OR id_saison IS NOT NULL AND id_saison NOT IN (SELECT id_saison FROM saison) THEN 'broken_reference'
        WHEN idteamhome IN (SELECT row_key FROM teams) OR idteam__away IN (SELECT row_key FROM teams)
            THEN 'parent_removed' END AS reason
    FROM rencontre WHERE reason IS NOT NULL
), labelled AS (
    SELECT *, CASE lower(strip_accents(trim(resultat)))
        WHEN 'victoire' THEN 'Victoire' WHEN 'nul' THEN 'Nul' WHEN 'defaite' THEN 'Défaite' END AS meant
    FROM resultatmatch
), results AS (
    SELECT idresultat AS row_key, meant, CASE
        WHEN idmatch IS NOT NULL AND idmatch NOT IN (SELECT idmatch_ FROM rencontre)
          OR idequipe IS NOT NULL AND idequipe NOT IN (SELECT idequipe FROM equipe) THEN 'broken_reference'
        WHEN idmatch IN (SELECT row_key FROM matches) OR idequipe IN (SELECT row_key FROM teams) THEN 'parent_removed'
        WHEN resultat <> meant THEN 'relabelled'
        WHEN resultat IS NOT NULL AND meant IS NULL THEN 'label_cleared' END AS reason
    FROM labelled WHERE reason IS NOT NULL
)
SELECT 'equipe' AS table_name, row_key, reason, NULL::VARCHAR AS new_label FROM teams
UNION ALL SELECT 'joueur', row_key, reason, NULL FROM players
UNION ALL SELECT 'statistiquejoueur', row_key, reason, NULL FROM statistics
UNION ALL SELECT 'rencontre', row_key, reason, NULL FROM matches
UNION ALL SELECT 'resultatmatch', row_key, reason, CASE WHEN reason = 'relabelled' THEN meant END FROM results
