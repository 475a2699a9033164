WITH teams AS ${teams_without_keys}, players AS ${players_without_keys},
replaced AS (
    SELECT idcompetition, id_saison FROM competition, saison
    WHERE EXISTS (SELECT 1 FROM teams WHERE league = nomcompetition AND season = annee)
), old_teams AS (
    SELECT idequipe FROM equipe e JOIN replaced r ON r.idcompetition = e.idcompetition AND id_saison = idsaison
), old_players AS (
    SELECT idjoueur FROM joueur JOIN old_teams ON idequipe = id_equipe
), shown(stage, table_name, line) AS (
    SELECT 'stored', 'competition', to_json(t) FROM competition t
    UNION ALL SELECT 'stored', 'saison', to_json(t) FROM saison t
    UNION ALL SELECT 'stored', 'equipe', to_json(t) FROM equipe t
    UNION ALL SELECT 'stored', 'joueur', to_json(t) FROM joueur t
    UNION ALL SELECT 'stored', 'statistiquejoueur', to_json(t) FROM statistiquejoueur t
    UNION ALL SELECT 'stored', 'rencontre', to_json(t) FROM rencontre t
    UNION ALL SELECT 'stored', 'resultatmatch', to_json(t) FROM resultatmatch t
    UNION ALL SELECT 'reloaded', 'equipe', to_json(t) FROM equipe t ANTI JOIN old_teams USING (idequipe)
    UNION ALL SELECT 'reloaded', 'joueur', to_json(t) FROM joueur t ANTI JOIN old_players USING (idjoueur)
    UNION ALL SELECT 'reloaded', 'statistiquejoueur', to_json(t)
              FROM statistiquejoueur t ANTI JOIN old_players USING (idjoueur)
    UNION ALL SELECT 'reloaded', 'rencontre', to_json(t)
              FROM rencontre t ANTI JOIN replaced r ON idcompetition = id_competition AND r.id_saison = t.id_saison
    UNION ALL SELECT 'reloaded', 'resultatmatch', to_json(t) FROM resultatmatch t ANTI JOIN old_teams USING (idequipe)
    -- Loaded rows lack their keys here, none of which is null.
    UNION ALL SELECT 'reloaded', 'equipe', to_json(t) FROM teams t
    UNION ALL SELECT 'reloaded', unnest(['joueur', 'statistiquejoueur']), to_json(t) FROM players t
    UNION ALL SELECT 'reloaded', 'rencontre', to_json(t) FROM ${matches_without_keys} t
    UNION ALL SELECT 'reloaded', 'resultatmatch', to_json(t) FROM ${load_match_results} t
), declared AS (
    SELECT stage, table_name, column_name, ordinal_position::INT AS column_no,
        CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type
    FROM information_schema.columns, unnest(['stored', 'reloaded']) stages(stage)
    WHERE table_name IN ('equipe', 'joueur', 'statistiquejoueur', 'rencontre', 'resultatmatch')
       OR table_name IN ('competition', 'saison') AND stage = 'stored'
)
SELECT declared.*, count(line) AS row_count,
    count(*) FILTER (json_type(line, '$.' || column_name) = 'NULL') AS null_count
FROM declared LEFT JOIN shown USING (stage, table_name)
GROUP BY ALL
