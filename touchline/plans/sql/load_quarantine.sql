WITH clean AS ${clean_fixtures},
known AS (SELECT DISTINCT league, season, unnest([team, opponent]) AS team, true AS found FROM clean)
SELECT 'fixture_rows' AS source_table, row_id, league, season, coalesce(fault, 'repeated_match') AS reason
FROM ${newest_fixture_rows} ANTI JOIN clean USING (row_id)
UNION ALL
SELECT 'player_rows', row_id, league, season,
       CASE WHEN age_value IS NULL THEN 'bad_age'
            WHEN player IS NULL OR team IS NULL THEN 'incomplete'
            WHEN found IS NULL THEN 'unknown_team' END AS reason
FROM ${newest_player_rows} LEFT JOIN known USING (league, season, team)
WHERE reason IS NOT NULL
