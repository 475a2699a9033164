SELECT 'fixture_rows' AS table_name, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM fixture_rows)
      ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)
UNION ALL
SELECT 'player_rows' AS table_name, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM player_rows)
      ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)
