SELECT *,
       CASE WHEN regexp_full_match(age, ' *-?[0-9]{1,9}(\.[0-9]+)? *') THEN CAST(age AS DOUBLE) END AS age_value,
       CASE WHEN regexp_full_match(mp, ' *-?[0-9]{1,9}(\.[0-9]+)? *') THEN CAST(mp AS DOUBLE) END AS mp_value,
       CASE WHEN regexp_full_match(mins, ' *-?[0-9]{1,9}(\.[0-9]+)? *') THEN CAST(mins AS DOUBLE) END AS mins_value,
       CASE WHEN regexp_full_match(gls, ' *-?[0-9]{1,9}(\.[0-9]+)? *') THEN CAST(gls AS DOUBLE) END AS gls_value,
       CASE WHEN regexp_full_match(ast, ' *-?[0-9]{1,9}(\.[0-9]+)? *') THEN CAST(ast AS DOUBLE) END AS ast_value,
       CASE WHEN regexp_full_match(crdy, ' *-?[0-9]{1,9}(\.[0-9]+)? *') THEN CAST(crdy AS DOUBLE) END AS crdy_value,
       CASE WHEN regexp_full_match(crdr, ' *-?[0-9]{1,9}(\.[0-9]+)? *') THEN CAST(crdr AS DOUBLE) END AS crdr_value,
       CASE WHEN regexp_full_match(xg, ' *-?[0-9]{1,9}(\.[0-9]+)? *') THEN CAST(xg AS DOUBLE) END AS xg_value
FROM player_rows
