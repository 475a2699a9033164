SELECT *,
       CASE WHEN regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND match_date >= '0001'
            THEN TRY_CAST(match_date AS DATE) END AS real_date,
       CASE WHEN regexp_full_match(gf, ' *-?[0-9]{1,9}(\.[0-9]+)? *') THEN CAST(gf AS DOUBLE) END AS gf_value,
       CASE WHEN regexp_full_match(ga, ' *-?[0-9]{1,9}(\.[0-9]+)? *') THEN CAST(ga AS DOUBLE) END AS ga_value,
       CASE WHEN regexp_full_match(xg, ' *-?[0-9]{1,9}(\.[0-9]+)? *') THEN CAST(xg AS DOUBLE) END AS xg_value,
       CASE WHEN regexp_full_match(xga, ' *-?[0-9]{1,9}(\.[0-9]+)? *') THEN CAST(xga AS DOUBLE) END AS xga_value,
       CASE WHEN regexp_full_match(poss, ' *-?[0-9]{1,9}(\.[0-9]+)? *') THEN CAST(poss AS DOUBLE) END AS poss_value,
       CASE WHEN match_date IS NOT NULL AND real_date IS NULL THEN 'bad_date'
            WHEN gf IS NOT NULL AND gf_value IS NULL OR ga IS NOT NULL AND ga_value IS NULL THEN 'bad_score'
            WHEN match_date IS NULL OR result IS NULL OR team IS NULL OR opponent IS NULL THEN 'incomplete'
            WHEN venue = 'Home' AND result NOT IN ('W', 'D', 'L') THEN 'bad_result' END AS fault
FROM fixture_rows
