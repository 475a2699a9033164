WITH stored AS ${named_matches},
met AS (
    SELECT idmatch_ AS stored_id, row_id,
           CASE WHEN idmatch_ IS NULL THEN 'insert'
                WHEN s.home_goals = gf AND s.away_goals = ga THEN 'same'
                ELSE 'update' END AS action,
           gf AS home_goals, ga AS away_goals
    FROM ${clean_fixtures} f
    LEFT JOIN stored s ON nomcompetition = league AND annee = season AND home_team = team AND away_team = opponent
                      AND date_match = match_date AND s.round IS NOT DISTINCT FROM f.round
    WHERE f.venue = 'Home'
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY idmatch_) = 1
)
SELECT * FROM met
UNION ALL
SELECT idmatch_, NULL, 'keep', s.home_goals, s.away_goals FROM stored s ANTI JOIN met ON stored_id = idmatch_
