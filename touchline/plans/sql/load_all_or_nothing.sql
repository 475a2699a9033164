WITH faults AS (
    SELECT league, season, count(*) AS errors FROM ${load_quarantine}
    WHERE reason NOT IN ('incomplete', 'bad_age')
    GROUP BY ALL
),
loaded AS (SELECT * FROM ${load_league_model} ANTI JOIN faults USING (league, season))
SELECT league, season, CASE WHEN errors > 0 THEN 'rejected' ELSE 'loaded' END AS status, coalesce(errors, 0) AS errors,
       coalesce(teams, 0) AS teams, coalesce(players, 0) AS players, coalesce(matches, 0) AS matches
FROM (SELECT league, season FROM fixture_rows UNION SELECT league, season FROM player_rows)
LEFT JOIN faults USING (league, season)
LEFT JOIN loaded USING (league, season)
