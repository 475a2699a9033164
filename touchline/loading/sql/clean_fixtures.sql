SELECT row_id, league, season, team, opponent, real_date AS match_date, kick_off, round, venue, result,
       CAST(trunc(coalesce(gf_value, 0)) AS INTEGER) AS gf,
       CAST(trunc(coalesce(ga_value, 0)) AS INTEGER) AS ga
FROM ${newest_fixture_rows}
WHERE fault IS NULL
QUALIFY venue IS DISTINCT FROM 'Home'
     OR row_id = min(row_id) OVER (PARTITION BY league, season, team, opponent, real_date, round, venue)
