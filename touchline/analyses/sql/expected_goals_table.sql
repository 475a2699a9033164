SELECT league, season, team, count(*) AS games,
       CAST(sum(trunc(gf_value)) AS BIGINT) AS goals_for, CAST(sum(trunc(ga_value)) AS BIGINT) AS goals_against,
       sum(xg_value) AS xg_for, sum(xga_value) AS xg_against,
       CASE WHEN xg_for > 0 THEN goals_for / xg_for END AS finishing, avg(poss_value) AS mean_possession
FROM ${newest_fixture_rows}
WHERE team IS NOT NULL AND gf_value + ga_value + xg_value + xga_value IS NOT NULL
GROUP BY league, season, team
