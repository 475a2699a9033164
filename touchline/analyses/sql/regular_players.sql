SELECT row_id, league, season, team, player, CAST(trunc(coalesce(mins_value, 0)) AS INTEGER) AS mins,
       trunc(coalesce(gls_value, 0)) AS gls,
       trunc(coalesce(ast_value, 0)) AS ast,
       trunc(coalesce(crdy_value, 0)) AS crdy
FROM ${newest_player_rows}
WHERE team IS NOT NULL AND player IS NOT NULL AND mins_value >= 450
