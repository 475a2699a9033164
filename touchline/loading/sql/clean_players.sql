SELECT row_id, league, season, team, player AS nomjoueur, nation AS nationalite, pos AS position,
       CAST(trunc(coalesce(gls_value, 0)) AS INTEGER) AS buts,
       CAST(trunc(coalesce(ast_value, 0)) AS INTEGER) AS passesdecisives,
       CAST(trunc(coalesce(mp_value, 0)) AS INTEGER) AS nbmatchesplayed,
       CAST(trunc(coalesce(crdy_value, 0)) AS INTEGER) AS cartonsjaunes,
       CAST(trunc(coalesce(crdr_value, 0)) AS INTEGER) AS cartonsrouges
FROM ${newest_player_rows}
WHERE player IS NOT NULL AND team IS NOT NULL AND age_value IS NOT NULL
