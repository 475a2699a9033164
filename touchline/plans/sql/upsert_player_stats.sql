SELECT league, season, team, player, row_id, scraped_at,
       CAST(trunc(coalesce(gls_value, 0)) AS INTEGER) AS buts,
       CAST(trunc(coalesce(ast_value, 0)) AS INTEGER) AS passesdecisives,
       CAST(trunc(coalesce(mp_value, 0)) AS INTEGER) AS nbmatchesplayed,
       CAST(trunc(coalesce(crdy_value, 0)) AS INTEGER) AS cartonsjaunes,
       CAST(trunc(coalesce(crdr_value, 0)) AS INTEGER) AS cartonsrouges
FROM ${parsed_player_rows}
WHERE team IS NOT NULL AND player IS NOT NULL AND age_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY league, season, team, player ORDER BY scraped_at DESC, row_id) = 1
