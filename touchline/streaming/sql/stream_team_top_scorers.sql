SELECT row_id, league, season, team, nomjoueur AS player, buts AS max_buts FROM ${clean_players}
QUALIFY buts = max(buts) OVER (PARTITION BY league, season, team)
