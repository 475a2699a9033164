SELECT p.row_id, p.league, p.season, nomequipe, nomjoueur, position, nationalite,
       buts, passesdecisives, nbmatchesplayed, cartonsjaunes, cartonsrouges
FROM ${clean_players} p
JOIN ${teams_without_keys} t ON t.league = p.league AND t.season = p.season AND t.nomequipe = p.team
