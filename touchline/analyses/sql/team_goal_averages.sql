SELECT nomequipe, moyenne_buts_marques, moyenne_buts_concedes FROM ${team_totals}
ORDER BY moyenne_buts_marques DESC NULLS LAST, nomequipe NULLS FIRST
