SELECT nomequipe, buts_concedes FROM ${team_totals}
ORDER BY buts_concedes NULLS FIRST, nomequipe NULLS FIRST
