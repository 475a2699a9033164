SELECT nomequipe, buts_marques FROM ${team_totals}
ORDER BY buts_marques DESC NULLS LAST, nomequipe NULLS FIRST
