SELECT nomjoueur, position, nationalite, nomequipe, total_decisif FROM ${player_totals}
ORDER BY total_decisif DESC NULLS LAST,
         nomjoueur NULLS FIRST, position NULLS FIRST, nationalite NULLS FIRST, nomequipe NULLS FIRST
LIMIT 10
