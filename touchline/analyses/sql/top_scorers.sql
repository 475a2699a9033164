SELECT nomjoueur, position, nationalite, nomequipe, total_buts FROM ${player_totals}
ORDER BY total_buts DESC NULLS LAST,
         nomjoueur NULLS FIRST, position NULLS FIRST, nationalite NULLS FIRST, nomequipe NULLS FIRST
LIMIT 10
