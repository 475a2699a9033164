SELECT nomjoueur, position, nationalite, nomequipe, total_cartons, jaunes, rouges FROM ${player_totals}
ORDER BY total_cartons NULLS FIRST,
         nomjoueur NULLS FIRST, position NULLS FIRST, nationalite NULLS FIRST, nomequipe NULLS FIRST,
         jaunes NULLS FIRST, rouges NULLS FIRST
LIMIT 10
