SELECT nomequipe, nomjoueur, buts AS max_buts FROM ${player_statistics}
QUALIFY buts = max(buts) OVER (PARTITION BY idequipe)
ORDER BY nomequipe NULLS FIRST, max_buts DESC, nomjoueur NULLS FIRST
