SELECT idjoueur, nomjoueur, position, nationalite, nomequipe,
       CAST(sum(buts) AS BIGINT) AS total_buts,
       CAST(sum(decisif) AS BIGINT) AS total_decisif,
       CAST(sum(cartons) AS BIGINT) AS total_cartons,
       CAST(sum(cartonsjaunes) AS BIGINT) AS jaunes,
       CAST(sum(cartonsrouges) AS BIGINT) AS rouges
FROM ${player_statistics}
GROUP BY ALL
