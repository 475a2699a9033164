WITH counted AS (
    SELECT * FROM ${squad_entries}
    QUALIFY idjoueur = max(idjoueur) OVER (PARTITION BY nomjoueur, nationalite, annee, nomequipe)
)
SELECT nomjoueur, nationalite, count(DISTINCT annee) AS seasons, count(DISTINCT nomequipe) AS clubs,
       min(annee) AS first_season, max(annee) AS last_season,
       CAST(coalesce(sum(buts), 0) AS BIGINT) AS goals, CAST(coalesce(sum(nbmatchesplayed), 0) AS BIGINT) AS appearances
FROM counted LEFT JOIN statistiquejoueur USING (idjoueur)
GROUP BY nomjoueur, nationalite
