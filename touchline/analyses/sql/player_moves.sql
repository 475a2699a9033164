WITH clear AS (
    SELECT annee, min(nomequipe) AS to_team,
           lag(min(nomequipe)) OVER (PARTITION BY nomjoueur, nationalite ORDER BY annee) AS from_team
    FROM ${squad_entries}
    GROUP BY nomjoueur, nationalite, annee
    HAVING count(DISTINCT nomequipe) = 1
)
SELECT annee, from_team, to_team, count(*) AS players FROM clear WHERE from_team <> to_team GROUP BY ALL
