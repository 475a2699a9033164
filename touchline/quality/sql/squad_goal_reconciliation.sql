WITH sums AS (
    SELECT idequipe, nomequipe,
           (SELECT CAST(sum(butsmarques) AS BIGINT) FROM resultatmatch r WHERE r.idequipe = e.idequipe) AS team_goals,
           (SELECT CAST(sum(buts) AS BIGINT) FROM statistiquejoueur JOIN joueur USING (idjoueur)
            WHERE id_equipe = e.idequipe) AS player_goals
    FROM equipe e
)
SELECT *, team_goals - player_goals AS gap,
       CASE WHEN team_goals IS NULL THEN 'no_results' WHEN player_goals IS NULL THEN 'no_statistics'
            WHEN gap = 0 THEN 'equal' WHEN gap > 0 THEN 'players_short' ELSE 'players_over' END AS status
FROM sums
