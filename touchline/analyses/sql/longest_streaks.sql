WITH flagged AS (
    SELECT idequipe, date_match, idresultat, unnest(['wins', 'unbeaten', 'clean']) AS streak,
           unnest([earned = 3, earned > 0, butsconcedes IS NOT DISTINCT FROM 0]) AS holds
    FROM ${dated_results}
),
broken AS (
    SELECT *, count(*) FILTER (NOT holds) OVER (PARTITION BY idequipe, streak ORDER BY date_match, idresultat) AS breaks
    FROM flagged
),
runs AS (
    SELECT idequipe, streak, count(*) FILTER (holds) AS games,
           min(date_match) FILTER (holds) AS began, max(date_match) FILTER (holds) AS ended
    FROM broken
    GROUP BY idequipe, streak, breaks
    QUALIFY row_number() OVER (PARTITION BY idequipe, streak ORDER BY games DESC, breaks) = 1
)
SELECT idequipe,
       max(games) FILTER (streak = 'wins') AS longest_wins,
       max(games) FILTER (streak = 'unbeaten') AS longest_unbeaten,
       max(games) FILTER (streak = 'clean') AS longest_clean_sheets,
       max(began) FILTER (streak = 'wins') AS wins_from,
       max(ended) FILTER (streak = 'wins') AS wins_to
FROM runs
GROUP BY idequipe
