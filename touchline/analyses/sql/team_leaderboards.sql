WITH entries AS (
    SELECT *, unnest(['scorers', 'decisive', 'disciplined']) AS board,
           unnest([total_buts, total_decisif, total_cartons]) AS total
    FROM ${player_totals}
    WHERE nomequipe IS NOT NULL
)
SELECT nomequipe, board,
       CAST(CASE board WHEN 'disciplined' THEN row_number() OVER fewest
           ELSE row_number() OVER most END AS INTEGER) AS place,
       idjoueur, nomjoueur, total
FROM entries
WINDOW most AS (PARTITION BY nomequipe, board ORDER BY total DESC NULLS LAST,
                nomjoueur NULLS FIRST, position NULLS FIRST, nationalite NULLS FIRST, idjoueur),
       fewest AS (PARTITION BY nomequipe, board ORDER BY total NULLS FIRST,
                  nomjoueur NULLS FIRST, position NULLS FIRST, nationalite NULLS FIRST, idjoueur)
QUALIFY place <= 10
