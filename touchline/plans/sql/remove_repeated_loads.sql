SELECT idcompetition, idsaison, nomcompetition, annee,
       row_number() OVER (PARTITION BY nomcompetition, annee ORDER BY idcompetition DESC, idsaison DESC) = 1 AS kept,
       count(*) FILTER (kind = 'teams') AS teams,
       count(*) FILTER (kind = 'players') AS players,
       count(*) FILTER (kind = 'statistics') AS statistics,
       count(*) FILTER (kind = 'matches') AS matches,
       count(*) FILTER (kind = 'results') AS results
FROM ${stored_rows_by_load}
GROUP BY idcompetition, idsaison, nomcompetition, annee
HAVING teams > 0
