WITH results AS (
    SELECT idequipe, idcompetition, idsaison, TRY_CAST(substr(round, 11) AS INTEGER) AS matchweek,
           CASE resultat WHEN 'Victoire' THEN 3 WHEN 'Nul' THEN 1 ELSE 0 END AS earned
    FROM resultatmatch JOIN equipe USING (idequipe) JOIN rencontre ON idmatch_ = idmatch
    WHERE regexp_full_match(round, 'Matchweek [0-9]{1,3}')
),
slots AS (
    SELECT * FROM (SELECT DISTINCT idequipe, idcompetition, idsaison FROM results)
    JOIN (SELECT DISTINCT matchweek, idcompetition, idsaison FROM results) USING (idcompetition, idsaison)
)
SELECT s.idequipe, s.matchweek, count(earned) AS played, CAST(coalesce(sum(earned), 0) AS BIGINT) AS points,
       rank() OVER (PARTITION BY s.idcompetition, s.idsaison, s.matchweek ORDER BY points DESC) AS place
FROM slots s
LEFT JOIN results r ON r.idequipe = s.idequipe AND r.matchweek <= s.matchweek
GROUP BY s.idequipe, s.matchweek, s.idcompetition, s.idsaison
