WITH RECURSIVE played AS (
    SELECT idteamhome, idteam__away FROM rencontre
    WHERE idteamhome IN (SELECT idequipe FROM equipe) AND idteam__away IN (SELECT idequipe FROM equipe)
),
links AS (SELECT idteamhome AS one, idteam__away AS other FROM played
    UNION SELECT idteam__away, idteamhome FROM played),
reach AS (
    SELECT idequipe, idequipe AS reached FROM equipe
    UNION
    SELECT idequipe, other FROM reach JOIN links ON one = reached
),
hosts AS (SELECT idteamhome AS reached, count(*) AS hosted FROM played GROUP BY ALL)
SELECT idequipe, min(reached) AS division_id, count(*) AS teams, CAST(coalesce(sum(hosted), 0) AS BIGINT) AS matches
FROM reach LEFT JOIN hosts USING (reached)
GROUP BY idequipe
