WITH RECURSIVE named AS (
    SELECT idequipe, idcompetition, idsaison, coalesce(stands_for, nomequipe) AS club
    FROM equipe LEFT JOIN ${current_aliases} ON spelling = nomequipe
),
pairs AS (
    SELECT id_a, id_b FROM ${duplicate_squads}
    UNION
    SELECT a.idequipe, b.idequipe FROM named a JOIN named b USING (idcompetition, idsaison, club)
),
links AS (SELECT id_a AS one, id_b AS other FROM pairs UNION SELECT id_b, id_a FROM pairs),
reach AS (
    SELECT idequipe, idequipe AS reached FROM equipe
    UNION
    SELECT idequipe, other FROM reach JOIN links ON one = reached
),
clubs AS (SELECT idequipe AS original, min(reached) AS target, count(*) AS size FROM reach GROUP BY idequipe),
players AS (
    SELECT idjoueur, target FROM joueur JOIN clubs ON original = id_equipe
    QUALIFY nomjoueur IS NULL OR original = min(original) OVER (PARTITION BY target, nomjoueur)
),
matches AS (
    SELECT idmatch_, home.target, coalesce(greatest(home.size, away.size), 1) > 1 AND idmatch_ > min(idmatch_) OVER (
        PARTITION BY coalesce(home.target, idteamhome), coalesce(away.target, idteam__away), date_match, round
    ) AS removed
    FROM rencontre
    LEFT JOIN clubs home ON home.original = idteamhome
    LEFT JOIN clubs away ON away.original = idteam__away
),
results AS (
    SELECT target FROM resultatmatch JOIN clubs ON original = idequipe
    WHERE NOT EXISTS (FROM matches WHERE removed AND idmatch_ = idmatch)
)
SELECT idequipe, nomequipe, size AS teams,
       (SELECT count(*) FROM players p WHERE p.target = idequipe) AS players,
       (SELECT count(*) FROM players p JOIN statistiquejoueur USING (idjoueur) WHERE p.target = idequipe) AS statistics,
       (SELECT count(*) FROM matches m WHERE m.target = idequipe AND NOT removed) AS home_matches,
       (SELECT count(*) FROM results r WHERE r.target = idequipe) AS results
FROM equipe JOIN clubs ON original = idequipe AND target = idequipe
