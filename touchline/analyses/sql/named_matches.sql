SELECT m.*, nomcompetition, annee, h.nomequipe AS home_team, a.nomequipe AS away_team,
       butsmarques AS home_goals, butsconcedes AS away_goals
FROM rencontre m
LEFT JOIN competition c ON c.idcompetition = m.id_competition
LEFT JOIN saison s ON s.id_saison = m.id_saison
LEFT JOIN equipe h ON h.idequipe = m.idteamhome
LEFT JOIN equipe a ON a.idequipe = m.idteam__away
LEFT JOIN resultatmatch r ON r.idmatch = m.idmatch_ AND r.idequipe = m.idteamhome
QUALIFY row_number() OVER (PARTITION BY idmatch_ ORDER BY idresultat) = 1
