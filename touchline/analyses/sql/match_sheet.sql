SELECT idmatch_, nomcompetition, annee, date_match, heure, round, home_team, away_team, home_goals, away_goals
FROM ${named_matches}
