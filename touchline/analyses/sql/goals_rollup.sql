SELECT ['competition_season', 'competition', 'season', 'all'][grouping(nomcompetition, annee) + 1] AS grain,
       nomcompetition, annee, count(*) AS games, CAST(sum(home_goals) + sum(away_goals) AS BIGINT) AS goals,
       goals / games AS goals_per_game, count(*) FILTER (home_goals > away_goals) / games AS home_win_share
FROM ${scored_games}
GROUP BY CUBE (nomcompetition, annee)
HAVING games > 0
