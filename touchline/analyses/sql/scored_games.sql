SELECT * FROM ${named_matches}
WHERE idteamhome <> idteam__away AND home_goals IS NOT NULL AND away_goals IS NOT NULL
