SELECT row_id, league, season, match_date AS date_match, kick_off AS heure, round, venue,
       team AS home_team, opponent AS away_team
FROM ${clean_fixtures}
WHERE venue = 'Home'
