SELECT league, season, team, opponent, real_date AS match_date, round, row_id, result, scraped_at
FROM ${parsed_fixture_rows}
WHERE venue = 'Home' AND result IN ('W', 'D', 'L')
    AND team IS NOT NULL AND opponent IS NOT NULL AND real_date IS NOT NULL
