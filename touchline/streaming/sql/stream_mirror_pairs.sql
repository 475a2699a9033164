SELECT h.row_id AS home_row_id, a.row_id AS away_row_id, h.league, h.season,
       [h.result, a.result] IN (['W', 'L'], ['L', 'W'], ['D', 'D']) AS results_agree
FROM fixture_rows h
JOIN fixture_rows a ON a.league = h.league AND a.season = h.season AND a.match_date = h.match_date
                   AND a.team = h.opponent AND a.opponent = h.team
WHERE h.venue = 'Home' AND a.venue = 'Away' AND h.result IS NOT NULL AND a.result IS NOT NULL
  AND abs(epoch_us(h.scraped_at) - epoch_us(a.scraped_at)) <= 600000000
