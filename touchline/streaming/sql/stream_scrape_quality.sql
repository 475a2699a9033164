SELECT league, CAST(make_timestamp(epoch_us(scraped_at)) AS DATE) AS scrape_day, count(*) AS lines,
       lines - count(match_date) AS null_dates, lines - count(result) AS null_results,
       lines - count(opponent) AS null_opponents, lines - count(match_date || result || opponent || team) AS incomplete
FROM fixture_rows
GROUP BY league, scrape_day
