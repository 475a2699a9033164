WITH texts AS (
    SELECT scrape_id, match_date, count(*) AS lines FROM fixture_rows WHERE match_date IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT scrape_id, match_date, lines, date_layout, bool_or(layout = date_layout) AS fits,
        list(DISTINCT date) FILTER (date BETWEEN first_date AND last_date) AS likely
    FROM texts JOIN ${scrape_date_layouts} USING (scrape_id) LEFT JOIN ${date_readings} USING (match_date)
    GROUP BY ALL
)
SELECT scrape_id, match_date, lines, date_layout, CASE WHEN len(likely) = 1 THEN likely[1] END AS proposed_date
FROM judged WHERE fits IS NOT TRUE
