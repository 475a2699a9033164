WITH votes AS (
    SELECT scrape_id, layout, preference, count(*) AS fitting, min(date) AS first_date, max(date) AS last_date
    FROM fixture_rows JOIN ${date_readings} USING (match_date)
    GROUP BY ALL
), best AS (
    SELECT *, CASE WHEN lead(fitting) OVER places = fitting THEN lead(layout) OVER places END AS rival_layout
    FROM votes
    WINDOW places AS (PARTITION BY scrape_id ORDER BY fitting DESC, preference, layout)
    QUALIFY row_number() OVER places = 1
)
SELECT scrape_id, layout AS date_layout, rival_layout, dates, coalesce(fitting, 0) AS fitting, first_date, last_date
FROM (SELECT scrape_id, count(match_date) AS dates FROM fixture_rows GROUP BY scrape_id)
LEFT JOIN best USING (scrape_id)
