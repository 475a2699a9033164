WITH paused AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY league ORDER BY fetched_at) AS pause
    FROM site_pages
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY league ORDER BY fetched_at) AS run FROM paused
)
SELECT league, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch, count(*) AS fetches,
       count(*) FILTER (contains(url, '/squads/')) AS team_pages, count(*) - count(html) AS failed
FROM numbered
GROUP BY league, run
