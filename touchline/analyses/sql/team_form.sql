SELECT idresultat, idequipe, date_match,
       count(*) OVER recent AS form_games,
       CAST(coalesce(sum(earned) OVER recent, 0) AS BIGINT) AS form_points,
       CAST(coalesce(sum(butsmarques) OVER recent, 0) AS BIGINT) AS form_goals,
       CAST(date_match - max(date_match) OVER recent AS INTEGER) AS rest_days
FROM ${dated_results}
WINDOW recent AS (PARTITION BY idequipe ORDER BY date_match, idresultat ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
