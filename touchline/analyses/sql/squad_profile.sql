WITH listed AS (
    SELECT *, list_distinct([trim(piece, ' ') FOR piece IN string_split(pos, ',') IF trim(piece, ' ') <> '']) AS pieces
    FROM ${newest_player_rows}
    WHERE team IS NOT NULL AND player IS NOT NULL AND age_value IS NOT NULL
),
placed AS (SELECT *, unnest(CASE WHEN len(pieces) > 0 THEN pieces ELSE [NULL] END) AS position FROM listed)
SELECT league, season, team, position, count(*) AS players, avg(age_value) AS mean_age, median(age_value) AS median_age,
       CAST(sum(trunc(coalesce(mins_value, 0))) AS BIGINT) AS mins,
       CAST(sum(trunc(coalesce(crdy_value, 0)) + trunc(coalesce(crdr_value, 0))) AS BIGINT) AS cards
FROM placed
GROUP BY league, season, team, position
