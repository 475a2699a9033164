WITH rated AS (SELECT *, 90 * (gls + ast) / mins AS per_90 FROM ${regular_players})
SELECT league, season,
       CAST(row_number() OVER (PARTITION BY league, season ORDER BY per_90 DESC, mins DESC, row_id)
           AS INTEGER) AS place,
       row_id, team, player, mins, per_90
FROM rated
QUALIFY place <= 10
