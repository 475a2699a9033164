SELECT player, count(*) AS lines
FROM player_rows
WHERE player IS NOT NULL
GROUP BY player
HAVING 2000 * count(*) >= (SELECT count(player) FROM player_rows)
