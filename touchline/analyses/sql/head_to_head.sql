WITH sides AS (
    SELECT date_match, unnest([home_team, away_team]) AS team_a, unnest([away_team, home_team]) AS team_b,
           unnest([home_goals, away_goals]) AS a, unnest([away_goals, home_goals]) AS b
    FROM ${scored_games}
)
SELECT team_a, team_b, count(*) AS meetings,
       count(*) FILTER (a > b) AS wins_a, count(*) FILTER (a = b) AS draws, count(*) FILTER (a < b) AS wins_b,
       CAST(sum(a) AS BIGINT) AS goals_a, CAST(sum(b) AS BIGINT) AS goals_b, max(date_match) AS last_meeting
FROM sides
WHERE team_a < team_b
GROUP BY team_a, team_b
