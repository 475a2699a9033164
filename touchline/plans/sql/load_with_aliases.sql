WITH alias AS ${current_aliases},
renamed_fixtures AS (
    SELECT f.* REPLACE (coalesce(h.stands_for, team) AS team, coalesce(a.stands_for, opponent) AS opponent)
    FROM fixture_rows f LEFT JOIN alias h ON h.spelling = team LEFT JOIN alias a ON a.spelling = opponent
),
renamed_players AS (
    SELECT p.* REPLACE (coalesce(stands_for, team) AS team) FROM player_rows p LEFT JOIN alias ON spelling = team
)
SELECT * FROM (
    WITH fixture_rows AS (SELECT * FROM renamed_fixtures), player_rows AS (SELECT * FROM renamed_players)
    SELECT * FROM ${load_league_model}
)
