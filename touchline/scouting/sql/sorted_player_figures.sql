WITH figures AS (
    SELECT season, pos, unnest(['mins', 'gls', 'xg', 'age']) AS measure,
           unnest([mins_value, gls_value, xg_value, age_value]) AS figure
    FROM ${newest_player_rows}
    WHERE team IS NOT NULL AND player IS NOT NULL
)
SELECT season, pos, measure, list(figure ORDER BY figure) AS figures FROM figures WHERE figure IS NOT NULL GROUP BY ALL
