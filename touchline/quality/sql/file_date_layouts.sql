WITH votes AS (
    SELECT file_id, f.league, f.season, layout_no, date_layout, count(match_date) AS dates,
        count(TRY_CAST(concat_ws('-',
            substr(match_date, year_at, 4), substr(match_date, month_at, 2), substr(match_date, day_at, 2)) AS DATE))
            FILTER (regexp_full_match(match_date, pattern) AND match_date NOT LIKE '%0000%') AS fitting
    FROM (SELECT DISTINCT file_id, league, season FROM staging_files WHERE kind = 'matches') f
    LEFT JOIN ${read_fixture_files} USING (file_id), ${common_date_layouts}
    GROUP BY ALL
), best AS (
    SELECT file_id, league, season, dates, fitting, list(date_layout ORDER BY layout_no) FILTER (fitting > 0) AS layouts
    FROM (SELECT * FROM votes QUALIFY fitting = max(fitting) OVER (PARTITION BY file_id))
    GROUP BY ALL
)
SELECT file_id, league, season, layouts[1] AS date_layout, layouts[2] AS rival_layout, dates, fitting FROM best
