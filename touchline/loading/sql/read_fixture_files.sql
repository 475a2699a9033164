WITH files AS (
    SELECT DISTINCT file_id, league, season,
        regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n]|\r[^"\n])+') AS lines
    FROM staging_files WHERE kind = 'matches'
), split AS (
    SELECT file_id, league, season, list_transform(lines, lambda line: list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END)) AS records
    FROM files
), records AS (
    SELECT file_id, league, season, unnest(records[2:]) AS fields,
        list_transform(records[1], lambda name: regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS header
    FROM split
), bound AS (
    SELECT file_id, league, season, list_transform(
        list_transform(
            ['Team', 'Date', 'Time', 'Comp', 'Round', 'Venue', 'Result', 'GF', 'GA', 'Opponent', 'xG', 'xGA', 'Poss'],
            lambda name: fields[list_position(header, name)]),
        lambda text: CASE WHEN text NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') THEN text END
    ) AS v
    FROM records WHERE len(fields) <= len(header)
)
SELECT file_id, league, season, v[1] AS team, v[2] AS match_date, v[3] AS kick_off, v[4] AS comp, v[5] AS round,
    v[6] AS venue, v[7] AS result, v[8] AS gf, v[9] AS ga, v[10] AS opponent, v[11] AS xg, v[12] AS xga, v[13] AS poss
FROM bound
