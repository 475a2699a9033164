WITH seen AS (
    SELECT league, season, team, opponent, round, scraped_at, match_date, result,
           CAST(trunc(gf_value) AS INTEGER) AS gf, CAST(trunc(ga_value) AS INTEGER) AS ga
    FROM ${parsed_fixture_rows}
    WHERE team IS NOT NULL AND opponent IS NOT NULL AND round IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY league, season, team, opponent, round, scraped_at)
),
changes AS (
    SELECT * FROM seen
    QUALIFY (match_date, result, gf, ga) IS DISTINCT FROM
            lag((match_date, result, gf, ga))
                OVER (PARTITION BY league, season, team, opponent, round ORDER BY scraped_at)
)
SELECT league, season, team, opponent, round, CAST(row_number() OVER fixture AS INTEGER) AS version_no,
       match_date, result, gf, ga, scraped_at AS valid_from, lead(scraped_at) OVER fixture AS valid_to
FROM changes
WINDOW fixture AS (PARTITION BY league, season, team, opponent, round ORDER BY scraped_at)
