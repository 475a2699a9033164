WITH RECURSIVE links AS (
    SELECT unnest([spelling, stands_for]) AS one, unnest([stands_for, spelling]) AS other
    FROM team_aliases
    WHERE spelling IS NOT NULL AND stands_for IS NOT NULL
),
reach AS (
    SELECT one AS team_name, one AS reached FROM links
    UNION
    SELECT team_name, other FROM reach JOIN links ON one = reached
)
SELECT team_name, min(reached) AS group_name, count(*) AS group_size FROM reach GROUP BY team_name
