SELECT spelling, stands_for FROM team_aliases
WHERE spelling IS NOT NULL AND stands_for IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY noted_on DESC NULLS LAST, stands_for) = 1
