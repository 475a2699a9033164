WITH chosen AS (SELECT * FROM equipe WHERE nomequipe = 'St Orrin''s')
SELECT * FROM (WITH equipe AS (SELECT * FROM chosen) SELECT * FROM ${dashboard_export})
