SELECT CAST(0 AS BIGINT) AS option_no, 'All Teams' AS option_name
UNION ALL
SELECT row_number() OVER (ORDER BY nomequipe), nomequipe FROM equipe WHERE nomequipe IS NOT NULL GROUP BY nomequipe
