SELECT *, regexp_replace(replace(date_layout, '.', '\.'), '[yMd]', '[0-9]', 'g') AS pattern,
    strpos(date_layout, 'yyyy') AS year_at, strpos(date_layout, 'MM') AS month_at, strpos(date_layout, 'dd') AS day_at
FROM (VALUES (0, 'yyyy-MM-dd'), (1, 'MM/dd/yyyy'), (2, 'dd/MM/yyyy'), (3, 'dd.MM.yyyy'), (4, 'yyyy/MM/dd'))
    layouts(layout_no, date_layout)
