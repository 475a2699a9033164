WITH texts AS (
    SELECT DISTINCT match_date FROM fixture_rows
), parts AS (
    SELECT match_date, unnest(regexp_extract(match_date,
        '^(?:([A-Z][a-z]{2}|[A-Z][a-z]+day)(,? ))?(\d{1,4}|[A-Z][a-z]{2,8})([.,]? |[-/.])(\d{1,4}|[A-Z][a-z]{2,8})'
        || '([.,]? |[-/.])(\d{1,4})(?:([ T])(?:[01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?$',
        ['day_name', 'opening', 'a', 'gap', 'b', 'later_gap', 'c', 'joint', 'secs']))
    FROM texts
), months AS (
    SELECT DISTINCT n, field_no, field,
        split_part(strftime(make_date(2000, n, 1), '%m %-m %b %B'), ' ', place) AS month_text
    FROM range(1, 13) numbers(n),
        (VALUES (1, 1, 'M'), (2, 1, 'M'), (3, 2, 'MMM'), (4, 3, 'MMMM')) fields(place, field_no, field)
), placed AS (
    SELECT *, [a, b, c][strpos(letters, 'y')] AS y, [a, b, c][strpos(letters, 'd')] AS d,
        [a, b, c][strpos(letters, 'M')] AS month_text
    FROM parts, (VALUES (0, 'Mdy'), (3, 'dMy'), (6, 'yMd')) orders(order_no, letters)
), readings AS (
    SELECT match_date, day_name, order_no + field_no + CASE WHEN length(y) = 2 THEN 9 ELSE 0 END AS preference,
        repeat('E', least(length(day_name), 4)) || opening
            || replace(replace(letters[1] || gap || letters[2] || later_gap || letters[3],
                'M', field), 'y', repeat('y', length(y)))
            || CASE joint WHEN 'T' THEN '''T''H:mm' WHEN ' ' THEN ' H:mm' ELSE '' END
            || CASE WHEN secs = '' THEN '' ELSE ':ss' END AS layout,
        TRY_CAST(concat_ws('-', CASE WHEN length(y) = 4 THEN '' WHEN y < '69' THEN '20' ELSE '19' END || y, n, d)
            AS DATE) AS date
    FROM placed JOIN months USING (month_text)
    WHERE regexp_full_match(y, '\d{2}|\d{4}') AND y <> '0000' AND regexp_full_match(d, '\d{1,2}')
        AND NOT (letters[1] = field AND gap LIKE '.%')
    UNION ALL
    SELECT match_date, '', 0, 'yyyyMMdd',
        TRY_CAST(concat_ws('-', match_date[:4], match_date[5:6], match_date[7:]) AS DATE)
    FROM texts WHERE regexp_full_match(match_date, '\d{8}') AND match_date NOT LIKE '0000%'
)
SELECT match_date, layout, date, preference FROM readings WHERE starts_with(dayname(date), day_name)
