WITH lines AS ($csv_lines), cells AS (
    SELECT feed, unnest(header) AS column_name, unnest(cells) AS value
    FROM lines
    WHERE NOT skipped AND NOT unclosed AND len(fields) = len(header)
    UNION ALL
    SELECT feed, unnest(header), NULL FROM lines WHERE line_no = 1
)
SELECT feed, column_name,
    count(value) AS value_count,
    count(*) FILTER (regexp_full_match(value, '-?\d+(\.\d+)?')) AS number_count,
    count(*) FILTER (regexp_full_match(value, '-?\d+(\.0)?')) AS whole_count,
    count(try_strptime(value, '%Y-%m-%d'))
        FILTER (regexp_full_match(value, '\d{4}-\d\d-\d\d')) AS date_count,
    CASE
        WHEN value_count = 0 THEN 'string'
        WHEN whole_count >= 0.95 * value_count THEN 'bigint'
        WHEN number_count >= 0.95 * value_count THEN 'double'
        WHEN date_count >= 0.95 * value_count THEN 'date'
        ELSE 'string'
    END AS inferred_type
FROM cells
GROUP BY feed, column_name
