WITH files AS (
    SELECT feed, file_date, file_path, min(landed_at) AS landed_at, max(line_no) AS last_line
    FROM staged_lines
    WHERE ends_with(file_path, '.csv')
    GROUP BY ALL
), calendar AS (
    SELECT feed,
        unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date
    FROM files
    GROUP BY feed
)
SELECT feed, file_date,
    count(file_path) AS files,
    count(*) FILTER (landed_at::DATE > file_date + 1) AS late_files,
    count(*) FILTER (last_line = 1) AS header_only_files,
    max(landed_at) AS last_landed_at
FROM calendar LEFT JOIN files USING (feed, file_date)
GROUP BY ALL
