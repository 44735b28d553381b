WITH runs AS (
    SELECT file_path, if(min(landed_at) < TIMESTAMP '2021-04-15', 1, 2) AS load_run
    FROM staged_lines
    WHERE feed = 'us_cases'
    GROUP BY file_path
)
SELECT * EXCLUDE (line)
FROM runs JOIN ($us_case_lines) ON line.file_path = runs.file_path
WHERE line.verdict = 'loaded'
