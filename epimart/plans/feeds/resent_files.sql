WITH lines AS (
    SELECT feed, file_path, regexp_replace(line_text, '\r\z', '') AS text,
        min(landed_at) AS landed_at
    FROM staged_lines
    SEMI JOIN (SELECT unnest(line) FROM ($line_verdicts) WHERE line.verdict = 'loaded')
        USING (file_path, line_no)
    GROUP BY ALL
), traced AS (
    SELECT *,
        first(file_path) OVER (PARTITION BY feed, text ORDER BY landed_at, file_path)
            AS first_sent_in
    FROM lines
)
SELECT feed, file_path, first_sent_in, count(*) AS repeated_lines
FROM traced
WHERE file_path <> first_sent_in
GROUP BY ALL
