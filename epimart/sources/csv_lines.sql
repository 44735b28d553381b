-- Every line of every .csv file, cut into fields, beside the names in its file's header.
WITH cleaned AS (
    SELECT *, regexp_replace(line_text, if(line_no = 1, '\A\x{FEFF}|\r\z', '\r\z'), '', 'g') AS text
    FROM staged_lines
    WHERE ends_with(file_path, '.csv')
), cut AS (
    SELECT *,
        (length(text) - length(replace(text, '"', ''))) % 2 = 1 AS unclosed,
        [
            if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM cleaned
)
SELECT line.*,
    [nullif(f, '') FOR f IN line.fields] AS cells,
    coalesce(head.fields, []) AS header,
    line.line_no = 1 OR line.text = '' AS skipped
FROM cut AS line
LEFT JOIN cut AS head ON head.file_path = line.file_path AND head.line_no = 1
