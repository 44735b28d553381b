-- The lines of the file by manufacturer, bound by position.
WITH bound AS (
    SELECT *,
        cells[1:4] AS texts,
        'TDTC' AS kinds,
        ['iso date'] AS formats,
        len(fields) <> 4 AS miscounted
    FROM ($csv_lines)
    WHERE feed = 'by_manufacturer'
)
SELECT struct_pack(file_path, line_no, feed, file_date, header, verdict) AS line,
    texts[1] AS location,
    times[2]::DATE AS date,
    texts[3] AS vaccine,
    counts[4] AS total_vaccinations
FROM ($typed_lines)
