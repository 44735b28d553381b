-- The lines of the file by age group, bound by position.
WITH bound AS (
    SELECT *,
        cells[1:5] AS texts,
        'TDTNN' AS kinds,
        ['iso date'] AS formats,
        len(fields) <> 5 AS miscounted
    FROM ($csv_lines)
    WHERE feed = 'by_age'
)
SELECT struct_pack(file_path, line_no, feed, file_date, header, verdict) AS line,
    texts[1] AS location,
    times[2]::DATE AS date,
    texts[3] AS age_group,
    numbers[4] AS people_vaccinated_per_hundred,
    numbers[5] AS people_fully_vaccinated_per_hundred
FROM ($typed_lines)
