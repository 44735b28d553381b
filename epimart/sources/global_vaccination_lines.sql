-- The lines of the worldwide vaccination file, bound by position.
WITH bound AS (
    SELECT *,
        cells[1:12] AS texts,
        'TTDCNCNNCNCN' AS kinds,
        ['iso date'] AS formats,
        len(fields) <> 12 AS miscounted
    FROM ($csv_lines)
    WHERE feed = 'vaccinations'
)
SELECT struct_pack(file_path, line_no, feed, file_date, header, verdict) AS line,
    texts[1] AS location,
    texts[2] AS iso_code,
    times[3]::DATE AS date,
    counts[4] AS total_vaccinations,
    numbers[5] AS total_vaccinations_per_hundred,
    counts[6] AS daily_vaccinations_raw,
    numbers[7] AS daily_vaccinations,
    numbers[8] AS daily_vaccinations_per_million,
    counts[9] AS people_vaccinated,
    numbers[10] AS people_vaccinated_per_hundred,
    counts[11] AS people_fully_vaccinated,
    numbers[12] AS people_fully_vaccinated_per_hundred
FROM ($typed_lines)
