-- The lines of the per-country files, bound by header.
WITH bound AS (
    SELECT *,
        header AS names,
        [
            cells[list_position(names, name)]
            FOR name IN [
                'location', 'date', 'vaccine', 'source_url', 'total_vaccinations',
                'people_vaccinated', 'people_fully_vaccinated', 'total_boosters'
            ]
        ] AS texts,
        'TDTTCCCC' AS kinds,
        ['iso date', 'day first'] AS formats,
        len(fields) > len(header) AS miscounted
    FROM ($csv_lines)
    WHERE feed = 'country_data'
)
SELECT struct_pack(file_path, line_no, feed, file_date, header, verdict) AS line,
    texts[1] AS location,
    times[2]::DATE AS date,
    texts[3] AS vaccine,
    texts[4] AS source_url,
    counts[5] AS total_vaccinations,
    counts[6] AS people_vaccinated,
    counts[7] AS people_fully_vaccinated,
    counts[8] AS total_boosters
FROM ($typed_lines)
