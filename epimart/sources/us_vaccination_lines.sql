-- The lines of the US vaccination file, bound by header.
WITH bound AS (
    SELECT *,
        header AS names,
        [
            cells[list_position(names, name)]
            FOR name IN [
                'location', 'date', 'total_vaccinations', 'total_vaccinations_per_hundred',
                'daily_vaccinations_raw', 'daily_vaccinations', 'daily_vaccinations_per_million',
                'people_vaccinated', 'people_vaccinated_per_hundred', 'people_fully_vaccinated',
                'people_fully_vaccinated_per_hundred', 'total_distributed',
                'total_distributed_per_hundred', 'share_doses_used'
            ]
        ] AS texts,
        'TDCNCNNCNCNCNN' AS kinds,
        ['iso date', 'month first'] AS formats,
        len(fields) > len(header) AS miscounted
    FROM ($csv_lines)
    WHERE feed = 'us_vaccinations'
)
SELECT struct_pack(file_path, line_no, feed, file_date, header, verdict) AS line,
    texts[1] AS location,
    times[2]::DATE AS date,
    counts[3] AS total_vaccinations,
    numbers[4] AS total_vaccinations_per_hundred,
    counts[5] AS daily_vaccinations_raw,
    numbers[6] AS daily_vaccinations,
    numbers[7] AS daily_vaccinations_per_million,
    counts[8] AS people_vaccinated,
    numbers[9] AS people_vaccinated_per_hundred,
    counts[10] AS people_fully_vaccinated,
    numbers[11] AS people_fully_vaccinated_per_hundred,
    counts[12] AS total_distributed,
    numbers[13] AS total_distributed_per_hundred,
    numbers[14] AS share_doses_used
FROM ($typed_lines)
