-- The lines of India's vaccination file, bound by a header that is written in words.
WITH bound AS (
    SELECT *,
        [replace(regexp_replace(lower(h), '[ (]', '_', 'g'), ')', '') FOR h IN header] AS names,
        [
            cells[list_position(names, name)]
            FOR name IN [
                'updated_on', 'state', 'total_doses_administered', 'total_sessions_conducted',
                'total_sites', 'first_dose_administered', 'second_dose_administered',
                'male_individuals_vaccinated', 'female_individuals_vaccinated',
                'total_covaxin_administered', 'total_covishield_administered',
                'total_individuals_vaccinated'
            ]
        ] AS texts,
        'DTCCCCCCCCCC' AS kinds,
        ['iso date', 'day first'] AS formats,
        len(fields) > len(header) AS miscounted
    FROM ($csv_lines)
    WHERE feed = 'india_vaccinations'
)
SELECT struct_pack(file_path, line_no, feed, file_date, header, verdict) AS line,
    times[1]::DATE AS updated_on,
    texts[2] AS state,
    counts[3] AS total_doses_administered,
    counts[4] AS total_sessions_conducted,
    counts[5] AS total_sites,
    counts[6] AS first_dose_administered,
    counts[7] AS second_dose_administered,
    counts[8] AS male_individuals_vaccinated,
    counts[9] AS female_individuals_vaccinated,
    counts[10] AS total_covaxin_administered,
    counts[11] AS total_covishield_administered,
    counts[12] AS total_individuals_vaccinated
FROM ($typed_lines)
