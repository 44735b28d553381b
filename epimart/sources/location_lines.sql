-- The lines of the location metadata, bound by header.
WITH bound AS (
    SELECT *,
        header AS names,
        [
            cells[list_position(names, name)]
            FOR name IN [
                'location', 'iso_code', 'vaccines', 'last_observation_date', 'source_name',
                'source_website'
            ]
        ] AS texts,
        'TTTDTT' AS kinds,
        ['iso date', 'day first'] AS formats,
        len(fields) > len(header) AS miscounted
    FROM ($csv_lines)
    WHERE feed = 'locations'
)
SELECT struct_pack(file_path, line_no, feed, file_date, header, verdict) AS line,
    texts[1] AS location,
    texts[2] AS iso_code,
    texts[3] AS vaccines,
    times[4]::DATE AS last_observation_date,
    texts[5] AS source_name,
    texts[6] AS source_website
FROM ($typed_lines)
