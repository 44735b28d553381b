-- The lines of the global daily reports, bound by position whatever their length.
WITH bound AS (
    SELECT *,
        cells[1:10] AS texts,
        'TTTDNNCCCC' AS kinds,
        ['iso time', 'us time'] AS formats,
        false AS miscounted
    FROM ($csv_lines)
    WHERE feed = 'global_cases'
)
SELECT struct_pack(file_path, line_no, feed, file_date, header, verdict) AS line,
    texts[1] AS admin2,
    texts[2] AS province_state,
    texts[3] AS country_region,
    times[4] AS last_update,
    numbers[5] AS lat,
    numbers[6] AS long_,
    counts[7] AS confirmed,
    counts[8] AS deaths,
    counts[9] AS recovered,
    counts[10] AS active
FROM ($typed_lines)
