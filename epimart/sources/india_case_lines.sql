-- The lines of India's coded state reports, bound by position whatever their length.
WITH bound AS (
    SELECT *,
        cells[1:8] AS texts,
        'TTDCCCCT' AS kinds,
        ['india time'] AS formats,
        false AS miscounted
    FROM ($csv_lines)
    WHERE feed = 'india_cases'
)
SELECT struct_pack(file_path, line_no, feed, file_date, header, verdict) AS line,
    texts[1] AS province_state,
    texts[2] AS country_region,
    times[3] AS last_update,
    counts[4] AS confirmed,
    counts[5] AS deaths,
    counts[6] AS recovered,
    counts[7] AS active,
    texts[8] AS code
FROM ($typed_lines)
