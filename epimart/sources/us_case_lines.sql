-- The lines of the US daily reports, bound by header in any case, with two former names.
WITH bound AS (
    SELECT *,
        [lower(h) FOR h IN header] AS names,
        MAP {
            'total_test_results': 'people_tested', 'case_fatality_ratio': 'mortality_rate'
        } AS former,
        [
            coalesce(cells[list_position(names, name)], cells[list_position(names, former[name])])
            FOR name IN [
                'province_state', 'country_region', 'last_update', 'lat', 'long_', 'confirmed',
                'deaths', 'recovered', 'active', 'incident_rate', 'total_test_results',
                'people_hospitalized', 'case_fatality_ratio', 'testing_rate', 'hospitalization_rate'
            ]
        ] AS texts,
        'TTDNNCCCCNCCNNN' AS kinds,
        ['iso time', 'us time'] AS formats,
        len(fields) > len(header) AS miscounted
    FROM ($csv_lines)
    WHERE feed = 'us_cases'
)
SELECT struct_pack(file_path, line_no, feed, file_date, header, verdict) AS line,
    texts[1] AS province_state,
    texts[2] AS country_region,
    times[3] AS last_update,
    numbers[4] AS lat,
    numbers[5] AS long_,
    counts[6] AS confirmed,
    counts[7] AS deaths,
    counts[8] AS recovered,
    counts[9] AS active,
    numbers[10] AS incident_rate,
    counts[11] AS total_test_results,
    counts[12] AS people_hospitalized,
    numbers[13] AS case_fatality_ratio,
    numbers[14] AS testing_rate,
    numbers[15] AS hospitalization_rate
FROM ($typed_lines)
