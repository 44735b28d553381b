WITH rejected AS (
    SELECT unnest(line) FROM ($global_case_lines) WHERE line.verdict LIKE 'bad%'
), bound AS (
    SELECT *,
        [
            CASE
                WHEN i >= 4 AND cells[i] IN ('unknown', 'pending', '-') THEN NULL
                WHEN i >= 7 AND regexp_full_match(cells[i], '-?\d{1,3}(,\d{3})+(\.0)?')
                    THEN replace(cells[i], ',', '')
                ELSE cells[i]
            END
            FOR i IN range(1, 11)
        ] AS texts,
        'TTTDNNCCCC' AS kinds,
        ['iso time', 'us time'] AS formats,
        false AS miscounted
    FROM ($csv_lines) SEMI JOIN rejected USING (file_path, line_no)
), replayed AS (
    SELECT file_path, line_no, verdict, file_date,
        if(
            verdict = 'loaded',
            {
                'admin2': texts[1], 'province_state': texts[2], 'country_region': texts[3],
                'last_update': times[4], 'lat': numbers[5], 'long_': numbers[6],
                'confirmed': counts[7], 'deaths': counts[8], 'recovered': counts[9],
                'active': counts[10]
            },
            NULL
        ) AS report
    FROM ($typed_lines)
)
SELECT file_path, line_no, if(verdict = 'loaded', 'recovered', verdict) AS outcome,
    file_date AS report_date, unnest(report)
FROM replayed
