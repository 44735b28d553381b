WITH dates AS (
    SELECT cells[list_position(header, 'date')] AS written_as
    FROM ($csv_lines)
    WHERE feed = 'country_data' AND NOT skipped AND NOT unclosed AND len(fields) <= len(header)
)
SELECT written_as, count(*) AS row_count,
    CASE WHEN regexp_full_match(written_as, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
        THEN strftime(try_strptime(written_as, ['%Y-%m-%d', '%d/%m/%Y']), '%Y-%m-%d')
    END AS iso_date
FROM dates
GROUP BY written_as
