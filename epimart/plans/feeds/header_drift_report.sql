WITH files AS (
    SELECT feed, file_date, text AS header,
        first(text) OVER (PARTITION BY feed ORDER BY file_date, file_path) AS baseline
    FROM ($csv_lines)
    WHERE line_no = 1
), compared AS (
    SELECT *,
        [n FOR n IN split(header, ',') IF NOT list_contains(split(baseline, ','), n)] AS added,
        [n FOR n IN split(baseline, ',') IF NOT list_contains(split(header, ','), n)] AS missing
    FROM files
)
SELECT feed, header,
    count(*) AS file_count,
    min(file_date) AS first_file_date,
    max(file_date) AS last_file_date,
    coalesce(array_to_string(list_sort(list_distinct(added)), ','), '') AS added_columns,
    coalesce(array_to_string(list_sort(list_distinct(missing)), ','), '') AS missing_columns,
    header = baseline AS is_baseline
FROM compared
GROUP BY feed, header, baseline, added, missing
