SELECT line.file_date AS report_date, * EXCLUDE (line)
FROM ($global_case_lines)
WHERE line.verdict = 'loaded'
