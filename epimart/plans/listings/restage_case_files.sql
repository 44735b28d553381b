SELECT feed, file_path, file_date, line_no, line_text
FROM staged_lines
WHERE feed = 'global_cases' AND ends_with(file_path, '.csv')
