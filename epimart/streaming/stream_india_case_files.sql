SELECT line.file_path AS file_path, * EXCLUDE (line)
FROM ($india_case_lines)
WHERE line.verdict = 'loaded'
