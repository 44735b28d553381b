SELECT * EXCLUDE (line) FROM ($india_case_lines) WHERE line.verdict = 'loaded'
