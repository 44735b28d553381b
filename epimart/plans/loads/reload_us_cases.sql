SELECT * EXCLUDE (line) FROM ($us_case_lines) WHERE line.verdict = 'loaded'
