SELECT * EXCLUDE (line) FROM ($age_group_lines) WHERE line.verdict = 'loaded'
