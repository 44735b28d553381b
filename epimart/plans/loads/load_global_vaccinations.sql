SELECT * EXCLUDE (line) FROM ($global_vaccination_lines) WHERE line.verdict = 'loaded'
