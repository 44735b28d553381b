SELECT * EXCLUDE (line) FROM ($location_lines) WHERE line.verdict = 'loaded'
