SELECT * EXCLUDE (line) FROM ($manufacturer_lines) WHERE line.verdict = 'loaded'
