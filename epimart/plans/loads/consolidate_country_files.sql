SELECT * EXCLUDE (line) FROM ($country_file_lines) WHERE line.verdict = 'loaded'
