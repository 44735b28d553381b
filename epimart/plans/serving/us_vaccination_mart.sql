SELECT report.* EXCLUDE (line), code, population
FROM ($us_vaccination_lines) AS report
JOIN state_codes ON country_region = 'US' AND province_state = location
WHERE line.verdict = 'loaded'
