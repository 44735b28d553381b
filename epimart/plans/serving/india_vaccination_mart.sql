SELECT report.* EXCLUDE (line), code, population
FROM ($india_vaccination_lines) AS report
JOIN state_codes ON country_region = 'India' AND province_state = state
WHERE line.verdict = 'loaded'
